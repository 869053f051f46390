"""The keyed cell store: versions, upserts, filters, pivots and numbering."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from trafficlens.operators import keyed
from trafficlens.operators.ordering import number_rows
from trafficlens.operators.visits import CELL_QUALIFIERS

SCHEMA = "rowkey string, family string, qualifier string, value string, version long"
# Cells of three visits, made up for the test; one status was written again, and that twice.
CELLS = [
    ("20240506_17", "o", "url", "/cart", 10),
    ("20240506_17", "o", "status", "200", 10),
    ("20240506_17", "o", "status", "304", 20),
    ("20240506_17", "o", "status", "304", 20),
    ("20240506_17", "m", "src", "stream", 10),
    ("20240506_90", "o", "url", "/pay", 10),
    ("20240507_17", "o", "url", "/login", 10),
]


def test_current_and_upsert(spark):
    cells = spark.createDataFrame(CELLS, SCHEMA)
    assert keyed.current_cells(cells).count() == 5
    changes = spark.createDataFrame(
        [("20240506_17", "o", "status", "500", 15), ("20240506_90", "o", "url", "/pay?ok=1", 11),
         ("20240508_3", "o", "url", "/", 5)], SCHEMA)
    merged = keyed.upsert(cells, changes)
    got = {(r.rowkey, r.qualifier): (r.value, r.version) for r in merged.collect()}
    assert got[("20240506_17", "status")] == ("304", 20)  # the change is older than the stored cell
    assert got[("20240506_90", "url")] == ("/pay?ok=1", 11)
    assert got[("20240508_3", "url")] == ("/", 5)
    assert len(got) == 6
    assert sorted(keyed.upsert(merged, changes).collect()) == sorted(merged.collect())
    before = keyed.current_cells(cells, as_of=19)
    assert before.where("qualifier = 'status'").first().value == "200"


def test_prefix_and_regex(spark):
    current = keyed.current_cells(spark.createDataFrame(CELLS, SCHEMA))
    keys = {r.rowkey for r in keyed.prefix_filter(current, ["20240507", "20240506_9", "20240507"]).collect()}
    assert keys == {"20240507_17", "20240506_90"}
    assert {r.rowkey for r in keyed.regex_filter(current, "_17$").collect()} == {"20240506_17", "20240507_17"}
    plan = keyed.prefix_filter(spark.read.schema(SCHEMA).parquet(_write(spark, CELLS)), ["20240506"])
    assert "StartsWith" in plan._jdf.queryExecution().executedPlan().toString()


def _write(spark, rows):
    import tempfile
    path = tempfile.mkdtemp(prefix="cells-") + "/t"
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    return path


def test_pivot_undoes_unpivot(spark):
    rows = [("k1", *[f"{q}-1" for q in CELL_QUALIFIERS]), ("k2", *[None if i % 3 == 0 else "" for i, _ in enumerate(CELL_QUALIFIERS)])]
    visits = spark.createDataFrame(rows, "rowkey string, " + ", ".join(f"{q} string" for q in CELL_QUALIFIERS))
    cells = keyed.unpivot_visits(visits).withColumn("version", F.lit(1).cast("long"))
    assert cells.count() == 15 + 10
    back = keyed.pivot_cells(keyed.current_cells(cells))
    assert sorted(back.collect()) == sorted(visits.collect())


def test_number_rows_is_a_global_order(spark):
    rng = random.Random(3)
    keys = [("".join(rng.choice("aAbB09_") for _ in range(6)),) for _ in range(2000)]
    df = spark.createDataFrame(keys, "k string").repartition(7)
    got = [(r.seq, r.k) for r in number_rows(df, ["k"]).collect()]
    got.sort()
    assert [s for s, _ in got] == list(range(1, 2001))
    assert [k for _, k in got] == sorted(k for (k,) in keys)
