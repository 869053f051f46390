"""Structured Streaming jobs over the order topic.

The source is any streaming DataFrame with the order message columns (topic,
partition, offset, ts, key, value): ``kafka_orders`` in production, a file
stream in tests.  Every job keeps its offsets and state in a checkpoint folder,
so a restart resumes where it stopped: nothing skipped, nothing counted twice.
Sinks are idempotent per micro-batch (a batch replayed after a failure rewrites
the same files).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trafficlens.functions.orders import ORDER_SCHEMA
from trafficlens.functions.timefmt import DEFAULT_ZONE, local_time
from trafficlens.operators import orders as ops
from trafficlens.sources import arrivals
from trafficlens.sources.tables import ORDER_MESSAGES

DEFAULT_TRIGGER = "5 seconds"


def kafka_orders(spark: SparkSession, brokers: str, topics: str, starting: str = "latest") -> DataFrame:
    """Order messages from a comma-separated list of topics (needs the Kafka connector)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topics)
        .option("startingOffsets", starting)
        .load()
    )
    return raw.select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
    )


def _trigger(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)


def _write_partition(df: DataFrame, path: str, *columns: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def start_quarantine(
    stream: DataFrame, path: str, checkpoint: str, trigger: str | None = None, available_now: bool = False
) -> StreamingQuery:
    """Stream rejected messages (with their reason) into a Parquet quarantine."""
    rejected = ops.rejected_orders(stream)
    writer = rejected.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger, available_now).start(path)


def start_batch_metrics(
    stream: DataFrame, out: str, checkpoint: str, trigger: str | None = None, available_now: bool = False,
    show: bool = False,
) -> StreamingQuery:
    """Per micro-batch: paid orders and revenue per day of that batch alone.

    Rows are written under ``batch_id=<n>``; a replayed batch overwrites its own
    partition, so each batch's rows land exactly once.  With ``show`` each
    batch's rows are also printed (one row per day, so the print is small).
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        measured = ops.with_measures(ops.kept_orders(batch))
        totals = ops.paid_totals(measured, "day").withColumn("batch_id", F.lit(batch_id).cast("long"))
        _write_partition(totals, out, "batch_id")
        if show:
            read_batch_metrics(batch.sparkSession, out).where(F.col("batch_id") == batch_id).orderBy("day").show(
                truncate=False
            )

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger, available_now).start()


def running_totals(stream: DataFrame, dedup: bool = False, redelivery_window: str | None = None) -> DataFrame:
    """Streaming aggregate of paid orders and revenue per order day.

    With ``dedup``, each order id counts once across all batches (a message
    without an order id counts on its own); the seen ids live in the state
    store.  By default they are kept for good, which is exact whenever a copy
    arrives; with ``redelivery_window`` (say "2 days" of broker time) ids are
    released once no copy can still arrive, bounding the state.
    """
    kept = ops.with_measures(ops.kept_orders(stream))
    if dedup:
        key = F.coalesce(F.col("orderid"), F.concat_ws(":", "topic", "partition", "offset"))
        kept = kept.withColumn("_order_key", key)
        if redelivery_window is None:
            kept = kept.dropDuplicates(["_order_key"])
        else:
            kept = kept.withWatermark("ts", redelivery_window).dropDuplicatesWithinWatermark(["_order_key"])
    return ops.paid_totals(kept, "day")


def start_running_totals(
    stream: DataFrame, out: str, checkpoint: str, dedup: bool = False,
    trigger: str | None = None, available_now: bool = False, redelivery_window: str | None = None,
) -> StreamingQuery:
    """Running per-day totals; each batch upserts the days it changed into ``out``.

    The table is partitioned by day and each updated day's partition is
    replaced, so a replayed batch writes the same values again.
    """

    def upsert(updated: DataFrame, batch_id: int) -> None:
        _write_partition(updated, out, "day")

    agg = running_totals(stream, dedup=dedup, redelivery_window=redelivery_window)
    writer = agg.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger, available_now).start()


def _late(spark: SparkSession, days: int, zone: str) -> Column:
    """Whether an order's own day is more than ``days`` days before the day the broker received it."""
    return F.col("day") < F.date_format(F.date_sub(local_time(spark, F.col("ts"), zone), days), "yyyyMMdd")


def start_windowed_totals(
    spark: SparkSession, stream: DataFrame, out: str, checkpoint: str, lateness_days: int = 2,
    zone: str = DEFAULT_ZONE, trigger: str | None = None, available_now: bool = False,
) -> list[StreamingQuery]:
    """Paid totals per order day without late orders, which go to a table of their own.

    An order is late by its own day and its own broker time, whatever else has
    arrived, so reruns agree.  Totals are kept per broker day and order day and
    upserted while open; the state of a broker day is released once newer
    messages are more than a day ahead.  ``read_windowed_totals`` adds them up.
    """
    kept = ops.with_measures(ops.kept_orders(stream))
    late = _late(spark, lateness_days, zone)
    on_time = kept.where(~late).withWatermark("ts", "1 day").groupBy(F.window("ts", "1 day"), "day").agg(
        F.sum("paid").cast("long").alias("paid_orders"), F.sum("paid_fee").cast("long").alias("revenue")
    )

    def upsert(updated: DataFrame, batch_id: int) -> None:
        arrived = F.date_format("window.start", "yyyyMMddHH").alias("arrived")
        _write_partition(updated.select("day", "paid_orders", "revenue", arrived), f"{out}/totals", "arrived", "day")

    totals = on_time.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", f"{checkpoint}/totals")
    rest = kept.where(late).writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/late")
    return [_trigger(totals, trigger, available_now).start(), _trigger(rest, trigger, available_now).start(f"{out}/late")]


def read_windowed_totals(spark: SparkSession, out: str) -> DataFrame:
    """Paid orders and revenue per order day, of all broker days."""
    parts = spark.read.schema("paid_orders long, revenue long, arrived string, day string").parquet(f"{out}/totals")
    return parts.groupBy("day").agg(F.sum("paid_orders").alias("paid_orders"), F.sum("revenue").alias("revenue"))


ARCHIVE = T.StructType([
    *(ORDER_MESSAGES[c] for c in ("topic", "partition", "offset", "ts")), *ORDER_SCHEMA.fields,
    T.StructField("day", T.StringType()), T.StructField("paid", T.IntegerType()), T.StructField("paid_fee", T.LongType()),
])


def start_order_archive(
    stream: DataFrame, path: str, quarantine: str, checkpoint: str, trigger: str | None = None, available_now: bool = False,
) -> StreamingQuery:
    """Store decoded orders for good, and rejected messages with their reason in ``quarantine``.

    Each batch adds its orders to a table that is merged by order id when it is
    read, so the earliest copy of an order stands for it, also when it arrives
    last or carries another day.  The stream needs no state and drops nothing
    for lateness.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        added = arrivals.batch_name(checkpoint, batch_id)
        decoded = ops.decoded_once(batch)
        try:
            kept = decoded.where("reason is null").drop("value", "reason")
            arrivals.add_rows(ops.first_delivery(ops.with_measures(kept)).select(*ARCHIVE.names), path, added)
            rejected = decoded.where("reason is not null").select(*ops.POSITION, "value", "reason")
            _write_partition(rejected.withColumn("added", F.lit(added)), quarantine, "added")
        finally:
            decoded.unpersist()

    writer = stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger, available_now).start()


def read_order_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every stored order once; messages without an order id are orders of their own."""
    return ops.first_delivery(arrivals.read_rows(spark, path, ARCHIVE))


def read_archive_totals(spark: SparkSession, path: str) -> DataFrame:
    """Paid orders and revenue per day of all stored orders, each counted by its earliest copy."""
    return ops.paid_totals(read_order_archive(spark, path), "day")


def read_totals(spark: SparkSession, out: str) -> DataFrame:
    """The per-day totals table written by ``start_running_totals``."""
    return spark.read.schema("paid_orders long, revenue long, day string").parquet(out).select(
        "day", "paid_orders", "revenue"
    )


def read_batch_metrics(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema("day string, paid_orders long, revenue long, batch_id long").parquet(out).select(
        "batch_id", "day", "paid_orders", "revenue"
    )


def publish(orders: DataFrame, brokers: str, topic: str) -> None:
    """Write decoded orders to a topic as keyed JSON; the batch writer flushes before returning."""
    (
        ops.publish_frame(orders).write.format("kafka")
        .option("kafka.bootstrap.servers", brokers).option("topic", topic).save()
    )
