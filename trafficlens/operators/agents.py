"""User-agent enrichment and rule-table checks.

The rule table is configuration (tens of rows), so it is read to the driver
once, checked, and compiled into one ``CASE WHEN ... RLIKE`` chain per kind.
The chain runs inside whole-stage codegen on the JVM, once per *distinct*
agent; results join back on the agent text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.agents import KINDS, Rule, agent_columns

AGENT_COLUMNS = ("browsername", "browserversion", "osname", "osversion")
MAX_RULES = 10_000  # a rule table is configuration; refuse anything larger


def _checked_columns(rules: DataFrame) -> DataFrame:
    """Rules with ``_ok`` (pattern compiles as a Java regex) and ``_groups`` (capturing groups)."""
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), F.col("pattern"))
    # Capturing groups: '(' not escaped, outside character classes, and not '(?'
    # unless it is a named group '(?<name>'.
    stripped = F.regexp_replace(F.regexp_replace(F.col("pattern"), r"\\.", ""), r"\[[^\]]*\]", "")
    groups = F.regexp_count(stripped, F.lit(r"\((?!\?)|\(\?<(?![=!])"))
    return rules.select(
        "kind", "priority", "pattern", "name", "version",
        compiled.isNotNull().alias("_ok"), groups.alias("_groups"),
    )


def rule_problems(rules: DataFrame) -> DataFrame:
    """One row per problem: bad_pattern, no_group, bad_kind, dup_priority."""
    base = _checked_columns(rules)
    bad_pattern = base.where(F.col("pattern").isNotNull() & ~F.col("_ok")).withColumn(
        "problem", F.lit("bad_pattern")
    )
    no_group = base.where(
        F.col("version").isNull() & F.col("_ok") & (F.col("_groups") == 0)
    ).withColumn("problem", F.lit("no_group"))
    bad_kind = base.where(~F.coalesce(F.col("kind").isin(*KINDS), F.lit(False))).withColumn(
        "problem", F.lit("bad_kind")
    )
    counts = rules.distinct().groupBy("kind", "priority").agg(F.count("*").alias("_n"))
    dup = (
        base.join(counts.where(F.col("_n") > 1), ["kind", "priority"], "left_semi")
        .withColumn("problem", F.lit("dup_priority"))
    )
    cols = ["kind", "priority", "pattern", "problem"]
    return (
        bad_pattern.select(cols)
        .unionByName(no_group.select(cols))
        .unionByName(bad_kind.select(cols))
        .unionByName(dup.select(cols))
        .distinct()
    )


def load_rules(rules: DataFrame, check: bool = True) -> list[Rule]:
    """Read and check the rule table in one pass; any problem stops the classification job.

    The table is configuration, read whole only up to ``MAX_RULES`` rows; the
    regex checks run on the JVM as part of the same read.
    """
    rows = _checked_columns(rules).distinct().limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"user-agent rule table has more than {MAX_RULES} rules")
    if check:
        seen: dict[tuple, int] = {}
        for r in rows:
            seen[(r.kind, r.priority)] = seen.get((r.kind, r.priority), 0) + 1
        bad = [
            (r.kind, r.priority, r.pattern)
            for r in rows
            if (r.pattern is not None and not r._ok)
            or (r.version is None and r._ok and r._groups == 0)
            or r.kind not in KINDS
            or seen[(r.kind, r.priority)] > 1
        ]
        if bad:
            raise ValueError(f"user-agent rule table has problems, e.g. {bad[:5]}")
    return [Rule(r.kind, r.priority, r.pattern, r.name, r.version) for r in rows]


def classify_agents(agents: DataFrame, rules: list[Rule]) -> DataFrame:
    """For distinct agents ``agents(ua)``: browsername, browserversion, osname, osversion."""
    return agents.select("ua", *[c.alias(n) for n, c in agent_columns(F.col("ua"), rules).items()])


def ua_enrich(lines: DataFrame, rules: list[Rule]) -> DataFrame:
    """Attach the four agent columns to every row of ``lines`` by its ``ua``."""
    classes = classify_agents(lines.select("ua").distinct(), rules).withColumnRenamed("ua", "_dim_ua")
    return lines.join(classes, lines["ua"].eqNullSafe(classes["_dim_ua"]), "left").drop("_dim_ua")
