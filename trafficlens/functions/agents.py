"""User-agent classification expressions compiled from a rule table.

A rule is (kind, priority, pattern, name, version).  Within a kind the matching
rule with the lowest priority wins; its name is the family, and its version is
the rule's fixed version or, when that is null, the pattern's first captured
group.  Patterns are case-sensitive Java regular expressions searched anywhere
in the agent.  No match, an empty agent or ``-`` gives ``unknown``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"
KINDS = ("browser", "os")


@dataclass(frozen=True)
class Rule:
    kind: str
    priority: int
    pattern: str
    name: str
    version: str | None


def classify(ua: Column, rules: list[Rule], kind: str) -> Column:
    """A struct (name, version) for one kind of rule."""
    unknown = F.struct(F.lit(UNKNOWN).alias("name"), F.lit(UNKNOWN).alias("version"))
    chosen = sorted((r for r in rules if r.kind == kind), key=lambda r: r.priority)
    expr = None
    for r in chosen:
        version = F.lit(r.version) if r.version is not None else F.regexp_extract(ua, r.pattern, 1)
        hit = F.struct(F.lit(r.name).alias("name"), version.alias("version"))
        cond = ua.rlike(r.pattern)
        expr = F.when(cond, hit) if expr is None else expr.when(cond, hit)
    classified = unknown if expr is None else expr.otherwise(unknown)
    return F.when(ua.isNull() | (ua == "") | (ua == "-"), unknown).otherwise(classified)


def agent_columns(ua: Column, rules: list[Rule]) -> dict[str, Column]:
    """browsername, browserversion, osname, osversion for an agent column."""
    browser = classify(ua, rules, "browser")
    os_ = classify(ua, rules, "os")
    return {
        "browsername": browser["name"],
        "browserversion": browser["version"],
        "osname": os_["name"],
        "osversion": os_["version"],
    }
