"""Rejecting low-quality documents by rules whose cutoffs have a controlled risk.

Each rule measures one kind of junk as a share between 0 and 1.  Its cutoff is
not set by hand: labelled documents show how many good ones a cutoff would
reject, and an exact binomial bound tells which cutoffs keep the rate of false
rejections under the allowed one.  Every length class (stratum) gets its own
cutoffs.  The allowed rate is divided among the rules, as each of them can
reject other good documents, and the error probability among all rules and
strata.  Within a rule cutoffs are tried from the laxest on until one fails.
So the rules together keep to the allowed rate in every stratum.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.tables import written

SYMBOLS = "#*$%&|<>"
SPACES = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
STEPS = 50  # cutoffs that a rule can have
LONG = 300  # words from which a document belongs to the second length class
RULES = ("symbols", "shouting", "repeated_lines", "repeated_words")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it in a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Positions inside runs of three words that occur at least twice in the text."""

    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - 3)
        return F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    # Most texts repeat nothing, which a set of the hashes tells without sorting.
    some = lambda runs: F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(_let(_sorted(runs), _covered))
    return F.when(F.size(words) < 3, 0).otherwise(_let(_let(words, runs), some))


def _sorted(runs: Column) -> Column:
    return F.array_sort(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))


def _covered(tagged: Column) -> Column:
    """Equal runs are neighbours; each covers its three positions, less those that an earlier one covers."""
    same = lambda a, b: F.coalesce(F.get(tagged, a)["run"] == F.get(tagged, b)["run"], F.lit(False))
    repeated = F.filter(F.sequence(F.lit(0), F.size(tagged) - 1), lambda i: same(i, i - 1) | same(i, i + 1))
    places = F.array_sort(F.transform(repeated, lambda i: F.get(tagged, i)["at"]))
    start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    step = lambda done, at: F.struct((done["n"] + F.least(F.lit(3), at - done["last"])).alias("n"), at.alias("last"))
    return F.aggregate(places, start, step, lambda done: done["n"])


def measured(rows: DataFrame) -> DataFrame:
    """``rows`` (doc, text) with the text's counts, ``base_failed``, and for each rule a step from 0 to ``STEPS``.

    Words are runs of anything but ASCII white space; a null text has none.
    The optimizer would move filters on the counts below them and so count
    several times; it moves none past the observation at the end.
    """
    letters, chars = F.char_length("text"), F.col("word_chars")
    with_word = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    step = lambda part, whole: F.coalesce(F.least(F.floor(STEPS * F.try_divide(part, whole)), F.lit(STEPS)), F.lit(0)).cast("int")
    return (
        rows.withColumn("text", F.coalesce("text", F.lit("")))
        .withColumn("words", F.array_remove(F.split("text", SPACES), ""))
        .withColumn("lines", with_word)
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", F.char_length(F.array_join("words", "")).cast("long"))
        .withColumn("n_symbols", (letters - F.char_length(F.translate("text", SYMBOLS, ""))).cast("long"))
        .withColumn("n_lines", F.size("lines"))
        .withColumn("n_dup_lines", (F.col("n_lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("n_repeat_words", _repeated_words(F.col("words")).cast("long"))
        .withColumn("n_capitals", letters - F.char_length(F.regexp_replace("text", r"\p{Lu}+", "")))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
        .withColumn("symbols", step(F.col("n_symbols"), chars))
        .withColumn("shouting", step(F.col("n_capitals"), chars))
        .withColumn("repeated_lines", step(F.col("n_dup_lines"), F.col("n_lines")))
        .withColumn("repeated_words", step(F.col("n_repeat_words"), F.col("n_words")))
        .withColumn("stratum", (F.col("n_words") >= LONG).cast("int"))
        .drop("text", "words", "lines", "n_lines", "n_capitals")
        .observe(f"measured_texts_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("texts"))
    )


def log_binomial_cdf(k: int, n: int, p: float) -> float:
    """Log of the probability of at most ``k`` successes in ``n`` trials, for ``k`` up to the mean."""
    log_term = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    total, ratio = 1.0, 1.0
    for i in range(k, 0, -1):  # terms shrink downwards from k
        ratio *= i / (n - i + 1) * (1 - p) / p
        total += ratio
        if ratio < 1e-17 * total:
            break
    return log_term + math.log(total)


def most_rejections(n: int, risk: float, error: float) -> int:
    """The most false rejections among ``n`` good documents that still show a rate under ``risk``; -1 if none do.

    With a true rate of ``risk`` or more, so few happen with probability ``error`` at most.
    """
    low, high = -1, int(n * risk)
    while low < high:
        k = (low + high + 1) // 2
        low, high = (k, high) if log_binomial_cdf(k, n, risk) <= math.log(error) else (low, k - 1)
    return low


def safe_cutoffs(measured_docs: DataFrame, labels: DataFrame, risk: float = 0.05, error: float = 0.05) -> dict[tuple[int, str], int]:
    """The step from which each rule rejects, by stratum and rule; a pair that is missing rejects nothing.

    ``measured_docs`` has the id as ``doc``; ``labels`` has ``doc`` and
    ``good``.  All labelled documents that pass the base rules are used.
    ``risk`` bounds the share of a stratum's good documents that all rules
    together reject.  Of the cutoffs whose false rejections stay under a rule's
    part of it, those are best that reject most bad documents more than good
    ones; the middle one is taken.
    """
    known = labels.where("doc is not null and good is not null").groupBy("doc").agg(F.min("good").alias("good"))
    steps = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.col(r).alias("step")) for r in RULES)))
    counts = (
        measured_docs.where("not base_failed").join(known, "doc")
        .select("stratum", "good", steps.alias("x")).groupBy("stratum", "good", "x.rule", "x.step").count()
        .collect()  # a row per stratum, label, rule and step at most
    )
    cutoffs = {}
    for stratum in (0, 1):
        for rule in RULES:
            mine = [r for r in counts if (r.stratum, r.rule) == (stratum, rule)]
            most = most_rejections(sum(r["count"] for r in mine if r.good), risk / len(RULES), error / (2 * len(RULES)))
            gains = {}
            for step in range(STEPS, 0, -1):
                good, bad = (sum(r["count"] for r in mine if r.good == x and r.step >= step) for x in (True, False))
                if good > most:
                    break
                gains[step] = bad - good
            best = max(gains.values(), default=0)
            if best > 0:
                steps_of_best = [step for step, gain in gains.items() if gain == best]
                cutoffs[stratum, rule] = steps_of_best[len(steps_of_best) // 2]
    return cutoffs


def verdict(cutoffs: dict[tuple[int, str], int]) -> Column:
    """Whether a measured document is kept."""
    rejected = F.col("base_failed")
    for (stratum, rule), step in cutoffs.items():
        rejected = rejected | ((F.col("stratum") == stratum) & (F.col(rule) >= step))
    return ~rejected


def judged(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", good: str = "quality") -> DataFrame:
    """Id, counts, ``base_failed`` and ``kept`` of every document.

    ``labels`` has the id and a column ``good`` (1 or 0).  Null and empty
    texts have no words and fail the base rules; repeated rows are judged alike.
    """
    table = written(measured(docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))), "measured-texts")
    cutoffs = safe_cutoffs(table, labels.select(F.col(id_column).alias("doc"), (F.col(good) == 1).alias("good")))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return table.select(F.col("doc").alias(id_column), *counts, verdict(cutoffs).alias("kept"), *RULES)


def kept_documents(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", good: str = "quality") -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    known = labels.select(F.col(id_column).alias("doc"), (F.col(good) == 1).alias("good"))
    # Cutoffs rest on labelled documents alone, so only those are measured twice.
    sample = texts.join(known.select("doc").distinct(), "doc", "left_semi")
    cutoffs = safe_cutoffs(measured(sample), known)
    rows = docs.select(F.struct("*").alias("doc"), F.col(text_column).alias("text"))
    return measured(rows).where(verdict(cutoffs)).select("doc.*")
