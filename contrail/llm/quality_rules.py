"""Quality rules: measure every document once, then decide by versioned policies.

The ledger holds each document's measurements and one bit for every rule it fails.
A policy is a set of rules, so keeping or dropping a document is one bitwise test, and
a policy can be changed or compared without reading a text again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

#: Rules in the order of their bits; append new ones at the end, so that stored ledgers stay valid.
RULES: dict[str, Callable[[], Column]] = {
    "too_few_words": lambda: F.col("n_words") < 50,
    "repeated_phrases": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "symbols": lambda: 10 * F.col("n_symbols") > 3 * F.col("n_words"),
    "repeated_lines": lambda: 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
    "short_words": lambda: F.col("word_chars") < 2 * F.col("n_words"),
    "long_words": lambda: F.col("word_chars") > 15 * F.col("n_words"),
}


@dataclass(frozen=True)
class Policy:
    """A named, versioned set of rules; a document that fails one of them is dropped."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", 1, ("too_few_words", "repeated_phrases"))
STANDARD = Policy("standard", 1, tuple(RULES))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(words: Column) -> Column:
    """How many words lie in runs of three words that the text has twice or more."""

    def runs(w: Column) -> Column:
        return F.transform(
            F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
            lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("run"), i.alias("at")),
        )

    def repeated(s: Column) -> Column:  # equal runs are neighbours
        same = lambda x, y: F.coalesce(x["run"] == y["run"], F.lit(False))
        at = F.transform(s, lambda x, k: F.when(same(x, F.get(s, k - 1)) | same(x, F.get(s, k + 1)), x["at"]))
        return F.sort_array(F.filter(at, lambda x: x.isNotNull()))

    def covered(p: Column) -> Column:
        new = F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, x: total + x)

    return _let(words, lambda w: _let(F.sort_array(runs(w)), lambda s: _let(repeated(s), covered)))


def rule_ledger(documents: DataFrame) -> DataFrame:
    """Per document: its measurements and ``failed``, a bit for each rule of ``RULES`` that it fails.

    Words stand between ASCII white space.  A null text has none and so fails
    ``too_few_words``, as an empty one does.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, SPACE) != "")
    line_counts = _let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct")))
    word_counts = _let(words, lambda w: F.struct(F.size(w).alias("all"), _repeated_words(w).alias("repeated")))
    measured = documents.select(
        "doc_id",
        F.inline(F.array(F.struct(
            word_counts.alias("words"),
            line_counts.alias("lines"),
            F.length(_without(text, SPACE)).cast("long").alias("word_chars"),
            (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        ))),
    ).select(
        "doc_id",
        F.col("words.all").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.col("lines.all") - F.col("lines.distinct")).cast("long").alias("n_dup_lines"),
        F.col("words.repeated").alias("n_repeat_words"),
        F.col("lines.all").cast("long").alias("n_lines"),
    )
    bits = [F.when(rule(), F.lit(1 << bit).cast("long")).otherwise(F.lit(0).cast("long")) for bit, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask).cast("long")) == 0


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it drops."""
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask).cast("long")).alias("failed")).count()
    rules = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit"))
        for rule in policy.rules
    ]))
    return (
        patterns.select("failed", "count", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this"),
        )
    )


def rule_verdicts(documents: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The ledger with the verdicts of the base policy and of ``policy``."""
    return rule_ledger(documents).select(
        "*", (~passes(BASE)).alias("base_failed"), (passes(BASE) & passes(policy)).alias("kept")
    )


def run_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return rule_verdicts(spark.read.parquet(f"{folder}/documents.parquet"))
