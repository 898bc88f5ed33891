"""Quality rules as a short-circuit cascade, with DataFrame functions only.

Rules are column conditions that reject a document.  A document needs only one
of them to fail, so the order decides how much work is done but not the result:
each rule's running time and share of rejected rows are measured on a sample,
and rules run by rejections per second, each only where no earlier one rejected.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.plans.storage import materialize

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
RUN = 5  # words in a window that counts as repeated


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _count_of(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def _words(text: Column) -> Column:
    bare = F.btrim(text, F.lit(WHITE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"[{WHITE}]+"))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``RUN`` words found twice or more."""
    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - RUN),
                           lambda i: F.xxhash64(*[hashes[i + k] for k in range(RUN)]))

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        twice = _once(placed, lambda s: F.filter(s, lambda x, i: (F.get(s, i - 1)["run"] == x["run"])
                                                 | (F.get(s, i + 1)["run"] == x["run"])))
        starts = F.sort_array(F.transform(F.filter(twice, lambda x: x.isNotNull()), lambda x: x["at"]))
        return F.aggregate(starts, F.struct(F.lit(0).alias("sum"), F.lit(-RUN).alias("last")), lambda acc, at: F.struct(
            (acc["sum"] + F.least(F.lit(RUN), at - acc["last"])).alias("sum"), at.alias("last")))["sum"]

    return F.when(F.size(words) < RUN, 0).otherwise(_once(
        F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _once(
            windows(hashes), lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with word, symbol, line and repetition counts of the whole text."""
    lines = F.filter(F.split(_text(), "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    counts = _once(_words(_text()), lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                                    _repeated_words(w).cast("long").alias("n_repeat_words")))
    repeated = _once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return (docs.withColumn("_counts", counts)
            .withColumns({"n_words": F.col("_counts.n_words"),
                          "word_chars": F.char_length(F.translate(_text(), WHITE, "")).cast("long"),
                          "n_symbols": _count_of(_text(), SYMBOLS).cast("long"),
                          "n_dup_lines": repeated.cast("long"),
                          "n_repeat_words": F.col("_counts.n_repeat_words")})
            .drop("_counts"))


def standard_rules() -> dict[str, Column]:
    """Conditions that reject a document, over its text and the statistics above."""
    return {
        "symbols": 5 * F.col("n_symbols") > F.col("n_words"),
        "word_length": ~F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words")),
        "shouting": 2 * _count_of(_text(), CAPITALS) > F.col("word_chars"),
        "exclamations": 4 * _count_of(_text(), "!") > F.col("n_words"),
    }


def order_rules(spark: SparkSession, rows: DataFrame, rules: dict[str, Column], sample_rows: int = 2000) -> list[str]:
    """Rule names by rejections per second, measured on up to ``sample_rows`` rows."""
    sample = materialize(spark, rows.limit(sample_rows), "rule_sample")

    def run(rule: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule)).first()[0]
        return time.perf_counter() - began, rejected

    run(F.lit(False))
    idle = min(run(F.lit(False))[0] for _ in range(2))
    gain = {}
    for name, rule in rules.items():
        seconds, rejected = min(run(rule) for _ in range(2))
        gain[name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: -gain[name])


def cascade(rules: dict[str, Column], order: list[str]) -> Column:
    """The first rule in ``order`` that rejects a row, or null; later rules are not evaluated."""
    chain = F
    for name in order:
        chain = chain.when(rules[name], F.lit(name))
    return chain.otherwise(F.lit(None).cast("string")) if order else F.lit(None).cast("string")


def judge(spark: SparkSession, docs: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """``docs`` with the text statistics, ``base_failed`` and ``kept``.

    A document fails at the base with fewer than ten words or more than a fifth
    of its words in repeated passages; the others go through the cascade.  Null
    texts count as empty and fail.  Every row gets its own verdict, repeated
    rows too; existing columns with the new names are replaced.
    """
    rules = standard_rules() if rules is None else rules
    rows = text_statistics(docs).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    order = order_rules(spark, text_statistics(docs.limit(2000)), rules)
    return rows.withColumn("kept", ~F.col("base_failed") & cascade(rules, order).isNull())
