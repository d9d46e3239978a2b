"""Quality rules: a table of thresholds, compiled into one projection of JVM-side expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.llm.text import (
    lines, plain_counts, ratio, read_documents, total, whole, words)

#: Words in each window that ``n_repeat_words`` compares.
WINDOW = 8

#: Counts that the statistics are made of, all over the whole text.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_stop_words", "n_shouts", "n_capitals")


@dataclass(frozen=True)
class Rule:
    """Keep a text only if ``low <= statistic <= high``; None leaves an end open."""

    statistic: str
    low: float | None = None
    high: float | None = None


#: Fewer than 20 words, or over 30% of them in repeated windows: not worth judging further.
BASE_RULES = (Rule("n_words", low=20), Rule("repeat_ratio", high=0.3))

RULES = (
    Rule("mean_word_length", low=2, high=20),
    Rule("symbol_ratio", high=0.1),
    Rule("shout_ratio", high=0.3),
    Rule("capital_ratio", high=0.5),
    Rule("stop_word_ratio", low=0.02),
    Rule("duplicate_line_ratio", high=0.5),
)


def with_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts named in ``COUNTS`` (longs), replacing columns of these names.

    Repeated windows are found by their 64-bit hashes: a text whose windows all differ, as most do,
    costs one pass; only the others sort their windows to mark the words that these cover.
    """
    kept = [F.col(f"`{c}`") for c in df.columns if c not in COUNTS]
    step = df.select(*kept, F.struct(whole(text).alias("text"), words(text).alias("words")).alias("_q"))
    step = step.select(
        *kept,
        F.col("_q.text").alias("_text"), F.col("_q.words").alias("_words"), lines("_q.text").alias("_lines"),
        F.transform("_q.words", lambda w: F.xxhash64(w)).alias("_hashes"))
    for span in (1, 2, 4):  # each pass joins two neighbouring spans, up to windows of 8 words
        step = step.withColumn("_hashes", F.transform(
            "_hashes", lambda h, i: F.xxhash64(h, F.get("_hashes", i + span))))
    step = step.withColumn("_windows", F.slice(
        "_hashes", 1, F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0)))).drop("_hashes")
    step = step.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    again = F.filter("_sorted", lambda x, k: F.coalesce(F.get("_sorted", k - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get("_sorted", k + 1)["h"] == x["h"], F.lit(False)))
    step = step.withColumn("_again", F.sort_array(F.transform(again, lambda x: x["i"])))
    covered = total(F.transform("_again", lambda i, k: F.least(
        F.lit(WINDOW), i - F.coalesce(F.get("_again", k - 1), F.lit(-WINDOW))).cast("long")))
    counts = plain_counts("_text", "_words", "_lines")
    counts["n_repeat_words"] = F.coalesce(covered, F.lit(0))
    return step.select(*kept, *[counts[c].alias(c) for c in COUNTS])


def statistics() -> dict[str, Column]:
    """The statistics that rules may name, as expressions on the counts."""
    n = F.col("n_words")
    return {
        "n_words": n.cast("double"),
        "mean_word_length": ratio(F.col("word_chars"), n),
        "symbol_ratio": ratio(F.col("n_symbols"), n),
        "shout_ratio": ratio(F.col("n_shouts"), n),
        "capital_ratio": ratio(F.col("n_capitals"), F.col("word_chars")),
        "stop_word_ratio": ratio(F.col("n_stop_words"), n),
        "duplicate_line_ratio": ratio(F.col("n_dup_lines"), F.col("n_lines")),
        "repeat_ratio": ratio(F.col("n_repeat_words"), n),
    }


def compile_rules(rules: tuple[Rule, ...]) -> Column:
    """One boolean expression: true if every rule holds."""
    known, test = statistics(), F.lit(True)
    for rule in rules:
        if rule.low is not None:
            test = test & (known[rule.statistic] >= rule.low)
        if rule.high is not None:
            test = test & (known[rule.statistic] <= rule.high)
    return test


def judge(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES,
          base_rules: tuple[Rule, ...] = BASE_RULES) -> DataFrame:
    """Add the counts of each text, ``base_failed`` and ``kept``.

    One row per input row, repeated rows included. A null, empty or blank text has zero counts and
    fails the base rules. The added columns replace input columns of the same names. There is no
    shuffle and no user function.
    """
    counted = with_counts(df.drop("base_failed", "kept"), text)
    return (counted.withColumn("base_failed", ~compile_rules(base_rules))
            .withColumn("kept", ~F.col("base_failed") & compile_rules(rules)))


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document with its counts and the verdict of the quality rules."""
    return judge(read_documents(spark, tables).select("doc_id", "text")).drop("text")
