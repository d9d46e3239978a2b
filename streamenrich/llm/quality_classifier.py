"""Quality classifier: a sparse ensemble of rules over text statistics.

A small random forest is fitted to labelled texts. Every path from a root to a node becomes a rule,
a conjunction of comparisons; logistic regression with a lasso penalty weighs the rules and drops
most of them. What is left is compiled into one Spark column expression, so scoring needs neither
the forest nor a user function.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.llm.text import (
    lines, plain_counts, ratio, read_documents, whole, words)
from streamenrich.operators.common import materialize

STATISTICS = ("word_count", "word_length", "symbols", "shouts", "capitals", "stop_words",
              "distinct_words", "repeated_lines")

#: A comparison: statistic, threshold, and whether values up to the threshold satisfy it.
Condition = tuple[str, float, bool]


@dataclass(frozen=True)
class RuleEnsemble:
    """``score = 1 / (1 + exp(-(intercept + sum of the weights of the rules that hold)))``."""

    intercept: float
    weights: dict[frozenset[Condition], float]

    def score(self) -> Column:
        """The score as an expression on the columns named in ``STATISTICS``."""
        logit = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            logit = logit + F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-logit))


def holds(rule: frozenset[Condition]) -> Column:
    tests = [F.col(s) <= t if below else F.col(s) > t for s, t, below in sorted(rule)]
    return reduce(lambda a, b: a & b, tests)


def with_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the statistics of each text as doubles, replacing columns of these names."""
    kept = [F.col(f"`{c}`") for c in df.columns if c not in STATISTICS]
    parts = df.select(*kept, whole(text).alias("_text"), words(text).alias("_words"),
                      lines(text).alias("_lines"))
    counts = plain_counts("_text", "_words", "_lines")
    counts["n_distinct"] = F.size(F.array_distinct("_words"))
    n = F.col("_n.n_words")
    return parts.select(*kept, F.struct(*[c.alias(k) for k, c in counts.items()]).alias("_n")).select(
        *kept,
        n.cast("double").alias("word_count"),
        ratio(F.col("_n.word_chars"), n).alias("word_length"),
        ratio(F.col("_n.n_symbols"), n).alias("symbols"),
        ratio(F.col("_n.n_shouts"), n).alias("shouts"),
        ratio(F.col("_n.n_capitals"), F.col("_n.word_chars")).alias("capitals"),
        ratio(F.col("_n.n_stop_words"), n).alias("stop_words"),
        ratio(F.col("_n.n_distinct"), n).alias("distinct_words"),
        ratio(F.col("_n.n_dup_lines"), F.col("_n.n_lines")).alias("repeated_lines"))


def path_rules(forest) -> list[frozenset[Condition]]:
    """The distinct rules of a forest: one for each node below a root."""
    found: dict[frozenset[Condition], None] = {}

    def walk(node, path: frozenset[Condition]) -> None:
        if path:
            found[path] = None
        if node.subtreeDepth() == 0:
            return
        name, at = STATISTICS[node.split().featureIndex()], node.split().threshold()
        walk(node.leftChild(), path | {(name, at, True)})
        walk(node.rightChild(), path | {(name, at, False)})

    for tree in forest.trees:
        walk(tree._java_obj.rootNode(), frozenset())
    return list(found)


def fit(examples: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.001,
        seed: int = 7) -> RuleEnsemble:
    """Fit an ensemble to ``examples``: the statistics and ``label`` (0 or 1).

    With no example of one of the labels there is nothing to tell apart, and every text scores the
    same: the smoothed share of label 1, which is 0.5 without any example.
    """
    examples = materialize(
        VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(examples))
    n, ones = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if ones in (0, n):
        share = (ones + 1) / (n + 2)
        return RuleEnsemble(log(share / (1 - share)), {})
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(examples)
    rules = path_rules(forest)
    names = [f"r{i}" for i in range(len(rules))]
    held = VectorAssembler(inputCols=names, outputCol="rules").transform(examples.select(
        "label", *[holds(r).cast("double").alias(name) for name, r in zip(names, rules)]))
    lasso = LogisticRegression(
        featuresCol="rules", regParam=penalty, elasticNetParam=1.0, standardization=False,
        maxIter=60).fit(held.select("label", "rules"))
    weights = {r: float(w) for r, w in zip(rules, lasso.coefficients) if w != 0.0}
    return RuleEnsemble(float(lasso.intercept), weights)


def labelled(documents: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> DataFrame:
    """Statistics and label of up to ``max_examples`` labelled documents, chosen by a hash of the id.

    The bound keeps the cost of fitting the same at every corpus size. The chosen labels are small
    for the same reason, so they are broadcast to the scan of the documents.
    """
    chosen = (labels.filter("doc_id is not null and quality in (0, 1)")
              .select("doc_id", F.col("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_examples))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return with_statistics(texts).select("label", *STATISTICS)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the ids, kept out of fitting to measure the classifier on."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 3 == 1


def classify(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score`` (0 to 1, higher for better texts) and ``predicted`` (1 from a score of 0.5).

    One row per input row. A null or empty text has zero statistics and is scored by them. Columns
    named ``score`` or ``predicted`` are replaced.
    """
    rows = documents.drop("score", "predicted").select(F.struct("*").alias("_row"), "text")
    scored = with_statistics(rows).select("_row.*", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_to_labels(spark: SparkSession, tables: str) -> RuleEnsemble:
    """Fit to the table ``labels``, without the held-out ids."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").filter(~held_out())
    return fit(labelled(read_documents(spark, tables), labels))


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's quality score, and whether its label was held out of fitting."""
    documents = read_documents(spark, tables).select("doc_id", "text", held_out().alias("held_out"))
    return classify(documents, fit_to_labels(spark, tables)).select(
        "doc_id", "held_out", "score", "predicted")
