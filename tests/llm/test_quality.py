"""Quality rules against plain Python, and the classifier on made-up good and bad texts."""

import re
from collections import Counter

from pyspark.sql import functions as F

from streamenrich.llm import quality_classifier as qc
from streamenrich.llm import quality_rules as qr
from tests.llm.rows import documents, frame, passages, words_of


def test_counts_and_base_rules(spark):
    got = {r.doc_id: r for r in qr.judge(frame(spark).withColumn("n_words", F.lit("clash"))).collect()}
    for doc_id, text, *_ in documents():
        words, text, covered = words_of(text), text or "", set()
        seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        for i in range(len(words) - 7):
            if seen[tuple(words[i:i + 8])] > 1:
                covered.update(range(i, i + 8))
        lines = [x for x in text.split("\n") if x.encode().split()]
        row = got[doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(len(w.decode()) for w in words), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row.base_failed and row.kept)


def test_rules_keep_prose_and_drop_junk(spark):
    """Made up: prose, the same with symbols on each word, and the same in capitals."""
    prose = "The river of the north was high and it ran to the sea with a loud noise in the night. " \
            "Nobody that lived by it could sleep, for the water had taken two bridges on its way."
    texts = [prose, prose.replace(" ", "### "), prose.upper(), " ".join(["menu |"] * 40)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.kept for r in qr.judge(df).orderBy("doc_id").collect()] == [True, False, False, False]


def test_classifier_on_held_out_texts(spark):
    """Made up: texts are bad if their words carry symbols."""
    rows = [(i, t.replace(" ", "$ ") if i % 3 == 0 else t, i % 3 != 0)
            for i, t in enumerate(passages(2, 150) + passages(3, 150)) if len(words_of(t)) > 5]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    labels = docs.select("doc_id", F.col("good").cast("int").alias("quality"))
    model = qc.fit(qc.labelled(docs, labels.filter(~qc.held_out())))
    assert 0 < len(model.weights) < 100
    scored = qc.classify(docs.withColumn("symbols", F.lit("clash")), model)
    assert scored.columns == ["doc_id", "text", "good", "symbols", "score", "predicted"]
    right = scored.filter(qc.held_out()).select(F.avg((F.col("predicted") == F.col("good").cast("int")).cast("int")))
    assert right.first()[0] > 0.95


def test_classifier_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = qc.fit(qc.labelled(frame(spark), labels))
    assert {r.score for r in qc.classify(frame(spark), model).collect()} == {0.5}
    assert qr.judge(frame(spark, [])).count() == 0
