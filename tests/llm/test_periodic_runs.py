"""Periodic runs against brute force, on made-up texts."""

import hashlib
import random
import time

from streamenrich.llm import periodic_runs
from tests.llm.rows import documents, frame, words_of


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = q
        while i < len(words):
            first = i
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            if i - first >= q and i - first + q >= 12:
                found.setdefault((first - q, i - first + q), q)  # smaller periods come first
            i += 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up_words(rng):
    words = []
    while rng.random() < .85:
        part = [rng.choice("ab" if rng.random() < .5 else "abcdefgh") for _ in range(rng.randint(1, 12))]
        words += part * rng.choice([1, 1, 2, 3, 9]) + part[:rng.randint(0, len(part))]
        if words and rng.random() < .3:
            words += words[-rng.randint(1, len(words)):]
    return words[:300]


def test_runs_are_those_of_brute_force():
    rng, total = random.Random(1), 0
    for _ in range(2_000):
        words = made_up_words(rng)
        want = plain_runs(words)
        total += len(want)
        assert periodic_runs.find_runs(words) == want, words
    assert total > 5_000


def test_a_text_of_one_word_takes_no_quadratic_time():
    began = time.monotonic()
    assert periodic_runs.find_runs(["go"] * 200_000) == [(0, 200_000, 1)]
    block = [str(i % 97) for i in range(500)]
    assert (0, 200_000, 500) in periodic_runs.find_runs(block * 400)
    assert time.monotonic() - began < 60


def test_documents_without_the_repeats_of_runs(spark):
    rows = documents() + [(300, " ".join("one two three".split() * 9), None, None, None)]
    got = periodic_runs.describe_runs(frame(spark, rows).withColumnRenamed("lang", "runs")).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    texts = {r[0]: r[1] for r in rows}
    assert len(got) == len(rows) and sum(r.n_runs for r in got) > 2
    for r in got:
        words = [w.decode() for w in words_of(texts[r.doc_id])]
        runs = plain_runs(words)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert r.n_runs == len(runs)
        assert r.runs_sha256 == digest("".join(f"{s},{n},{q}\n" for s, n, q in runs))
        assert r.collapsed_sha256 == digest(" ".join(w for i, w in enumerate(words) if i not in gone))
        best = min(((-n, s, q) for s, n, q in runs), default=None)
        want = (best[1], -best[0], best[2], 1000 * -best[0] // best[2]) if best else (None,) * 4
        assert (r.start, r.length, r.period, r.exponent_milli) == want
    assert periodic_runs.describe_runs(frame(spark, [])).count() == 0
