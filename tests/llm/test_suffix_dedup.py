"""Removal of strings that occurred before, against brute force, on made-up texts."""

import random

import pytest

from streamenrich.llm import prefix_free, suffix_dedup
from tests.llm.rows import documents, frame


def plain_first_strings(rows, length):
    """Rows of different texts have different ids here; repeated rows are one document."""
    seen, want = set(), {}
    for doc_id, text in sorted({(r[0], r[1]) for r in rows}, key=lambda r: (r[0] is not None, r[0] or 0)):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone.update(range(i, i + length))
            seen.add(data[i:i + length])
        spans = sum(i - 1 not in gone for i in gone)
        want[doc_id] = (len(data), len(gone), spans, bytes(b for i, b in enumerate(data) if i not in gone))
    return want


def odd_rows():
    rng = random.Random(5)
    long = " ".join(str(rng.random()) for _ in range(70_000))  # crosses the slices that are hashed together
    texts = ["a" * 500, "b" + "a" * 300, long, long[9_000:9_400] + "é" + long[-200:], "ab" * 200, "x" * 99, "x" * 99]
    return documents() + [(300 + i, t, None, None, None) for i, t in enumerate(texts)] + [(None, "a" * 150, "", "", 0)]


@pytest.mark.parametrize("group_size", [20_000, 1])
def test_strings_that_occurred_before_go(spark, monkeypatch, group_size):
    monkeypatch.setattr(suffix_dedup, "GROUP_SIZE", group_size)
    want = plain_first_strings(odd_rows(), 100)
    docs = frame(spark, odd_rows()).withColumnsRenamed({"lang": "version", "source": "anchor"})
    got = suffix_dedup.keep_first_strings(docs).collect()
    assert len(got) == len(odd_rows())
    assert sum(w[1] for w in want.values()) > 5_000
    for r in got:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[r.doc_id], r.doc_id


def test_empty_table_has_no_rows(spark):
    assert suffix_dedup.keep_first_strings(frame(spark, [])).count() == 0


def test_suffix_order_finds_every_later_repeat():
    rng = random.Random(3)
    for _ in range(200):
        length = rng.choice([8, 12, 20, 100])
        base = bytes(rng.choice(b"ab\0\xff") for _ in range(300))
        strings = [base[a:a + rng.randint(0, 150)] + b"a" * rng.choice([0, 3, 200]) for a in rng.sample(range(200), 9)]
        seen, want, start = set(), [], 0
        for s in strings:
            for i in range(len(s) - length + 1):
                if s[i:i + length] in seen:
                    want.append(start + i)
                seen.add(s[i:i + length])
            start += len(s)
        assert prefix_free.later_repeats(strings, length).tolist() == want
