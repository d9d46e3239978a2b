"""Small made-up documents, with the odd cases that every operator has to take."""

import random

SPACE = " \t\n\r\x0b\x0c"


def words_of(text):
    return (text or "").encode().split()


def passages(seed=1, count=60):
    """Made-up texts of random words; some share passages, lines or everything."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 4)))
    shared = [" ".join(word() for _ in range(50)) for _ in range(3)]
    texts = []
    for i in range(count):
        lines = [" ".join(word() for _ in range(rng.randint(1, 30))) for _ in range(rng.randint(1, 6))]
        if i % 3 == 0:
            lines.insert(rng.randint(0, len(lines)), rng.choice(shared))
        if i % 7 == 0 and texts:
            lines += texts[-1].split("\n")[:4]
        texts.append("\n".join(lines))
    texts += [texts[0], texts[0] + " ", texts[5] + " x", "\n".join(["same line"] * 8), "go " * 90]
    return texts


def documents():
    """Rows of (doc_id, text, lang, source, n_chars): passages, then nulls, blanks, ties and repeats."""
    rows = [(i, t, "en", f"s{i % 4}", len(t)) for i, t in enumerate(passages())]
    rows += [(200, None, None, None, None), (201, "", "en", "s1", 0), (202, " \n\t ", "en", None, 4),
             (203, "One!", "en", "S1", 4), (204, "one!", None, "é", 4), (205, "a b \\ <x>", "en", "s1", 9)]
    return rows + [rows[3], rows[3]]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA).repartition(3)
