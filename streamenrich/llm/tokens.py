"""Token ids of whole texts, as little-endian unsigned 32-bit integers in a binary column."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Parts after which an encoder forgets those that it has not met since the last time. Up to twice as many are
#: held, in about 200 MB: most parts of a large corpus are rare, and the frequent ones stay.
REMEMBERED = 500_000

#: Parts of a text between which no token can lie: white space goes with the word after it, and a word
#: of letters and digits ends before a punctuation mark.
PARTS = re.compile(r"[ \n]*(?:[^\W_]+(?=[.,;:!?])|[^ \n]+)|[ \n]+")

#: White space for which libraries differ in where they split, letters newer than some of them, the letter
#: that becomes two characters in lower case, and the character that marks the first word of a text below.
UNUSUAL = ("[\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
           "\U00010000-\U0010ffff\u0130\\x00]")

#: Texts per look-up of words, and new words that are encoded at a time.
TOGETHER, NEW_TOGETHER = 1_500, 256

#: Steps of a tokenizer's normalizer that change nothing in lower-case ASCII words with single blanks.
IDLE_STEPS = [{"type": "NFC"}, {"type": "Lowercase"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}]


class Parts(dict):
    """The ids of each part met of late, as bytes; ``older`` has those met in the stretch before."""

    def __init__(self, definition: str, controls: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = not controls
        parts = json.loads(definition)
        normalizer = parts.get("normalizer") or {}
        steps = normalizer.get("normalizers", [normalizer])
        self.ignores_case = any(step.get("type") == "Lowercase" for step in steps)
        # Steps that leave lower-case ASCII words with single blanks as they are need not run on them.
        self.for_ascii = self.tokenizer
        if self.ignores_case and all(step in IDLE_STEPS for step in steps):
            self.for_ascii = Tokenizer.from_str(json.dumps(parts | {"normalizer": None}))
            self.for_ascii.encode_special_tokens = not controls

    def encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def learn(self, parts: set[str]) -> None:
        """Encode parts that each start with a blank, many in one text, and tell their ids apart by place.

        Where the tokenizer ignores case, ASCII letters have to be in lower case."""
        self.forget_unused()
        new = []
        for part in parts:
            if part not in self:
                if part in self.older:
                    self[part] = self.older[part]
                else:
                    new.append(part)
        self._encode_all([part for part in new if part.isascii()], self.for_ascii)
        self._encode_all([part for part in new if not part.isascii()], self.tokenizer)

    def _encode_all(self, new: list[str], tokenizer) -> None:
        for first in range(0, len(new), NEW_TOGETHER):
            some = new[first:first + NEW_TOGETHER]
            found = tokenizer.encode("".join(some), add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            places = np.fromiter((start for start, _end in found.offsets), np.int64, len(found.ids))
            ends = (4 * np.searchsorted(places, np.cumsum([len(part) for part in some]))).tolist()
            self.update(zip(some, [ids[a:b] for a, b in zip([0, *ends], ends)]))

    def __missing__(self, part: str) -> bytes:
        self.forget_unused()
        found = self.older.get(part)
        self[part] = found = self.encode(part) if found is None else found
        return found

    def forget_unused(self) -> None:
        if len(self) >= REMEMBERED:
            self.older = self.copy()
            self.clear()


def is_plain(text: str) -> bool:
    """Whether single blanks part the words of a text, and nothing else is around them."""
    return not ("  " in text or " \n" in text or "\n " in text
                or text[:1].isspace() or text[-1:].isspace())


class Encoder:
    """Encodes texts word by word, and each distinct word once.

    Tokenizers split a text at white space and punctuation before they look up tokens, so the ids of
    the parts are the ids of the text. A text with unusual characters is encoded in one go.
    """

    def __init__(self, definition: str, controls: bool = False):
        self.parts = Parts(definition, controls)
        names = [re.escape(t["content"]) for t in json.loads(definition).get("added_tokens") or []] if controls else []
        self.whole = "|".join([UNUSUAL, *names])

    def by_part(self, text: str) -> bytes:
        return b"".join(map(self.parts.__getitem__, PARTS.findall(text)))

    def encode(self, texts: list[str]) -> list[bytes]:
        whole = pc.match_substring_regex(pa.array(texts, pa.string()), self.whole).to_pylist()
        plain = [not is_whole and is_plain(text) for text, is_whole in zip(texts, whole)]
        by_word = iter(self.by_word([text for text, is_so in zip(texts, plain) if is_so]))
        return [next(by_word) if is_so else self.parts.encode(text) if is_whole else self.by_part(text)
                for text, is_so, is_whole in zip(texts, plain, whole)]

    def by_word(self, texts: list[str]) -> list[bytes]:
        """The ids of plain texts: Arrow finds their distinct words, and joins the ids of each text.

        A word goes with the blank before it. A null character in that place marks the first of a text. Where
        the tokenizer ignores case, words that differ in it are encoded once.
        """
        marked = pa.array(["\0" + text for text in texts], pa.string())
        words = pc.split_pattern(pc.ascii_lower(marked) if self.parts.ignores_case else marked, " ")
        coded = words.flatten().dictionary_encode()
        split = [(" " + word,) if word.isalnum() else PARTS.findall(word[1:] if word[:1] == "\0" else " " + word)
                 for word in coded.dictionary.to_pylist()]
        self.parts.learn({found[0] for found in split if found and found[0][0] == " "})
        known = self.parts.__getitem__
        ids = pa.array([known(found[0]) if len(found) == 1 else b"".join(map(known, found)) for found in split], pa.binary())
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids.take(coded.indices)), b"").to_pylist()


@lru_cache(maxsize=2)
def encoder(definition: str, controls: bool) -> Encoder:
    return Encoder(definition, controls)


def encode_rows(tokenizer: str, end_id: int, controls: bool = False) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A step over Arrow batches that replaces ``text`` by ``ids``: those of the text, then ``end_id``.

    ``tokenizer`` is the path of a definition in the format of the tokenizers library. The driver
    reads it and sends its content to the workers. Strings that name special tokens are plain text, unless
    ``controls`` makes them these tokens. A null text counts as empty. Steps that use the ids follow in the same worker, so that each core
    keeps one encoder.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition, controls).encode
        for batch in batches:
            others = [name for name in batch.schema.names if name != "text"]
            for first in range(0, len(batch), TOGETHER):
                rows = batch.slice(first, TOGETHER)
                ids = [found + end for found in encode([text or "" for text in rows["text"].to_pylist()])]
                # Arrow would keep what the look-up took, beside the memory of Spark and of the other workers.
                pa.default_memory_pool().release_unused()
                yield pa.record_batch([*[rows[name] for name in others], pa.array(ids, pa.binary())], [*others, "ids"])

    return run
