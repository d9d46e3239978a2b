"""Pack tokenized examples into sequences of bounded length.

An example is a vector: its tokens, one segment, and its tokens that bear loss. A sequence has room for
so much of each. The next example is always the one whose vector has the greatest dot product with the
room left, so what is plentiful gets used first. When none fits whole, one is cut to fill the rest.
Each task packs the examples of its own partition as they pass by, without a shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.llm.text import read_documents
from streamenrich.llm.tokens import encode_rows
from streamenrich.session import ensure_workers_can_import

#: Examples that a task has at hand to choose from.
AT_HAND = 512

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 1024
    loss_tokens: int = 1024


class Packer:
    """Packs the examples put at hand; ``rows`` collects the pieces of finished sequences."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.sequence, self.rows = first_sequence, []
        self.size = np.zeros((AT_HAND, 3))  # a free place has no segment
        self.items: list = [None] * AT_HAND
        self.free = list(range(AT_HAND))

    def put(self, doc_id: int | None, ids: bytes, loss: int) -> None:
        """Take an example whose last ``loss`` tokens bear loss, as answers do."""
        place = self.free.pop()
        n = len(ids) // 4
        self.items[place] = (doc_id, ids, 0, n - loss)
        self.size[place] = n, 1, loss

    def take(self, place: int, length: int, offset: int) -> np.ndarray:
        """Move the first ``length`` tokens of an example to the open sequence; returns their vector."""
        doc_id, ids, start, plain = self.items[place]
        end, n = start + length, len(ids) // 4
        self.rows.append((doc_id, start, length, n, self.sequence, offset, ids[4 * start:4 * end]))
        used = np.array([length, 1, max(0, end - max(start, plain))], float)
        if end == n:
            self.items[place] = None
            self.size[place] = 0
            self.free.append(place)
        else:
            self.items[place] = (doc_id, ids, end, plain)
            self.size[place] -= used * (1, 0, 1)
        return used

    def pack_one(self, tokens: int) -> None:
        """Fill one sequence of ``tokens`` tokens."""
        room, offset = self.limits.copy(), 0
        room[0] = tokens
        while room.min() > 0 or (room[2] == 0 and room[:2].min() > 0):
            score = np.where(self.size[:, 1] > 0, self.size @ (room / self.limits**2), -1)
            best = int(np.where((self.size <= room).all(axis=1), score, -1).argmax())
            if self.size[best, 1] and (self.size[best] <= room).all():
                length = int(self.size[best, 0])
            else:
                best = int(score.argmax())
                if score[best] < 0:
                    break
                _, ids, start, plain = self.items[best]
                length = int(min(room[0], self.size[best, 0], max(0, plain - start) + room[2]))
                if length == 0:
                    break
            used = self.take(best, length, offset)
            room -= used
            offset += length
        self.sequence += 1

    def pack(self, until: int) -> None:
        """Fill sequences until at most ``until`` examples are at hand.

        The last tokens go to ever shorter sequences of a power of two, a length that needs no padding.
        """
        while AT_HAND - len(self.free) > until:
            left = int(self.size[:, 0].sum())
            self.pack_one(min(int(self.limits[0]), 1 << (left.bit_length() - 1)))


def pack_rows(limits: Limits) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A step over Arrow batches of ``doc_id, ids, loss_tokens`` that gives the pieces of sequences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits, TaskContext.get().partitionId() << 33)
        names = [c.split()[0] for c in PIECES.split(", ")]
        types = [pa.int64()] * 6 + [pa.binary()]

        def done() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [[]] * len(names)
            packer.rows = []
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            for row in range(len(batch)):
                ids = batch["ids"][row].as_py() or b""
                loss = batch["loss_tokens"][row].as_py()
                n = len(ids) // 4
                if n:
                    packer.put(batch["doc_id"][row].as_py(), ids, n if loss is None else max(0, min(n, loss)))
                if not packer.free:
                    packer.pack(until=AT_HAND // 2)
                if len(packer.rows) >= 1000:
                    yield done()
        packer.pack(until=0)
        yield done()

    return run


def pack(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The pieces of all sequences, from rows of ``doc_id, ids`` and, if given, ``loss_tokens``.

    ``loss_tokens`` says how many tokens at the end bear loss; null or without that column, all do.
    Every token lies in exactly one piece: ``start`` is its place in the example, ``offset`` its place
    in the sequence. An example without tokens has no piece; repeated rows are packed each.
    """
    ensure_workers_can_import(examples.sparkSession)
    loss = F.col("loss_tokens") if "loss_tokens" in examples.columns else F.lit(None)
    return examples.select("doc_id", "ids", loss.cast("long").alias("loss_tokens")).mapInArrow(
        pack_rows(limits), PIECES)


def pack_texts(documents: DataFrame, tokenizer: str | None = None, limits: Limits = Limits(),
               controls: bool = False) -> DataFrame:
    """Tokenize documents, end each with id 0, and pack them; adds a checksum of each piece's ids.

    Strings that name special tokens are plain text, unless ``controls`` makes them these tokens.

    All tokens of a document bear loss. A null text counts as empty: its only token is the end.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ensure_workers_can_import(documents.sparkSession)
    encode, pack_all = encode_rows(tokenizer, 0, controls), pack_rows(limits)
    rows = documents.select("doc_id", "text", F.lit(None).cast("long").alias("loss_tokens"))
    pieces = rows.mapInArrow(lambda batches: pack_all(encode(batches)), PIECES)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where the pieces of all documents lie in sequences of 1,024 tokens."""
    return pack_texts(read_documents(spark, tables), controls=True).drop("ids")
