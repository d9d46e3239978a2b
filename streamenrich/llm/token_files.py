"""Token ids in compact files: patched frame-of-reference blocks with an index of their starts.

The ids are cut into blocks of 1,024. A block stores its minimum, and what each id exceeds it by in as
many bits as 95% of them need. The few ids that need more are stored whole in an exception list.
A file is a Parquet table whose rows are runs of whole documents; each row has the blocks of its run and
the byte at which each one starts, so any stretch of ids can be read without unpacking the rest.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamenrich.llm.text import read_documents
from streamenrich.llm.tokens import encode_rows
from streamenrich.session import ensure_workers_can_import, new_run_dir

BLOCK = 1024
#: Share of a block's ids that the chosen width has to hold.
FITTING = 0.95
#: Ids after which a run of documents ends.
RUN = 65_536
HEADER = struct.Struct("<IHHB")

RUNS = ("shard int, first_id long, doc_ids array<long>, doc_tokens array<long>, "
        "block_starts array<int>, blocks binary")


def pack_block(ids: np.ndarray) -> bytes:
    """One block: header (minimum, ids, exceptions, width), packed bits, exception places and values."""
    low = ids.min()
    over = ids - low
    bits = np.frexp(over.astype(np.float64))[1]
    width = int(np.partition(bits, k := int(np.ceil(FITTING * len(ids))) - 1)[k])
    places = np.flatnonzero(bits > width)
    spread = np.unpackbits(over.astype(">u4").view(np.uint8)).reshape(-1, 32)
    packed = np.packbits(spread[:, 32 - width:])
    return b"".join((HEADER.pack(int(low), len(ids), len(places), width), packed.tobytes(),
                     places.astype("<u2").tobytes(), ids[places].astype("<u4").tobytes()))


def unpack_block(block: bytes, at: int = 0) -> np.ndarray:
    """The ids of the block that starts at byte ``at``."""
    low, n, exceptions, width = HEADER.unpack_from(block, at)
    at += HEADER.size
    size = (n * width + 7) // 8
    spread = np.zeros((n, 32), np.uint8)
    spread[:, 32 - width:] = np.unpackbits(
        np.frombuffer(block, np.uint8, size, at), count=n * width).reshape(n, width)
    ids = np.packbits(spread).view(">u4").astype(np.uint32) + np.uint32(low)
    places = np.frombuffer(block, "<u2", exceptions, at + size)
    ids[places] = np.frombuffer(block, "<u4", exceptions, at + size + 2 * exceptions)
    return ids


def pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of documents from rows of ``shard, doc_id, ids``, in their order."""
    first, doc_ids, texts, held = 0, [], [], 0

    def run() -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(texts), "<u4")
        blocks = [pack_block(ids[i:i + BLOCK]) for i in range(0, len(ids), BLOCK)]
        starts = np.cumsum([0, *map(len, blocks)])[:-1].tolist()
        columns = ([shard], [first], [doc_ids], [[len(t) // 4 for t in texts]], [starts], [b"".join(blocks)])
        types = (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary())
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                               ["shard", "first_id", "doc_ids", "doc_tokens", "block_starts", "blocks"])

    for batch in batches:
        for row in range(len(batch)):
            shard = batch["shard"][row].as_py()
            doc_ids.append(batch["doc_id"][row].as_py())
            texts.append(batch["ids"][row].as_py())
            held += len(texts[-1]) // 4
            if held >= RUN:
                yield run()
                first, doc_ids, texts, held = first + held, [], [], 0
    if texts:
        yield run()


def unpack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document: ``shard, first_id, doc_id, ids``."""
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.concatenate([unpack_block(row["blocks"], at) for at in row["block_starts"]])
            ends = np.cumsum(row["doc_tokens"])
            starts = ends - row["doc_tokens"]
            texts = [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends)]
            yield pa.record_batch(
                [pa.array([row["shard"]] * len(texts), pa.int32()), pa.array(starts + row["first_id"]),
                 pa.array(row["doc_ids"], pa.int64()), pa.array(texts, pa.binary())],
                ["shard", "first_id", "doc_id", "ids"])


def write_tokens(documents: DataFrame, tokenizer: str, end_id: int, path: str, controls: bool = False) -> None:
    """Write the ids of ``documents``, each followed by ``end_id``, in ascending order of ``doc_id``.

    Ids of null come first, repeated ones stand next to each other in the order of their texts, and a
    null text is an empty one. Strings that name special tokens become these only with ``controls``. Each task writes one shard, a range of ids.
    """
    ensure_workers_can_import(documents.sparkSession)
    encode = encode_rows(tokenizer, end_id, controls)
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows = ordered.select(F.spark_partition_id().alias("shard"), F.col("doc_id").cast("long"), "text")
    rows.mapInArrow(lambda batches: pack_runs(encode(batches)), RUNS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of each document in the files at ``path``.

    ``start`` counts the ids of all documents before it. For that, one row per shard is summed and sent
    to every task: as many rows as tasks wrote the files.
    """
    ensure_workers_can_import(spark)
    files = spark.read.schema(RUNS).parquet(path)
    sizes = files.groupBy("shard").agg(
        F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("size"))
    before = sizes.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"))
    rows = files.mapInArrow(unpack_runs, "shard int, first_id long, doc_id long, ids binary")
    return rows.join(F.broadcast(before), "shard").select(
        "doc_id", (F.col("before") + F.col("first_id")).alias("start"), "ids")


def store_document_tokens(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Write the tokens of all documents to files, and list each document as read from them."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = new_run_dir(spark, "token-files")
    write_tokens(read_documents(spark, tables), tokenizer, 1, path, controls=True)
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
