"""Near duplicates by SimHash, found with covering locality-sensitive hashing.

Bit masks cut a fingerprint into overlapping parts, one hash table for each mask. The masks are the
non-zero linear combinations of ``radius + 1`` bit patterns, so for any ``radius`` bits there is a mask
without them: two fingerprints that differ in these bits fall into the same bucket of that table. No
pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.llm.components import connected_components
from streamenrich.llm.text import read_documents
from streamenrich.operators.common import materialize
from streamenrich.session import ensure_workers_can_import

BITS = 64
SEED = 42
#: Shingles whose bits are counted at a time.
CHUNK = 65_536


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text: a bit is set if over half of the shingles' hashes have it.

    Words are lower-cased (A to Z) and split at ASCII white space. A text of fewer words than a shingle
    is one shingle; one without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        return xxh64_intdigest(b" ".join(words), SEED)
    n, counts = len(words) - shingle + 1, np.zeros(BITS, np.int64)
    for first in range(0, n, CHUNK):
        part = words[first:first + CHUNK + shingle - 1]
        hashes = np.fromiter((xxh64_intdigest(b" ".join(s), SEED)
                              for s in zip(*[part[i:] for i in range(shingle)])), "<u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > n).view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fingerprint`` of each document, as a signed long; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(text.as_buffer().to_pybytes() if text.is_valid else b"", shingle)
                                 for text in batch["text"]), np.uint64, len(batch))
            yield pa.record_batch([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    ensure_workers_can_import(documents.sparkSession)
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """``2 ** (radius + 1) - 1`` masks, of which one or more lack any given ``radius`` bits."""
    patterns = 2 ** (radius + 1)
    return [sum(1 << bit for bit in range(BITS) if (v & (bit % (patterns - 1) + 1)).bit_count() % 2)
            for v in range(1, patterns)]


def signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def links(prints: DataFrame) -> DataFrame:
    """Edges ``a, b`` that join all distinct ``fingerprint`` values at 2 or fewer differing bits.

    In a bucket with company, each fingerprint also enters under every value at one bit from it, of the
    bits that the bucket's mask lacks. Two of them share such a value exactly if they differ in at most
    2 bits. At most 65 fingerprints can share one, so linking them to the smallest takes few edges
    however many documents a bucket holds, and no pair is compared.
    """
    masks = covering_masks(2)
    tables = F.array(*[F.struct(F.lit(v).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("key"))
                       for v, m in enumerate(masks)])
    entries = prints.select("fingerprint", F.inline(tables))
    shared = entries.groupBy("table", "key").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    company = entries.join(shared, ["table", "key"], "left_semi")
    free = F.array(*[F.array(F.lit(0).cast("long"), *[F.lit(signed(1 << b)) for b in range(BITS) if not m >> b & 1])
                     for m in masks])
    near = company.select("fingerprint", F.explode(F.get(free, F.col("table"))).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
    groups = near.groupBy("value").agg(F.collect_set("fingerprint").alias("all")).filter(F.size("all") > 1)
    return groups.select(F.explode("all").alias("a"), F.array_min("all").alias("b")).filter("a != b").distinct()


def find_near_copies(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """One row per document: ``fingerprint`` (hexadecimal) and ``component_id``.

    Documents whose fingerprints differ in at most 2 bits are linked, and ``component_id`` is the
    smallest ``doc_id`` that links lead to, directly or not. Texts without words are linked like any
    other. Repeated rows are linked documents; null ids count only if a component has no other.
    """
    found = materialize(fingerprints(documents, shingle))
    prints = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    joined = connected_components(links(prints))
    placed = prints.join(joined, prints["fingerprint"] == joined["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    named = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    names = placed.join(named, "component").select("fingerprint", "component_id")
    return found.join(names, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """The first document of each component, all columns unchanged. Rows without an id all stay."""
    later = find_near_copies(documents).filter("doc_id != component_id").select("doc_id")
    return documents.join(later, "doc_id", "left_anti").select(*[documents[c] for c in documents.columns])


def find_near_document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Each document with its SimHash fingerprint and the component of near duplicates it is in."""
    return find_near_copies(read_documents(spark, tables))
