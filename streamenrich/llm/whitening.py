"""Whitening of embeddings: projection on the leading components, each scaled to variance one.

Spark sums up the covariance of the distinct vectors, after subtracting their mean; what reaches the
driver is one square matrix of the vectors' dimensions, however many vectors there are. Its eigenvectors come
from ``eigen`` and go to all tasks, which project the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.llm.eigen import leading_eigenpairs
from streamenrich.llm.text import free_name, stored
from streamenrich.operators.common import with_columns_once
from streamenrich.session import ensure_workers_can_import

#: Steps in a unit, and what is added to them, when entries become whole numbers.
STEPS, SHIFT = 64, 1_000_000
#: Eigenvalues below this part of their sum are noise of the arithmetic and give no component.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What a fit learned from ``n`` distinct vectors with the sums ``sums`` per dimension."""

    n: int
    sums: np.ndarray
    variance: float
    values: np.ndarray
    components: np.ndarray

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Each row projected on the components. The mean goes first, by whole numbers as far as it can."""
        whole, rest = np.divmod(self.sums, max(self.n, 1))
        centred = (vectors - whole) - rest / max(self.n, 1)
        return centred @ self.components / np.sqrt(self.values)


def whole_numbers(vector: Column) -> Column:
    """Entries as whole steps; null if an entry is null or not finite."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT))


def usable_vectors(rows: DataFrame, column: str, out: str) -> DataFrame:
    """``rows`` with their whole numbers in ``out``, without those that have none and those that are not of
    the most frequent length (of the longest such)."""
    found = with_columns_once(rows, {out: whole_numbers(F.col(column))}).filter(F.size(out) > 0)
    usual = found.groupBy(F.size(out).alias("length")).count().agg(F.max(F.struct("count", "length"))["length"]).first()[0]
    return found.filter(F.size(out) == F.lit(usual))


def matrix_of(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over all batches of vectors; each task adds up its own first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(matrix_of(batch.column(0))).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["place", "part"])

    sums = vectors.mapInArrow(run, f"place long, part {kind}").groupBy("place").agg(F.sum("part").alias("part"))
    return sums.sort("place").toPandas()["part"].to_numpy()


def covariance(vectors: DataFrame, n: int, centre: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    def products(rows: np.ndarray) -> np.ndarray:
        centred = centre(rows)
        return centred.T @ centred

    total = summed(vectors, products, "double") / n
    return total.reshape(int(len(total) ** 0.5), -1)


def fit_whitening(vectors: DataFrame, components: int) -> tuple[Whitening, float]:
    """Learn from a column of distinct whole-number vectors. Also returns the greatest error: how far the
    covariance of the whitened vectors, summed up from them, is from the identity."""
    n = vectors.count()
    if not n:
        none = np.zeros(0)
        return Whitening(0, none, 0.0, none, np.zeros((0, 0))), 0.0
    sums = summed(vectors, lambda rows: rows.sum(axis=0), "long")
    plain = Whitening(n, sums, 0.0, np.ones(len(sums)), np.eye(len(sums)))
    spread = covariance(vectors, n, plain.apply)
    values, found = leading_eigenpairs(spread, components)
    variance = float(np.trace(spread))
    kept = values > LEAST_SHARE * variance
    model = Whitening(n, sums, variance, values[kept], found[:, kept])
    if not kept.any():
        return model, 0.0
    return model, float(np.abs(covariance(vectors, n, model.apply) - np.eye(kept.sum())).max())


def whiten(rows: DataFrame, column: str = "embedding", components: int = 16) -> tuple[DataFrame, Whitening, float]:
    """``rows`` with the whole-number vector in ``steps`` and its components in ``whitened``, the model, and
    its error.

    Entries are taken in steps of 1/64. Rows whose vector is null, holds nulls, NaN or infinities, or is
    not as long as most are left out. Equal vectors count once in the fit, and repeated rows all stay.
    There are fewer components than asked for where the vectors vary in fewer directions, and none if all
    are equal. The new columns get another name if ``rows`` has it.
    """
    ensure_workers_can_import(rows.sparkSession)
    steps, whitened = free_name(rows, "steps"), free_name(rows, "whitened")
    usable = usable_vectors(rows, column, steps)
    model, error = fit_whitening(stored(usable.select(steps).distinct(), "vectors"), components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = model.apply(matrix_of(batch[steps]))
                lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())
                yield pa.record_batch([*batch.columns, lists], [*batch.schema.names, whitened])

    schema = usable.limit(0).withColumn(whitened, F.array().cast("array<double>")).schema
    return usable.mapInArrow(run, schema), model, error


def whiten_embeddings(spark: SparkSession, tables: str, components: int = 16) -> DataFrame:
    """Each embedding's whitened components, a row for each, with the fit's share of variance and error.

    ``deviation`` is the squared distance from the mean, times the square of ``n``, in whole numbers. It is
    null where it exceeds a long.
    """
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding")
    found, model, error = whiten(rows, "embedding", components)
    n, sums = F.lit(model.n).cast("long"), F.array(*[F.lit(int(s)).cast("long") for s in model.sums])
    far = F.zip_with("steps", sums, lambda x, s: F.try_subtract(F.try_multiply(x, n), s))
    exact = F.aggregate(far, F.lit(0).cast("long"), lambda a, d: F.try_add(a, F.try_multiply(d, d)))
    shares = F.array(*[F.lit(float(v / model.variance)) for v in model.values]).cast("array<double>")
    return found.select("vec_id", exact.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
