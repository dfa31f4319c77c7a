"""Whitening embeddings: uncorrelated components of equal variance, largest variance first.

The covariance is summed over all distinct vectors in Spark tasks; only sums whose size depends on
the number of dimensions reach the driver.  Its largest eigenvalues and their vectors come from contour
integrals (see ``eigen_slices``).  Every vector is then projected on them and scaled.

Vectors that are null or hold null or non-finite entries are left out.  So are vectors of another length than
most distinct ones have (the shorter length if two are as frequent).  Copies count once in the fit and each
gets its own result.  Directions without variance give no component, so equal vectors, or a single
one, give none at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.eigen_slices import largest_eigenpairs
from contrail.llm.stored import stored

COMPONENTS = 16
#: Vectors multiplied at a time.
AT_ONCE = 4096


@dataclass(frozen=True)
class Whitening:
    """What was learned from the distinct vectors."""

    count: int
    sums: np.ndarray  # of each dimension; exact for whole numbers
    variances: np.ndarray  # along each component, falling
    directions: np.ndarray  # unit vectors as columns
    total_variance: float
    identity_error: float  # the largest entry of the whitened vectors' covariance minus the identity

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Differences from the mean; whole numbers are subtracted exactly before the only rounding."""
        if vectors.dtype.kind == "i":
            return (self.count * vectors - self.sums) / self.count
        return vectors - self.sums / self.count

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.directions / np.sqrt(self.variances))


def _matrices(column: pa.Array, dimensions: int) -> Iterator[np.ndarray]:
    """Vectors as rows of matrices of bounded size."""
    for k in range(0, len(column), AT_ONCE):
        part = column.slice(k, AT_ONCE)
        yield part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), dimensions)


def _total(vectors: DataFrame, dimensions: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure`` over all vectors; it gives one flat array for each matrix of vectors."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for matrix in _matrices(batch["vector"], dimensions):
                part = measure(matrix)
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    parts = vectors.select("vector").mapInArrow(sums, f"place long, value {kind}")
    rows = parts.groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place")
    return rows["value"].to_numpy()


def usable(vector: str) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def learn_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from the column ``vector``, arrays of whole numbers or doubles; None without a usable vector."""
    fit = stored(vectors.filter(usable("vector")).select("vector").distinct(), "distinct-vectors")
    length = F.size("vector")
    common = fit.groupBy(length.alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return None
    dimensions, count = common["size"], common["count"]
    fit = fit.filter(length == dimensions)
    kind = fit.schema["vector"].dataType.elementType.simpleString()
    sums = _total(fit, dimensions, lambda m: m.sum(axis=0), kind)
    centre = Whitening(count, sums, np.zeros(0), np.zeros((dimensions, 0)), 0.0, 0.0)

    def products(part: np.ndarray) -> np.ndarray:
        return (part.T @ part).ravel()

    covariance = _total(fit, dimensions, lambda m: products(centre.centred(m)), "double").reshape(dimensions, -1) / count
    variances, directions = largest_eigenpairs((covariance + covariance.T) / 2, components)
    learned = Whitening(count, sums, variances, directions, float(np.trace(covariance)), 0.0)
    error = 0.0
    if len(variances):
        identity = _total(fit, dimensions, lambda m: products(learned.whitened(m)), "double") / count
        error = float(np.abs(identity - np.eye(len(variances)).ravel()).max())
    return Whitening(count, sums, variances, directions, learned.total_variance, error)


def whitened(learned: Whitening) -> Callable[[Column], Column]:
    """A column function from usable vectors of the learned length to their whitened components."""

    def project(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [learned.whitened(m) for m in _matrices(column, len(learned.sums))]
            values = np.concatenate([np.zeros((0, len(learned.variances))), *parts])
            offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))

    return F.arrow_udf(project, "array<double>").asNondeterministic()


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector (``vec_id``, ``vector`` of whole numbers) and component.

    ``deviation`` is the squared distance from the mean times the squared number ``n`` of distinct
    vectors, which is a whole number and therefore exact; ``explained`` is the component's share of all variance.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector"))
    learned = learn_whitening(vectors, components)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if learned is None or not len(learned.variances):
        return spark.createDataFrame([], columns)
    sums = F.array(*map(F.lit, learned.sums.tolist()))
    shares = F.array(*map(F.lit, (learned.variances / learned.total_variance).tolist()))
    differences = F.zip_with("vector", sums, lambda x, total: learned.count * x - total)
    rows = vectors.filter(usable("vector") & (F.size("vector") == len(learned.sums))).select(
        "vec_id",
        F.aggregate(differences, F.lit(0).cast("long"), lambda total, d: total + d * d).alias("deviation"),
        whitened(learned)(F.col("vector")).alias("values"),
    )
    each = rows.select("vec_id", "deviation", F.posexplode("values").alias("place", "whitened"))
    return each.select(
        F.col("vec_id").cast(T.LongType()).alias("vec_id"),
        (F.col("place") + 1).alias("component"),
        F.lit(learned.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(shares, F.col("place") + 1).alias("explained"),
        F.lit(learned.identity_error).alias("identity_error"),
    )
