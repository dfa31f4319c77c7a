"""A bounded summary of a set of keys, which tasks use to leave out rows early.

The summary is one bit for each remainder of a key's hash, 16 MB at most.  It may let a key through
that is not in the set, and lets more through the larger the set is, but never stops one that is.
Whoever uses it therefore still joins with the keys themselves; only fewer rows travel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.text_arrays import mix

BITS = 1 << 27
_BUCKET = 1 << 15  # bits in one of Spark's bitmaps


class KeyFilter:
    """The summary of ``keys``, a table with one column of longs."""

    def __init__(self, keys: DataFrame):
        def bits(batches):
            for batch in batches:
                at = (mix(batch.column(0).to_numpy().view(np.uint64)) % np.uint64(BITS)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(at)], names=["bit"])

        position = keys.mapInArrow(bits, "bit long")
        found = position.groupBy(F.floor(F.col("bit") / _BUCKET).alias("bucket")).agg(
            F.bitmap_construct_agg(F.col("bit") % _BUCKET).alias("bits")
        )
        self.bits = np.zeros((BITS // _BUCKET, _BUCKET // 8), np.uint8)
        table = found.toArrow()
        for bucket, bitmap in zip(table["bucket"].to_pylist(), table["bits"].to_pylist()):
            self.bits[bucket] = np.frombuffer(bitmap, np.uint8)
        self.bits = self.bits.ravel()

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        at = mix(keys.view(np.uint64)) % np.uint64(BITS)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def column(self, key: Column) -> Column:
        """Whether the set may have a column's key; never null, and true for null."""

        def check(keys: pa.Array) -> pa.Array:
            return pa.array(self.may_have(np.ascontiguousarray(keys.fill_null(0).to_numpy(zero_copy_only=False))))

        check.__annotations__ = {"keys": pa.Array, "return": pa.Array}
        return F.arrow_udf(check, "boolean").asNondeterministic()(key) | key.isNull()
