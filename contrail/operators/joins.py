"""Size-checked broadcasts and hot-key salting for joins against large fact tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bound, in bytes of the optimizer's estimate, for a side that may be broadcast.
BROADCAST_LIMIT_CONF = "contrail.broadcast.maxBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

# A key is hot when it holds at least this share of the large side's rows.  Unless it is set, the
# share falls with the number of shuffle partitions, so that no other key outgrows a few of them.
HOT_KEY_SHARE_CONF = "contrail.skew.hotKeyShare"
LARGEST_HOT_KEY_SHARE = 0.02
LEAST_HOT_KEY_SHARE = 0.0002
# Number of tasks a hot key is spread over: all shuffle partitions, unless it is set.
SALT_BUCKETS_CONF = "contrail.skew.saltBuckets"
LEAST_SALT_BUCKETS = 32


def _conf(df: DataFrame, key: str, default):
    value = df.sparkSession.conf.get(key, None)
    return default if value is None else type(default)(value)


def estimated_size(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, or None when unavailable.

    Reads plan statistics only, so it runs no job.  For a Parquet scan the
    estimate follows the files' size scaled to the projected columns.
    """
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when its estimated size is proven under ``limit``.

    Beyond the limit, or without an estimate, the frame is returned unchanged and
    the planner falls back to a shuffle join (which AQE may still convert at run
    time from measured sizes).
    """
    return F.broadcast(df) if can_broadcast(df, limit) else df


def can_broadcast(df: DataFrame, limit: int | None = None) -> bool:
    """True when the optimizer's size estimate of ``df`` is known and at most ``limit`` bytes."""
    if limit is None:
        limit = _conf(df, BROADCAST_LIMIT_CONF, DEFAULT_BROADCAST_LIMIT)
    size = estimated_size(df)
    return size is not None and 0 <= size <= limit


def skew_limits(partitions: int) -> tuple[float, int]:
    """The share from which a key is hot, and the salts for it, in a shuffle of so many partitions."""
    share = min(LARGEST_HOT_KEY_SHARE, max(LEAST_HOT_KEY_SHARE, 4 / partitions))
    return share, max(LEAST_SALT_BUCKETS, partitions)


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(df: DataFrame, key: str, share: float | None = None) -> list:
    """Non-NULL values of ``key`` that may hold at least ``share`` of ``df``'s rows.

    One pass with Spark's frequent-items sketch (Karp, Schenker and
    Papadimitriou): every key above the share is returned, plus possibly a few
    that are not, which only costs a little extra salting.  At most about
    ``1 / share`` keys come back, which bounds what reaches the driver.
    """
    if share is None:
        share = _conf(df, HOT_KEY_SHARE_CONF, skew_limits(_shuffle_partitions(df))[0])
    row = df.select(key).stat.freqItems([key], support=share).first()
    return [k for k in (row[0] if row else []) if k is not None]


def skew_safe_join(
    large: DataFrame,
    small: DataFrame,
    large_key: str,
    small_key: str,
    how: str = "inner",
    buckets: int | None = None,
    share: float | None = None,
) -> DataFrame:
    """Equi-join ``large.large_key = small.small_key``, keeping all columns of both sides.

    When ``small`` is provably small it is broadcast and nothing shuffles.  Otherwise
    rows of hot keys of ``large`` are spread over ``buckets`` salt values (hashed
    from the whole row, so a retried task salts identically) and the matching
    ``small`` rows are replicated once per salt; all other keys join with salt 0.
    NULL keys never match, as in SQL; a left join keeps their rows and spreads them
    like those of a hot key.  ``how`` is 'inner' or 'left'.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_safe_join supports 'inner' and 'left'")
    cond: Column = large[large_key] == small[small_key]
    small_b = broadcast_if_small(small)
    if small_b is not small:
        return large.join(small_b, cond, how)
    hot = hot_keys(large, large_key, share)
    if not hot and how == "inner":
        return large.join(small, cond, how)
    if buckets is None:
        buckets = _conf(large, SALT_BUCKETS_CONF, skew_limits(_shuffle_partitions(large))[1])
    salt_l, salt_s = "__salt_l", "__salt_s"
    is_hot_l = F.col(large_key).isNull() | F.col(large_key).isin(hot)
    large_s = large.withColumn(
        salt_l,
        F.when(is_hot_l, F.pmod(F.xxhash64(*[F.col(c) for c in large.columns]), F.lit(buckets)))
        .otherwise(F.lit(0)).cast("int"),
    )
    small_s = small.withColumn(
        salt_s,
        F.explode(
            F.when(F.col(small_key).isin(hot), F.sequence(F.lit(0), F.lit(buckets - 1)))
            .otherwise(F.array(F.lit(0)))
        ),
    )
    joined = large_s.join(
        small_s,
        (large_s[large_key] == small_s[small_key]) & (large_s[salt_l] == small_s[salt_s]),
        how,
    )
    return joined.drop(salt_l, salt_s)
