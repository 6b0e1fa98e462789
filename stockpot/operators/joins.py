"""Skew-tolerant equi-joins that broadcast based on measured sizes rather than estimates.

By default, Spark only discovers that one side is small after it has started shuffling the other,
which here is often the whole catalog. The side that is usually small is therefore materialized
first. If it is too large to broadcast, a sort-merge join is used and adaptive query execution (AQE)
handles the skew.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.operators.sizing import Measured, checkpoint, measure
from stockpot.settings import get_block_rows

# Salt only the most frequent keys to bound the size of the broadcast key list. Any other key holds
# less than 1/100,000 of the rows and is joined unsalted, with the same result.
_MAX_HOT_KEYS = 100_000
_MAX_SHARDS = 10_000

JoinKeys = str | list[str]


def lookup_join(
    df: DataFrame, lookup: DataFrame | Measured, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Join a large ``df`` to a ``lookup`` with few rows per key, using an inner or left join."""
    return df.join(_with_join_hint(lookup), on, how)


def lookup_join_derived(
    df: DataFrame,
    source_df: DataFrame,
    on: JoinKeys,
    build_lookup: Callable[[DataFrame, list[str]], DataFrame],
    how: str = "inner",
) -> DataFrame:
    """Like `lookup_join`, but derive the lookup table from ``source_df`` with ``build_lookup``.

    ``build_lookup`` must group by the keys it receives. Its result is computed in the join tasks,
    so it is neither materialized nor shuffled. The few source rows of a hot key are replicated to
    each of that key's shards.
    """
    salted = _SaltedRows(checkpoint(df), on, "_shard")
    join_keys = [*salted.keys, salted.shard]
    lookup_df = build_lookup(salted.repeat(source_df), join_keys)
    return shuffled_join(salted.rows, lookup_df, join_keys, how).drop(salted.shard)


def fetch_columns(
    df: DataFrame | Measured, lookup_df: DataFrame, on: JoinKeys
) -> DataFrame:
    """Enrich ``df`` with columns from a large ``lookup_df`` that has one row per key.

    If ``df`` is small enough to broadcast, ``lookup_df`` is scanned without a copy or a shuffle.
    """
    return _with_join_hint(df).join(lookup_df, on)


def many_to_many_join(
    left_df: DataFrame, right_df: DataFrame, on: JoinKeys
) -> DataFrame:
    """Run a many-to-many inner join, salting both sides unless ``right_df`` can be broadcast.

    AQE only detects skew in a join's input, not in the per-key cross product that it outputs.
    """
    measured = measure(right_df)
    if measured.is_small:
        return lookup_join(left_df, measured, on)
    left = _SaltedRows(checkpoint(left_df), on, "_left_shard")
    right = _SaltedRows(measured.frame, on, "_right_shard")
    salt_cols = [left.shard, right.shard]
    joined_df = shuffled_join(
        right.repeat(left.rows), left.repeat(right.rows), left.keys + salt_cols
    )
    return joined_df.drop(*salt_cols)


def shuffled_join(
    left_df: DataFrame, right_df: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join so that neither side is broadcast.

    Spark's size estimate ignores array lengths and the rows produced by exploding them, so it can
    otherwise broadcast a table of vectors or pairs that is far too large.
    """
    return left_df.join(right_df.hint("merge"), on, how)


def _with_join_hint(table: DataFrame | Measured) -> DataFrame:
    table = measure(table)
    return table.frame.hint("broadcast" if table.is_small else "merge")


class _SaltedRows:
    """One side of a shuffle join, salted to spread the rows of each hot key across shards.

    ``stored`` must be checkpointed so that a retried task assigns each row to the same shard.
    """

    def __init__(self, stored: DataFrame, on: JoinKeys, shard: str):
        self.keys = [on] if isinstance(on, str) else list(on)
        self.shard = shard
        num_shards = F.ceil(F.col("count") / get_block_rows(stored.sparkSession))
        self._hot_keys = checkpoint(
            stored.groupBy(F.xxhash64(*self.keys).alias("_hash"))
            .count()
            .filter(num_shards > 1)
            .orderBy(F.desc("count"), "_hash")
            .limit(_MAX_HOT_KEYS)
            .select("_hash", F.least(num_shards, F.lit(_MAX_SHARDS)).alias("_shards"))
        )
        row_hashes_df = stored.withColumn(
            shard, F.xxhash64(F.monotonically_increasing_id())
        )
        salted_df = self._with_shards(row_hashes_df).withColumn(
            shard, F.pmod(shard, "_shards")
        )
        self.rows = salted_df.drop("_shards")

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row of ``df`` to every shard of its key."""
        shard_ids = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
        return self._with_shards(df).withColumn(self.shard, shard_ids).drop("_shards")

    def _with_shards(self, df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_hash", F.xxhash64(*self.keys))
        joined_df = hashed_df.join(F.broadcast(self._hot_keys), "_hash", "left")
        return joined_df.fillna({"_shards": 1}).drop("_hash")
