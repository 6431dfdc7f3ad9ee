"""Per-group operators that prefer aggregation to windows, so partial aggregation shrinks hot keys before the shuffle."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames by column name, prepending a `label_col` column that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def last_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the last row of each group by `order_cols`, keeping `keys`, `order_cols` and `value_cols`."""
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_cols, *value_cols)).alias("last"))
        .select(*keys, "last.*")
    )


def consecutive_pairs(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value: Column,
    agg_func: Callable[[Column], Column] = F.max,
) -> DataFrame:
    """Return one row per key and position for which both that position and the next have values.

    `here` and `following` are `agg_func` of the non-null `value` at each of the two. Positions are positive integers.
    Every row is exploded into its own position and the previous one, so a single aggregation builds the pairs.
    """
    is_following = F.col("_follows")
    pair_values = {
        "here": F.when(~is_following, value),
        "following": F.when(is_following, value),
    }
    return (
        df.withColumn("_follows", F.explode(F.lit([False, True])))
        .groupBy(
            *keys, (F.col(position_col) - is_following.cast("int")).alias(position_col)
        )
        .agg(*(agg_func(expr).alias(name) for name, expr in pair_values.items()))
        .dropna(subset=list(pair_values))
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, matching how `groupBy` compares them.

    Adaptive query execution broadcasts `right_df` if it is small, and otherwise splits skewed partitions of `left_df`.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join per-group aggregates back onto each row, without shuffling a whole group into one task."""
    return null_safe_join(df, df.groupBy(*keys).agg(*aggregates), keys)


def value_summary(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Summarize an integer column per group: `size`, `total`, `greatest` and exact `lower_middle` and `upper_middle`.

    Only each group's histogram is sorted, so the cost per group scales with its distinct values, not its row count.
    """
    value_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("_rows"))
    cumulative_df = histogram_df.withColumns(
        {
            "_up_to": F.sum("_rows").over(value_window),
            "size": F.sum("_rows").over(group_window),
        }
    )
    return cumulative_df.groupBy(*keys, "size").agg(
        F.sum(F.col(value_col) * F.col("_rows")).alias("total"),
        F.max(value_col).alias("greatest"),
        F.min(F.when(F.col("_up_to") * 2 >= F.col("size"), F.col(value_col))).alias(
            "lower_middle"
        ),
        F.min(F.when(F.col("_up_to") * 2 > F.col("size"), F.col(value_col))).alias(
            "upper_middle"
        ),
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count as `duplicate_count`. Nulls compare equal."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("duplicate_count"))
        .filter(F.col("duplicate_count") > 1)
    )


def find_duplicate_ids(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Like `find_duplicate_keys`, for an integer id that should be unique within `keys`, without shuffling every id.

    Each range of 64 ids is first aggregated into a bitmap. Individual ids are then counted only across the range
    spanned by bitmaps that have more rows than set bits, and normally there are none.
    """
    id_value = F.col(id_col)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), id_value.bitwiseAND(63).cast("int")
    )
    buckets_df = df.groupBy(*keys, F.shiftright(id_value, 6)).agg(
        (F.count(id_value) > F.bit_count(F.bit_or(bit_mask))).alias("has_repeats"),
        F.min(id_value).alias("low"),
        F.max(id_value).alias("high"),
    )
    candidate_range = (
        buckets_df.filter("has_repeats")
        .agg(F.array(F.min("low"), F.max("high")))
        .scalar()
    )
    return find_duplicate_keys(
        df.filter(
            id_value.between(candidate_range[0], candidate_range[1]) | id_value.isNull()
        ),
        [*keys, id_col],
    )
