"""Skew-tolerant operators on the ordered rows of a key, such as a feed's batches or a train's observations.

A plain window sorts all rows of a key in one task. These operators range-partition the ordered rows into slices of
equal size, process each slice independently, and then correct the results using the few rows at slice boundaries. A hot
key is therefore spread over tasks in proportion to its size, even if all its rows have the same timestamp.

Throughout this module, `order_cols` must be unique within a key.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedwarden.operators.groups import null_safe_join
from feedwarden.workspace import materialise


def with_bounded_window(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    reach: int = 1,
    slices: Column | None = None,
) -> DataFrame:
    """Add window columns that depend on at most `reach` preceding or following rows.

    Equivalent to `df.withColumns(build_columns(Window.partitionBy(keys).orderBy(order_cols)))`.

    Passing `slices`, an expression for bounded-size partitions that follow the sort order (such as days), saves two of
    three shuffles: the slices no longer depend on sampling, so boundary rows can be recomputed separately.
    """
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_cols)
    row_number = F.row_number().over(slice_window)
    slice_size = F.count("*").over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    boundary_distance = F.least(row_number - 1, slice_size - row_number)
    sliced_df = (
        _range_partition(df, keys, order_cols)
        if slices is None
        else df.withColumn("_slice", slices)
    )
    sliced_df = sliced_df.withColumns(
        {"_depth": boundary_distance, **build_columns(slice_window)}
    )

    # A row closer than `reach` to a slice boundary may depend on rows in another slice. Those are all closer than
    # `2 * reach` to a boundary, so move every such row to the null slice and recompute the affected values there.
    depth = F.col("_depth")
    regrouped_df = sliced_df.withColumn(
        "_slice", F.when(depth >= 2 * reach, F.col("_slice"))
    )
    recomputed_exprs = {
        name: F.when(depth < reach, expr).otherwise(F.col(name))
        for name, expr in build_columns(slice_window).items()
    }
    if slices is None:
        return regrouped_df.withColumns(recomputed_exprs).drop("_slice", "_depth")
    boundary_df = regrouped_df.filter(depth < 2 * reach).withColumns(recomputed_exprs)
    return (
        sliced_df.filter(depth >= 2 * reach).union(boundary_df).drop("_slice", "_depth")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    *value_cols: str,
    slices: Column | None = None
) -> DataFrame:
    """Add `previous`, a struct of `value_cols` from the preceding row, which is null on a key's first row."""
    previous = F.lag(F.struct(*value_cols))
    return with_bounded_window(
        df,
        keys,
        order_cols,
        lambda window: {"previous": previous.over(window)},
        slices=slices,
    )


def runs(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    state_col: str,
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same non-null `state_col` (gaps and islands).

    Besides the keys and state, each run has its `length`, the maximum of each column in `maxima`, and three structs
    of `order_cols`: its `first` row, its `last` row, and the `next` row after it (null for a key's last run).
    """
    order_key = F.struct(*order_cols)
    single_row_runs_df = _range_partition(df, keys, order_cols).withColumns(
        {
            "first": order_key,
            "last": order_key,
            "next": F.when(F.lit(False), order_key),
            "length": F.lit(1),
        }
    )
    slice_runs_df = _merge_adjacent_runs(
        single_row_runs_df, [*keys, "_slice"], state_col, maxima
    )

    # Only a slice's first and last runs can continue in another slice. Move them to the null slice to merge them.
    is_interior = (F.col("_run") > 1) & F.col("next").isNotNull()
    regrouped_df = slice_runs_df.withColumn(
        "_slice", F.when(is_interior, F.col("_slice"))
    )
    return _merge_adjacent_runs(
        regrouped_df, [*keys, "_slice"], state_col, maxima
    ).drop("_slice", "_run")


def with_run_start(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], state_col: str
) -> DataFrame:
    """Add `run_start`, a struct of `order_cols` from the first row in the current run of the non-null `state_col`."""
    state_changed = ~F.col("previous")[state_col].eqNullSafe(F.col(state_col))
    marked_df = with_previous(df, keys, order_cols, state_col).withColumn(
        "_start", F.when(state_changed, F.struct(*order_cols))
    )
    # Range partitioning relies on sampling. Materialise the result so that both uses below see the same slices.
    sliced_df = materialise(
        _range_partition(marked_df.drop("previous"), keys, order_cols), "slices"
    )

    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_starts_df = sliced_df.groupBy(*keys, "_slice").agg(
        F.max(F.max("_start")).over(prior_slices_window).alias("_inherited")
    )
    start_in_slice = F.max("_start").over(
        Window.partitionBy(*keys, "_slice").orderBy(*order_cols)
    )
    joined_df = null_safe_join(sliced_df, prior_starts_df, [*keys, "_slice"])
    return joined_df.select(
        *df.columns, F.coalesce(start_in_slice, "_inherited").alias("run_start")
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    return df.repartitionByRange(*keys, *order_cols).withColumn(
        "_slice", F.spark_partition_id()
    )


def _merge_adjacent_runs(
    runs_df: DataFrame,
    partition_cols: Sequence[str],
    state_col: str,
    maxima: Sequence[str],
) -> DataFrame:
    """Merge each partial run whose `next` is still null with the following run, if both have the same state."""
    window = Window.partitionBy(*partition_cols).orderBy("first")
    continues_run = F.lag("next").over(window).isNull() & F.lag(state_col).over(
        window
    ).eqNullSafe(F.col(state_col))
    return (
        runs_df.withColumns(
            {
                "_starts": ~continues_run,
                "next": F.coalesce("next", F.lead("first").over(window)),
            }
        )
        .withColumn(
            "_run",
            F.count_if("_starts").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*partition_cols, "_run", state_col)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max_by("next", "last").alias("next"),
            F.sum("length").alias("length"),
            *(F.max(column).alias(column) for column in maxima),
        )
    )
