"""Skew-tolerant sorting, ranking and running aggregates for groups of any size.

A window function processes a whole group in one task, which fails when a single client or document holds a
third of the data. These operators split each group into ordered slices, process the slices in parallel,
and pass only one summary row per slice through the per-group step.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    col,
    collect_list,
    desc,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    ntile,
    row_number,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from creditflow.operators.joins import join_lookup
from creditflow.session import get_shuffle_partitions
from creditflow.storage import materialize

# Window partitions hold at most 2 ** 13 rows or 2 ** 17 slices; the last level has one row per 2 ** 30 positions.
SLICE_BITS = (13, 17)

# Range keys with more rows than this are candidates for salting into slices much smaller than a partition.
HOT_KEY_ROWS = 1000
SLICES_PER_PARTITION = 4
MAX_HOT_KEY_SLICES = 1000
SAMPLES_PER_SLICE = 20

Renderer = Callable[[DataFrame], DataFrame]
RunningAggregate = tuple[Callable[[str], Column], Column]


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    aggregates: Mapping[str, RunningAggregate],
    *,
    include_own: bool = True,
    slice_bits: Sequence[int] = SLICE_BITS,
) -> DataFrame:
    """Add running aggregates per group, ordered by ``position_col``, an integer unique within the group.

    ``aggregates`` maps each output column to ``(function, value)``, where the function is ``F.max``, ``F.min``
    or ``F.sum``. A slice spans ``2 ** slice_bits[0]`` positions. Each gets a seed row holding the aggregate
    of all preceding slices, so a window over that slice alone yields the cumulative result for the group.
    The seeds are computed recursively, as a running aggregate over the slice totals.
    """
    agg_funcs = {name: func for name, (func, _) in aggregates.items()}
    values_df = df.withColumns({name: value for name, (_, value) in aggregates.items()})

    def apply_window(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            asc_nulls_first(position_col)
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, 0 if include_own else -1
        )
        return input_df.withColumns(
            {name: func(name).over(running_window) for name, func in agg_funcs.items()}
        )

    if not slice_bits:
        return apply_window(values_df, *keys)

    slice_col = f"_{position_col}_slice"
    sliced = values_df.withColumn(slice_col, shiftright(position_col, slice_bits[0]))
    totals = sliced.groupBy(*keys, slice_col).agg(
        *(func(name).alias(name) for name, func in agg_funcs.items())
    )
    seed_aggs = {name: (func, col(name)) for name, func in agg_funcs.items()}
    seeds = add_running_aggregates(
        totals, keys, slice_col, seed_aggs, include_own=False, slice_bits=slice_bits[1:]
    )
    seeded = sliced.unionByName(seeds, allowMissingColumns=True)
    return (
        apply_window(seeded, *keys, slice_col)
        .filter(col(position_col).isNotNull())
        .drop(slice_col)
    )


def render_and_sort(
    df: DataFrame,
    keys: Sequence[str],
    render: Renderer,
    tie_breakers: Sequence[str],
    unique: DataFrame | None = None,
) -> DataFrame:
    """Return ``render(df)`` globally sorted by the narrow ``keys``, then ``tie_breakers``, which may be long strings.

    To choose range bounds, Spark evaluates the input an extra time and collects a sample of the keys. Range
    partitioning therefore uses only ``keys``, and ``render`` adds its columns once, after the shuffle. Only hot
    keys are first salted by their ``tie_breakers``, into a bounded number of slices.

    ``unique`` holds additional rows, with a subset of the columns, whose keys occur in no other row.
    """
    salted = _salt_skewed_keys(df, keys, render, tie_breakers)
    if unique is not None:
        salted = salted.unionByName(unique, allowMissingColumns=True)
    return render(
        salted.repartitionByRange(*keys, "_cut").drop("_cut")
    ).sortWithinPartitions(*keys, *tie_breakers)


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``row_no``, the one-based row number within each group, and ``group_size``.

    The slices are range partitions, so they stay balanced even when groups are skewed.
    """
    return add_row_numbers_presorted(
        df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order), keys
    )


def add_row_numbers_presorted(sorted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``add_row_numbers``, for globally sorted input in which each group's rows are contiguous."""
    sliced = sorted_df.withColumns(
        {"_slice": spark_partition_id(), "_ordinal": monotonically_increasing_id()}
    )
    return add_row_numbers_from_slices(sliced, keys, "_slice", "_ordinal")


def add_row_numbers_from_slices(
    df: DataFrame, keys: Sequence[str], slice_col: str, ordinal_col: str
) -> DataFrame:
    """Replace ``slice_col`` and ``ordinal_col`` with ``row_no`` and ``group_size``.

    ``slice_col`` orders a group's slices, and ``ordinal_col`` increments by one within each, from any start value.
    The input is materialized first, since both columns may be non-deterministic.
    """
    materialized = materialize(df, "ordered")
    group_window = Window.partitionBy(*keys)
    preceding_count = F.sum("_size").over(group_window.orderBy(slice_col)) - col(
        "_size"
    )
    offsets = (
        materialized.groupBy(*keys, slice_col)
        .agg(F.min(ordinal_col).alias("_first"), F.count("*").alias("_size"))
        .select(
            *keys,
            slice_col,
            (preceding_count + 1 - col("_first")).alias("_offset"),
            F.sum("_size").over(group_window).alias("group_size"),
        )
    )
    return (
        join_lookup(materialized, offsets, [*keys, slice_col])
        .withColumn("row_no", col(ordinal_col) + col("_offset"))
        .drop(slice_col, ordinal_col, "_offset")
    )


def get_last_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row of each group by ``order``, plus any additional ``aggregates`` over the group.

    An aggregate replaces any column of the same name. Partial aggregation reduces each group to one row per
    task before the shuffle.
    """
    other_cols = [
        name for name in df.columns if name not in (*keys, *order, *aggregates)
    ]
    last_rows = df.groupBy(*keys).agg(
        F.max(struct(*order, *other_cols)).alias("_last"),
        *(value.alias(name) for name, value in aggregates.items()),
    )
    return last_rows.select(*keys, "_last.*", *aggregates)


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit inside every task before the shuffle, so no task receives a whole group.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= limit)


def _salt_skewed_keys(
    df: DataFrame, keys: Sequence[str], render: Renderer, tie_breakers: Sequence[str]
) -> DataFrame:
    """Add the order-preserving salt ``_cut``, which increases with ``tie_breakers`` for hot keys and is 0 otherwise.

    A hot key has more rows than the average partition, so there are fewer hot keys than partitions.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_hash = xxhash64(*keys)
    observation = Observation()
    key_counts = (
        df.groupBy(key_hash).count().observe(observation, F.sum("count").alias("rows"))
    )
    top_keys = (
        key_counts.filter(col("count") > HOT_KEY_ROWS)
        .orderBy(desc("count"))
        .take(num_partitions)
    )
    rows_per_partition = observation.get["rows"] / num_partitions if top_keys else 0
    hot_key_counts = {
        digest: count for digest, count in top_keys if count > rows_per_partition
    }
    if not hot_key_counts:
        return df.withColumn("_cut", lit(0))

    is_hot_key = key_hash.isin(*hot_key_counts)
    num_skewed_rows = sum(hot_key_counts.values())
    num_slices = min(
        ceil(SLICES_PER_PARTITION * num_skewed_rows / rows_per_partition),
        MAX_HOT_KEY_SLICES,
    )
    skewed = df.filter(is_hot_key).withColumn("_row", struct(*df.columns))
    sort_key = struct(key_hash.alias("_crowd"), *tie_breakers).alias("_place")
    sample = skewed.sample(
        min(1.0, SAMPLES_PER_SLICE * num_slices / num_skewed_rows), seed=0
    )
    bounds = _compute_range_bounds(render(sample).select(sort_key), num_slices)
    keyed = render(skewed).select("_row", sort_key)
    salted = keyed.select(
        "_row.*", _count_bounds_below(col("_place"), bounds, num_slices).alias("_cut")
    )
    return (
        df.filter(~is_hot_key)
        .withColumn("_cut", lit(0))
        .union(materialize(salted, "crowds"))
    )


def _compute_range_bounds(sample: DataFrame, num_slices: int) -> Column:
    """Return the upper bounds of ``num_slices`` equal-sized buckets of ``sample`` as a constant sorted array.

    The sample must have one column and a bounded size. A single task sorts it, so only the bounds are collected.
    """
    (name,) = sample.columns
    bucketed = sample.withColumn("_part", ntile(num_slices).over(Window.orderBy(name)))
    bounds = (
        bucketed.groupBy("_part")
        .agg(F.max(name).alias(name))
        .agg(collect_list(name).alias(name))
    )
    (bounds_json,) = bounds.select(to_json(name)).first()
    return sort_array(from_json(lit(bounds_json), bounds.schema[name].dataType))


def _count_bounds_below(value: Column, bounds: Column, max_bounds: int) -> Column:
    """Count the sorted ``bounds`` below ``value`` by binary search over at most ``max_bounds`` elements."""
    steps = lit([2**power for power in reversed(range(max_bounds.bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: acc
        + when(get(bounds, acc + step - 1) < value, step).otherwise(0),
    )
