"""Skew-tolerant running sums and maxima over groups of any size.

A window function processes each group in a single task, which fails on heavily skewed keys, such
as all the scores of one model or an account that makes up a third of a table. This module
range-partitions rows into evenly sized slices and applies the window within each slice. The few
groups that span slices are then adjusted with the aggregates of their other slices. Results are
exact: sampling is only used to choose the slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    greatest,
    inline,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, DataType

from keepline.session import checkpoint_and_count, get_shuffle_partitions

# Session config key for the maximum number of rows that one task may sort without slicing.
SLICE_ROWS = "spark.keepline.sliceRows"
_DEFAULT_SLICE_ROWS = 50_000
_SLICES_PER_PARTITION = 8
_MAX_HALVINGS = 15
_SAMPLES_PER_SLICE = 16
# A filter compares every row against each group key in its predicate, so use a join above this many groups.
_MAX_NAMED_GROUPS = 16
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "mode": "FAILFAST",
}


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, in ascending ``order``.

    Each column ``c`` in ``sums`` produces ``c_before``, its sum over preceding rows (0 for the first row),
    and ``c_total``, its group total. Each column in ``maxima`` produces ``c_before``, its maximum over
    preceding rows (null if none); for a struct that starts with the order columns, this acts like ``lag``.
    ``order`` must be unique within a group, so aggregate ties first. Null is treated as a regular key value.
    """
    checkpointed_df, row_count = checkpoint_and_count(df)
    sort_key = struct(*keys, *order)
    boundaries = _choose_slice_boundaries(checkpointed_df, row_count, sort_key)
    # Boundaries parsed from JSON have nullable fields. Cast once here to avoid a cast in every comparison.
    sort_key_type = checkpointed_df.select(sort_key).schema[0].dataType.toNullable()
    sliced_df = _assign_slice_ids(
        checkpointed_df.withColumn("_position", sort_key.cast(sort_key_type)),
        boundaries,
        sort_key_type,
    )

    result_df = sliced_df.withColumns(
        _build_window_aggregates(
            Window.partitionBy(*keys, "_slice").orderBy(*order), sums, maxima
        )
    )
    if boundaries:
        boundaries_df = checkpointed_df.sparkSession.range(1, numPartitions=1).select(
            inline(_build_positions_literal(boundaries, sort_key_type))
        )
        offsets_df = _compute_slice_offsets(
            sliced_df, boundaries_df, keys, sums, maxima
        )
        result_df = join_small_table(
            result_df, offsets_df, [*keys, "_slice"], "left"
        ).withColumns(
            {
                f"{c}_before": col(f"{c}_before") + coalesce(f"_earlier_{c}", lit(0))
                for c in sums
            }
            | {f"{c}_total": coalesce(f"_whole_{c}", f"{c}_total") for c in sums}
            | {f"{c}_before": greatest(f"{c}_before", f"_earlier_{c}") for c in maxima}
        )
    return result_df.select(
        *df.columns,
        *[f"{c}_before" for c in (*sums, *maxima)],
        *[f"{c}_total" for c in sums],
    )


def split_by_group_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None, int]:
    """Separate groups small enough for a regular window from skewed groups.

    Return the non-skewed rows, the skewed rows (None if there are none) and the estimated skewed row count.

    Group sizes are estimated from a sample, so only the skewed keys are materialized and ``df`` itself is not shuffled.
    When there are few skewed keys, they are matched with a filter so that predicate pushdown can skip files and pages.
    """
    max_rows = _get_rows_per_slice(df)
    observation = Observation()
    fraction = min(1.0, _SAMPLES_PER_SLICE / max_rows)
    sample_counts_df = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("_rows"))
    )
    skewed_counts_df = sample_counts_df.filter(
        col("_rows") > fraction * max_rows
    ).observe(observation, F.sum("_rows").alias("rows"))
    skewed_keys_df, num_skewed_keys = checkpoint_and_count(
        skewed_counts_df.select(*keys)
    )
    if not num_skewed_keys:
        return df, None, 0
    estimated_rows = round(observation.get["rows"] / fraction)
    if num_skewed_keys > _MAX_NAMED_GROUPS:
        return (
            join_small_table(df, skewed_keys_df, keys, "left_anti"),
            join_small_table(df, skewed_keys_df, keys, "left_semi"),
            estimated_rows,
        )
    predicates = [
        reduce(and_, [col(key).eqNullSafe(row[key]) for key in keys])
        for row in skewed_keys_df.collect()
    ]
    is_skewed = reduce(or_, predicates)
    return df.filter(~is_skewed), df.filter(is_skewed), estimated_rows


def assign_range_slices(
    df: DataFrame, order: Sequence[str], rows: int | None = None
) -> DataFrame:
    """Add a ``_slice`` ID that range-partitions rows evenly by ``order``, keeping ties in the same slice.

    Nothing is materialized. ``rows`` only determines the number of slices, so pass an estimate to skip the count.
    """
    sort_key = struct(*order)
    sort_key_type = df.select(sort_key).schema[0].dataType.toNullable()
    boundaries = _choose_slice_boundaries(
        df, df.count() if rows is None else rows, sort_key
    )
    return _assign_slice_ids(
        df.withColumn("_position", sort_key.cast(sort_key_type)),
        boundaries,
        sort_key_type,
    )


def _get_rows_per_slice(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SLICE_ROWS, str(_DEFAULT_SLICE_ROWS)))


def _build_window_aggregates(
    window: Window, sums: Sequence[str], maxima: Sequence[str]
) -> dict[str, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        {f"{c}_before": coalesce(F.sum(c).over(preceding_window), lit(0)) for c in sums}
        | {f"{c}_total": F.sum(c).over(full_window) for c in sums}
        | {f"{c}_before": F.max(c).over(preceding_window) for c in maxima}
    )


def join_small_table(
    rows: DataFrame, small_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe broadcast join with ``small_df``, which should have at most about two rows per slice."""
    renamed_df = small_df.withColumnsRenamed({name: f"_cut_{name}" for name in on})
    return rows.join(
        broadcast(renamed_df),
        [col(name).eqNullSafe(col(f"_cut_{name}")) for name in on],
        how,
    )


def _compute_slice_offsets(
    sliced_df: DataFrame,
    boundaries_df: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    """Compute preceding-slice aggregates and group totals for each slice of the groups that span a boundary."""
    spanning_groups_df = (
        join_small_table(sliced_df, boundaries_df.select(*keys), keys, "left_semi")
        if keys
        else sliced_df
    )
    slice_aggs_df = spanning_groups_df.groupBy(*keys, "_slice").agg(
        *[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in maxima]
    )
    cross_slice_aggs = _build_window_aggregates(
        Window.partitionBy(*keys).orderBy("_slice"), sums, maxima
    )
    return slice_aggs_df.select(
        *keys,
        "_slice",
        *[
            cross_slice_aggs[f"{c}_before"].alias(f"_earlier_{c}")
            for c in (*sums, *maxima)
        ],
        *[cross_slice_aggs[f"{c}_total"].alias(f"_whole_{c}") for c in sums],
    )


def _choose_slice_boundaries(
    rows: DataFrame, total: int, sort_key: Column
) -> list[str]:
    """Return 2**n - 1 ascending JSON-encoded sort keys that split the ``total`` rows into evenly sized slices."""
    target_slices = min(
        -(-total // _get_rows_per_slice(rows)),
        _SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession),
    )
    if target_slices <= 1:
        return []
    num_slices = 2 ** min((target_slices - 1).bit_length(), _MAX_HALVINGS)
    sample_size = num_slices * _SAMPLES_PER_SLICE
    sample_df = rows.select(sort_key.alias("position")).sample(
        min(1.0, sample_size / total), seed=0
    )
    sample_rows = (
        sample_df.orderBy("position")
        .limit(4 * sample_size)
        .select(to_json("position", _JSON_OPTIONS))
        .collect()
    )
    return (
        [
            sample_rows[len(sample_rows) * i // num_slices][0]
            for i in range(1, num_slices)
        ]
        if sample_rows
        else []
    )


def _assign_slice_ids(
    rows: DataFrame, cuts: list[str], sort_key_type: DataType
) -> DataFrame:
    """Replace ``_position`` with ``_slice``, the number of boundaries at or before it, by binary search of ``cuts``."""
    rows = rows.withColumn("_slice", lit(0))
    stride = len(cuts) + 1
    while stride > 1:
        midpoint = get(
            _build_positions_literal(cuts[stride // 2 - 1 :: stride], sort_key_type),
            "_slice",
        )
        rows = rows.withColumn(
            "_slice", 2 * col("_slice") + (col("_position") >= midpoint).cast("int")
        )
        stride //= 2
    return rows.drop("_position")


def _build_positions_literal(
    json_sort_keys: list[str], sort_key_type: DataType
) -> Column:
    return from_json(
        lit(f"[{','.join(json_sort_keys)}]"), ArrayType(sort_key_type), _JSON_OPTIONS
    )
