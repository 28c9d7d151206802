"""SCD Type 2 versioning of customer records, with point-in-time queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from keepline.operators.ordered import (
    join_small_table,
    split_by_group_size,
    assign_range_slices,
)
from keepline.schema import KEY, PROCESSED_COLUMNS, UPDATE_ORDER
from keepline.session import checkpoint


def assign_versions(
    records_df: DataFrame, tracked_cols: Sequence[str] = PROCESSED_COLUMNS
) -> DataFrame:
    """Add ``version_no`` and ``valid_to`` to records that differ from the customer's previous record.

    Records are ordered by ``changed_at``, with the extract's null first. Records with the same timestamp are
    deduplicated to the highest ``update_id``. A record that changes none of ``tracked_cols`` gets nulls but is kept,
    because a late-arriving earlier record can turn it into a change. Records are shuffled and sorted once, and
    histories too large for one task are split into even slices. ``records_df`` is read several times, so it should
    be materialized.
    """
    small_groups_df, large_groups_df, large_row_count = split_by_group_size(
        records_df, [KEY]
    )
    versioned_df = _assign_versions_by_window(small_groups_df, tracked_cols, [KEY])
    return (
        versioned_df
        if large_groups_df is None
        else versioned_df.unionByName(
            _assign_versions_by_slice(large_groups_df, tracked_cols, large_row_count)
        )
    )


def _assign_versions_by_window(
    records_df: DataFrame, tracked_cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Assign versions within each ``keys`` group. A group's first record always starts a new version."""
    window = Window.partitionBy(*keys).orderBy(*UPDATE_ORDER)
    change_time = struct("changed_at")
    state = struct(*tracked_cols)
    is_new_version = col("_starts")
    deduped_df = records_df.withColumn(
        "_last", ~change_time.eqNullSafe(lead(change_time).over(window))
    ).filter(col("_last"))
    flagged_df = deduped_df.withColumn(
        "_starts", ~state.eqNullSafe(lag(state).over(window))
    )
    version_no = count_if(is_new_version).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # lead() supports IGNORE NULLS only in SQL.
    window_sql = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(UPDATE_ORDER)}"
    next_start = expr(
        f"lead(if(_starts, changed_at, NULL)) IGNORE NULLS OVER ({window_sql})"
    )
    version_exprs = {"version_no": version_no.cast("int"), "valid_to": next_start}
    return flagged_df.select(
        *records_df.columns,
        *[
            when(is_new_version, value).alias(name)
            for name, value in version_exprs.items()
        ],
    )


def _assign_versions_by_slice(
    records_df: DataFrame, tracked_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Assign versions within each range slice, then adjust ``version_no`` and ``valid_to`` across slice boundaries."""
    keys = [KEY, "_slice"]
    slice_versions_df = checkpoint(
        _assign_versions_by_window(
            assign_range_slices(records_df, [KEY, "changed_at"], row_count),
            tracked_cols,
            keys,
        )
    )
    state = struct(*tracked_cols)
    sort_key = struct(*UPDATE_ORDER)
    slice_stats_df = slice_versions_df.groupBy(*keys).agg(
        min_by(state, sort_key).alias("_first_state"),
        max_by(state, sort_key).alias("_last_state"),
        count("version_no").alias("_versions"),
        F.min("changed_at").alias("_first_start"),
        F.min("valid_to").alias("_second_start"),
    )

    asc_window, desc_window = (
        Window.partitionBy(KEY).orderBy(order)
        for order in (asc("_slice"), desc("_slice"))
    )
    # If a slice starts with the previous slice's last state, its first version is a continuation, not a new one.
    flagged_df = slice_stats_df.withColumn(
        "_goes_on", col("_first_state").eqNullSafe(lag("_last_state").over(asc_window))
    )
    continuation_offset = col("_goes_on").cast("int")
    preceding_frame = (Window.unboundedPreceding, -1)
    first_change = when(col("_goes_on"), col("_second_start")).otherwise(
        col("_first_start")
    )
    versions_before = F.sum(col("_versions") - continuation_offset).over(
        asc_window.rowsBetween(*preceding_frame)
    )
    slice_offsets_df = flagged_df.select(
        *keys,
        "_goes_on",
        coalesce(versions_before, lit(0)).alias("_versions_before"),
        F.min(first_change)
        .over(desc_window.rowsBetween(*preceding_frame))
        .alias("_next_start"),
    )
    is_new_version = col("version_no") > continuation_offset
    return join_small_table(slice_versions_df, slice_offsets_df, keys, "left").select(
        *records_df.columns,
        when(
            is_new_version,
            col("version_no") - continuation_offset + col("_versions_before"),
        )
        .cast("int")
        .alias("version_no"),
        when(is_new_version, coalesce("valid_to", "_next_start")).alias("valid_to"),
    )


def _is_valid_at(moment: Column) -> Column:
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    return (valid_from.isNull() | (valid_from <= moment)) & (
        valid_to.isNull() | (valid_to > moment)
    )


def as_of(versions_df: DataFrame, moment: datetime) -> DataFrame:
    """Return each customer's version valid at ``moment``. Customers who first appear later are excluded."""
    return versions_df.filter(_is_valid_at(lit(moment)))


def as_of_timestamps(
    versions_df: DataFrame, timestamps: Sequence[datetime]
) -> DataFrame:
    """Apply :func:`as_of` for several timestamps in one scan without a shuffle, adding an ``as_of`` column."""
    distinct_timestamps = array(*map(lit, sorted(set(timestamps)))).cast(
        "array<timestamp>"
    )
    return versions_df.withColumn(
        "as_of", explode(F.filter(distinct_timestamps, _is_valid_at))
    )
