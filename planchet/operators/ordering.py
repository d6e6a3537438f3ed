"""Row numbers and running aggregates over ordered data, without shuffling a whole table or group to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    zeroifnull,
)

from planchet.operators.skew import lookup
from planchet.sources.scratch import materialize

BLOCK_ROWS = 1 << 20

# monotonically_increasing_id stores the row offset in this many low bits, and the partition id in the bits above.
_ROW_OFFSET_BITS = 33

_COMBINERS = {
    F.sum: lambda current, preceding: current + zeroifnull(preceding),
    F.min: least,
    F.max: greatest,
}


def with_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based row number as ``output_col``. ``order_by`` must not have ties.

    The rows are range-partitioned, sorted and materialized. A row's number is its position in its partition plus the
    sizes of all preceding partitions, so only one count per partition is collected. The result is cheap to reuse.
    Spark reads the input an extra time to sample the range boundaries, so an expensive input should end in a shuffle
    or be materialized.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    partition_sizes = (
        dict(materialized_df.groupBy(partition_id).count().collect())
        if len(materialized_df.inputFiles()) > 1
        else {}
    )
    offsets = [1]
    for partition in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(partition, 0))
    partition_offset = from_json(lit(str(offsets)), "array<bigint>")[partition_id]
    return materialized_df.withColumn(
        output_col, partition_offset + col(output_col) % (1 << _ROW_OFFSET_BITS)
    )


def with_running_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    block_rows: int = BLOCK_ROWS,
    **measures: tuple[Callable[[Column | str], Column], Column],
) -> DataFrame:
    """Add running aggregates within each group, given as ``name=(F.sum | F.min | F.max, value)``.

    ``position_col`` is a row number from :func:`with_row_number`. Each group is split into blocks of ``block_rows``
    positions. One window aggregates within a block, and a second, over one row per block, computes the carry-over from
    the preceding blocks.
    """
    # Wrap the group columns in a struct to make the join null-safe.
    blocks_df = rows.withColumns(
        {
            "_group": struct(*group_cols),
            "_block": expr(f"{position_col} div {block_rows}"),
        }
    )
    block_keys = ["_group", "_block"]

    running_window = (
        Window.partitionBy(block_keys)
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_df = blocks_df.withColumns(
        {
            name: agg_fn(value).over(running_window)
            for name, (agg_fn, value) in measures.items()
        }
    )

    block_totals_df = blocks_df.groupBy(block_keys).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items())
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = block_totals_df.select(
        *block_keys,
        count("*").over(preceding_window).alias("_earlier_blocks"),
        struct(
            *(
                agg_fn(name).over(preceding_window).alias(name)
                for name, (agg_fn, _) in measures.items()
            )
        ).alias("_carried"),
    ).filter("_earlier_blocks > 0")

    combined_cols = {
        name: _COMBINERS[agg_fn](col(name), col("_carried")[name])
        for name, (agg_fn, _) in measures.items()
    }
    return (
        running_df.join(carryover_df, block_keys, "left")
        .withColumns(combined_cols)
        .select(*rows.columns, *measures)
    )


def with_offset_values(
    rows: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    offset: int,
    **values: Column,
) -> DataFrame:
    """Add ``values`` evaluated on the row ``offset`` positions away in the same group, or null if there is none.

    This implements ``lag`` or ``lead`` as a self-join on consecutive positions, which spreads a large group over all
    tasks.
    """
    keyed_df = rows.withColumn("_group", struct(*group_cols))
    shifted_df = keyed_df.select(
        "_group",
        (col(position_col) - offset).alias(position_col),
        *(value.alias(name) for name, value in values.items()),
    )
    return keyed_df.join(shifted_df, [position_col, "_group"], "left").select(
        *rows.columns, *values
    )


def collapse_streaks(
    rows: DataFrame,
    group_col: str,
    order_col: str,
    state_cols: Sequence[str],
    is_final: str = "false",
) -> DataFrame:
    """Collapse each streak of consecutive rows in a group with equal ``state_cols`` to its last row (gaps and islands).

    A row for which ``is_final`` is true also ends its streak. ``group_col`` must be non-null, and ``order_col`` must be
    unique within a group. The result adds the 1-based ``streak_no`` within the group, the streak's ``length``, and the
    ``order_col`` values at which this streak and the next one start: ``starts_at`` and ``next_starts_at``.
    """
    numbered_df = with_row_number(rows, [group_col, order_col], "_position").withColumn(
        "_state", struct(*state_cols)
    )
    with_next_df = with_offset_values(
        numbered_df,
        [group_col],
        "_position",
        1,
        next_starts_at=col(order_col),
        _next=col("_state"),
    )
    streak_ends_df = with_next_df.filter(
        f"_state IS DISTINCT FROM _next OR ({is_final})"
    )
    streak_ends_df = with_row_number(
        streak_ends_df.drop("_state", "_next"), ["_position"], "_end"
    )

    # Each streak starts right after the previous one ends; the first starts at the group's first row.
    group_starts_df = numbered_df.groupBy(group_col).agg(
        F.min(order_col).alias("_first"), F.min("_position").alias("_first_position")
    )
    group_starts_df = group_starts_df.join(
        streak_ends_df.groupBy(group_col).agg(F.min("_end").alias("_first_end")),
        group_col,
    )
    streak_ends_df = with_offset_values(
        streak_ends_df,
        [group_col],
        "_end",
        -1,
        _before=struct("_position", "next_starts_at"),
    )
    return lookup(streak_ends_df, group_starts_df, group_col).selectExpr(
        *rows.columns,
        "_end - _first_end + 1 AS streak_no",
        "_position - coalesce(_before._position, _first_position - 1) AS length",
        "coalesce(_before.next_starts_at, _first) AS starts_at",
        "next_starts_at",
    )
