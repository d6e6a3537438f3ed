"""Exact statistics over groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from planchet.operators.ordering import with_row_number
from planchet.sources.scratch import materialize


def with_median(
    df: DataFrame, group_col: str, value_col: str, unique: str
) -> DataFrame:
    """Add each group's ``group_size`` and the exact ``median`` of its non-null column ``value_col``.

    Spark's built-in ``median`` holds all of a group's values in one task. This instead sorts the table across tasks,
    using the column ``unique`` as a tiebreaker to distribute equal values, and selects the middle one or two rows of
    each group by position.
    """
    ranked_df = with_row_number(df, [group_col, value_col, unique], "_position")
    group_bounds_df = ranked_df.groupBy(group_col).agg(
        F.min("_position").alias("low"), count("*").alias("group_size")
    )
    middle_positions_df = group_bounds_df.selectExpr(
        "group_size",
        "explode(array(low + (group_size - 1) div 2, low + group_size div 2)) AS _position",
    )
    # Materializing gives these a known size, so with few groups they are broadcast and the rows are not reshuffled.
    middle_rows_df = ranked_df.join(materialize(middle_positions_df), "_position")
    medians_df = materialize(
        middle_rows_df.groupBy(group_col, "group_size").agg(
            avg(value_col).alias("median")
        )
    )
    return ranked_df.drop("_position").join(medians_df, group_col)
