"""Distributed prefix sums for groups too large for a single window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from playlore.scratch import materialize


def with_prefix_sums(
    df: DataFrame, group_col: str, order_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add ``<value>_before``, the sum over the group's preceding rows, for each value column.

    ``order_cols`` must order each group without ties. A group may span any number of tasks: each
    range partition computes local prefix sums and adds the group's totals from earlier partitions.
    """
    ranged_df = df.repartitionByRange(group_col, *order_cols).withColumn(
        "_range", spark_partition_id()
    )
    ranged_df = materialize(ranged_df).withColumn("_part", struct(group_col, "_range"))

    def sum_preceding(col_name: str, window) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(col_name).over(preceding_rows), lit(0))

    totals_df = ranged_df.groupBy("_part").agg(*(F.sum(c).alias(c) for c in value_cols))
    group_window = Window.partitionBy(f"_part.{group_col}").orderBy("_part._range")
    offsets = struct(
        *(sum_preceding(c, group_window).alias(c) for c in value_cols)
    ).alias("_offsets")
    local_window = Window.partitionBy("_part").orderBy(*order_cols)
    result_df = ranged_df.join(totals_df.select("_part", offsets), "_part").withColumns(
        {
            f"{c}_before": col("_offsets")[c] + sum_preceding(c, local_window)
            for c in value_cols
        }
    )
    return result_df.drop("_range", "_part", "_offsets")
