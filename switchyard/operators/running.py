"""Running values over a whole table in order, without one task that sees every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.session import checkpoint_root


def with_earlier_max(rows: DataFrame, value: str, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` of all rows before this one in ``order``,
    NULL if there is none.

    Rows are dealt to ranges of ``order`` and stored, so that a lost task finds
    the same ranges again.  Each range is computed by itself and adds the
    maximum of the ranges before it, of which there is one row each.
    """
    checkpoint_root(rows.sparkSession)
    ranges = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.groupBy("_range").agg(F.max(value).alias("_top")).select("_range", F.max("_top").over(before).alias("_carried"))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranges.withColumn("_inside", F.max(value).over(inside)).join(carried, "_range")
            .withColumn(name, F.greatest("_inside", "_carried")).drop("_range", "_inside", "_carried"))
