"""Running totals over a total order, without one task that sees all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import materialize


def running_totals(df: DataFrame, order: Sequence[str], totals: dict[str, Column]) -> DataFrame:
    """Add running totals over ascending ``order`` (columns that tell all rows apart).

    ``totals`` maps new column names to what each row adds.  Rows are dealt into
    ranges, summed inside each and shifted by the sums of the ranges before.
    The dealt rows are stored once with the number of their range: the borders
    between ranges come from a random sample, so they must not be drawn twice.
    """
    added = df.select("*", *[value.alias(f"_add_{name}") for name, value in totals.items()])
    dealt = materialize(added.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range.
    starts = (dealt.groupBy("_range").agg(*[F.sum(f"_add_{name}").alias(f"_sum_{name}") for name in totals])
              .select("_range", *[F.coalesce(F.sum(f"_sum_{name}").over(before), F.lit(0)).alias(f"_start_{name}")
                                  for name in totals]))
    return (dealt.join(F.broadcast(starts), "_range")
            .select(*df.columns, *[(F.sum(f"_add_{name}").over(inside) + F.col(f"_start_{name}")).alias(name)
                                   for name in totals]))
