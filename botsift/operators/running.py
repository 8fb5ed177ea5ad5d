"""Running totals and row numbers over tables of any size.

One window over a whole key, or over a whole table, would run in one task.
Here rows are cut into runs first.  Only the runs' own totals, one row each,
are summed over the whole key or table; the rest happens inside a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsift.operators.models import cut_lineage


def add_earlier_totals(rows: DataFrame, key: list[str], run: str | None, order: str, totals: dict[str, str]) -> DataFrame:
    """``rows`` with the sums of some columns over all earlier rows of the same ``key``.

    ``run`` numbers bounded runs of rows that follow each other in the order of
    ``order``, which no two rows of a key share.  ``totals`` maps each new column to
    the one it sums; the first row of a key gets 0.  Without ``run``, one task takes all rows of a key.
    """
    def sums(window) -> list[Column]:
        return [F.coalesce(F.sum(value).over(window), F.lit(0)).alias(f"_{name}") for name, value in totals.items()]

    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    if run is None:
        return rows.select(*rows.columns, *[total.alias(name) for name, total in zip(
            totals, sums(earlier.partitionBy(*key).orderBy(order)))])
    of_runs = rows.groupBy(*key, run).agg(*[F.sum(value).alias(value) for value in totals.values()])
    before = of_runs.select(*key, run, *sums(earlier.partitionBy(*key).orderBy(run)))
    inside = [(F.coalesce(F.sum(value).over(earlier.partitionBy(*key, run).orderBy(order)), F.lit(0))
               + F.col(f"_{name}")).alias(name) for name, value in totals.items()]
    return rows.join(before, [*key, run]).select(*rows.columns, *inside)


def number_rows(rows: DataFrame, order: list[Column | str], column: str) -> DataFrame:
    """``rows`` with their place in ``order`` as a bigint from 1; no two rows may tie."""
    sorted_rows = cut_lineage(rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    # The id holds the number of the partition above 33 bits for the place in it.
    numbered = sorted_rows.withColumn("_part", F.shiftright("_at", 33))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return numbered.join(F.broadcast(offsets), "_part").select(*rows.columns, place.cast("bigint").alias(column))
