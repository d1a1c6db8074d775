"""Exact quantiles by rank over range-partitioned value counts.

Equal values are counted first, so the work depends on distinct values.  The counts
are sorted over all partitions by group and value; a group's rows before a partition
are known from the partitions' sums, so every partition finds the wanted ranks among
its own values.  The input is read twice, whatever its distribution: once to choose
the ranges, once to fill them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def quantile_table(long: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Linear-interpolation quantiles (position q(n - 1)) of ``value`` per key group: ``(keys..., names...)``.

    Null and NaN values and groups of a null key are left out.
    """
    keys = list(keys)
    data = long.select(*keys, F.col(value).cast("double").alias("_v")).dropna()
    counts = data.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n"))
    ranged = counts.repartitionByRange(*keys, "_v").withColumn("_part", F.spark_partition_id()).persist()
    sums = ranged.groupBy(*keys, "_part").agg(F.sum("_n").alias("_sum"))
    group = Window.partitionBy(*keys)
    earlier = F.sum("_sum").over(group.orderBy("_part")) - F.col("_sum")
    sums = sums.select(*keys, "_part", earlier.alias("_earlier"), F.sum("_sum").over(group).alias("_total"))
    end = F.col("_earlier") + F.sum("_n").over(Window.partitionBy(*keys, "_part").orderBy("_v"))
    ranked = ranged.join(sums, [*keys, "_part"]).withColumn("_end", end)
    ranks = {}
    for i, q in enumerate(qs):
        position = F.lit(q) * (F.col("_total") - 1)
        low = F.floor(position)
        at = lambda rank: F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_n")), F.col("_v")))
        ranks |= {f"_low{i}": at(low), f"_high{i}": at(F.least(low + 1, F.col("_total") - 1)), f"_share{i}": F.max(position - low)}
    found = ranked.groupBy(*keys).agg(*[column.alias(name) for name, column in ranks.items()])
    between = lambda i: F.col(f"_low{i}") + F.when(F.col(f"_share{i}") > 0, (F.col(f"_high{i}") - F.col(f"_low{i}")) * F.col(f"_share{i}")).otherwise(0.0)
    return found.select(*keys, *[between(i).alias(name) for i, name in enumerate(names)])
