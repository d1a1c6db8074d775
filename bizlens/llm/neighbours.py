"""Each document beside the next one in key order, without sorting the table in one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def beside_next(documents: DataFrame, key: str = "doc_id", text: str = "text", ranges: int | None = None) -> DataFrame:
    """Every row with the next row's text in descending ``key`` order; after the last comes the first.

    Returns range, place (together unique), ``key``, ``text``, next_text and guest.
    Rows are dealt to key ranges of about equal count.  Each range also holds a copy
    of the first row of the range after it, marked ``guest``, which comes last; so
    place + 1 is always the next row.  Null keys come last, null texts are empty, and
    rows of equal key are ordered by a hash of their text.
    """
    rows = documents.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    ranges = ranges or 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges)).first()[0]
    rows = rows.withColumn("range", _range_of(F.col("key"), sorted(set(cuts or []))))
    firsts = {r.range: r.key for r in rows.groupBy("range").agg(F.max("key").alias("key")).collect()}
    order = sorted(firsts, reverse=True)
    # One row for each range.
    heads = documents.sparkSession.createDataFrame(
        [(firsts[after], before) for before, after in zip(order, order[1:] + order[:1], strict=True)],
        f"head {dict(rows.dtypes)['key']}, host int",
    )
    guests = rows.join(F.broadcast(heads), F.col("key").eqNullSafe(F.col("head")))
    both = rows.withColumn("guest", F.lit(False)).unionByName(
        guests.select("key", "text", "tie", F.col("host").alias("range"), F.lit(True).alias("guest"))
    )
    within = Window.partitionBy("range").orderBy("guest", F.desc_nulls_last("key"), "tie")
    # A partition for each range, so that later steps find small parts even where texts grow on the way.
    both = both.repartitionById(ranges, F.col("range"))
    placed = both.withColumn("place", F.row_number().over(within)).withColumn("next_text", F.lead("text").over(within))
    return placed.select(
        "range", "place", F.col("key").alias(key), F.col("text").alias(text), F.coalesce("next_text", F.lit("")).alias("next_text"), "guest"
    )


def _range_of(key: Column, cuts: list) -> Column:
    """How many of the sorted ``cuts`` are at most ``key`` (null: none), searched in two steps."""
    if not cuts:
        return F.lit(0)
    step = math.isqrt(len(cuts)) + 1
    groups = [cuts[i : i + step] for i in range(0, len(cuts), step)]
    count = lambda values: F.size(F.filter(values, lambda cut: cut <= key))
    group = count(F.array(*[F.lit(g[0]) for g in groups]))
    inside = count(F.element_at(F.array(*[F.array(*map(F.lit, g)) for g in groups]), F.greatest(group, F.lit(1))))
    return F.when(key.isNull() | (group == 0), 0).otherwise((group - 1) * step + inside).cast("int")
