"""Weekly sales per region kept current from the order-line stream.

Each micro-batch stores the lines that no earlier one had and writes their totals
per region and week under ``totals/batch_id=N``.  A replayed batch replaces its own
folder, so a restart never counts a line twice, and a line of any past week, even a
year late, still counts.  The current table adds up the batches' totals.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bizlens.functions.dates import week_ending
from bizlens.functions.numeric import money
from bizlens.plans.workspace import new_run_dir
from bizlens.streaming.feed import clean_feed, feed_source, read_feed, start_batches, store_new_lines


def start_weekly_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    file_glob: str = "order_lines*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = store_new_lines(batch, batch_id, os.path.join(table_dir, "lines"))
        totals = fresh.groupBy("region", week_ending("order_date").alias("week")).agg(
            F.sum(money("sales")).alias("sales"), F.count(F.lit(1)).alias("lines")
        )
        totals.write.mode("overwrite").parquet(os.path.join(table_dir, "totals", f"batch_id={batch_id}"))

    lines = clean_feed(read_feed(spark, source_dir, file_glob, max_files_per_trigger))
    columns = lines.select("row_id", "ingested_at", "region", "order_date", "sales")
    return start_batches(columns, write_batch, checkpoint_dir, available_now)


def read_weekly_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current weekly totals: the sum of the batches' totals for every (region, week)."""
    totals = spark.read.parquet(os.path.join(table_dir, "totals"))
    return totals.groupBy("region", "week").agg(
        F.coalesce(F.sum("sales").cast("double"), F.lit(0.0)).alias("sales"), F.sum("lines").alias("lines")
    )


def weekly_sales_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed under ``tables_dir`` into the weekly table and return its current state."""
    run = new_run_dir(spark, "weekly_sales_stream")
    table_dir, checkpoint = os.path.join(run, "table"), os.path.join(run, "checkpoint")
    source_dir, file_glob = feed_source(spark, tables_dir)
    start_weekly_stream(spark, source_dir, table_dir, checkpoint, file_glob).awaitTermination()
    return read_weekly_table(spark, table_dir)
