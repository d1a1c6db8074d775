"""Streaming cleaning of the order-line feed.

The feed is read as a file stream with the declared schema.  Each micro-batch is
written to a folder of its own, without the lines that earlier batches stored for
the same span of ingestion times.  Lines may thus arrive in any order, a replayed batch
replaces only itself, and no state grows with the feed.  Progress lives in the
checkpoint, so a restart resumes where the last committed micro-batch ended.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bizlens.functions.dates import parse_day_first
from bizlens.functions.numeric import nan_to_null
from bizlens.operators.cleaning import CLEAN_LINE_COLUMNS
from bizlens.plans.registry import is_folder
from bizlens.plans.workspace import new_run_dir
from bizlens.sources.tables import ORDER_LINES_SCHEMA, table_path


def feed_source(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Folder and file pattern of the ``order_lines`` table, which is one file or a folder of files."""
    path = table_path(tables_dir, "order_lines")
    return (path, "*.parquet") if is_folder(spark, path) else (tables_dir, os.path.basename(path))


def read_feed(spark: SparkSession, source_dir: str, file_glob: str = "order_lines*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Order lines landing as Parquet files in ``source_dir``, as a stream."""
    reader = spark.readStream.schema(ORDER_LINES_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def clean_feed(lines: DataFrame) -> DataFrame:
    """Streaming form of the line cleaning: same parsing, filters and calendar columns."""
    return (
        lines.withColumns(
            {
                "order_date": parse_day_first("order_date"),
                "ship_date": parse_day_first("ship_date"),
                "sales": nan_to_null("sales"),
            }
        )
        .filter(F.col("order_date").isNotNull())
        .withColumns({"year": F.year("order_date"), "month": F.month("order_date"), "quarter": F.quarter("order_date")})
        .select(*CLEAN_LINE_COLUMNS)
    )


def store_new_lines(batch: DataFrame, batch_id: int, table_dir: str) -> DataFrame:
    """Write the lines of a micro-batch that no earlier one stored, and return them.

    Exact repeats share ``row_id`` and ``ingested_at``, so only lines stored for the
    batch's span of ingestion times are looked up; files hold a range of them each.
    """
    span = batch.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    stored = read_batches(batch.sparkSession, table_dir, batch.schema)
    earlier = stored.filter((F.col("batch_id") < batch_id) & F.col("ingested_at").between(*map(F.lit, span)))
    fresh = batch.dropDuplicates(["row_id", "ingested_at"]).join(
        earlier.select("row_id", "ingested_at"), ["row_id", "ingested_at"], "left_anti"
    )
    (
        fresh.select(batch.columns)
        .repartitionByRange("ingested_at", "row_id")
        .write.mode("overwrite")
        .parquet(os.path.join(table_dir, f"batch_id={batch_id}"))
    )
    return read_batches(batch.sparkSession, table_dir, batch.schema).filter(F.col("batch_id") == batch_id)


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All stored lines with their batch_id; none before the first batch."""
    schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(table_dir) if is_folder(spark, table_dir) else spark.createDataFrame([], schema)


def start_batches(
    lines: DataFrame, write: Callable[[DataFrame, int], None], checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Hand every micro-batch of ``lines`` to ``write``, which must be safe to repeat."""
    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_clean_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    file_glob: str = "order_lines*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append cleaned lines to a Parquet table, each line once across stops and restarts."""
    cleaned = clean_feed(read_feed(spark, source_dir, file_glob, max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        store_new_lines(batch, batch_id, table_dir)

    return start_batches(cleaned, write, checkpoint_dir, available_now)


def read_clean_stream_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cleaned lines stored so far."""
    schema = clean_feed(spark.createDataFrame([], ORDER_LINES_SCHEMA)).schema
    return read_batches(spark, table_dir, schema).select(*CLEAN_LINE_COLUMNS)


def sales_stream_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the order-line feed under ``tables_dir`` into a cleaned table and return it."""
    run = new_run_dir(spark, "sales_stream_clean")
    table_dir, checkpoint = os.path.join(run, "table"), os.path.join(run, "checkpoint")
    source_dir, file_glob = feed_source(spark, tables_dir)
    start_clean_stream(spark, source_dir, table_dir, checkpoint, file_glob).awaitTermination()
    return read_clean_stream_table(spark, table_dir)
