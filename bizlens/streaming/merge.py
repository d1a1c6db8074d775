"""Incremental upsert of line batches into a cleaned table keyed by ``row_id``.

The target folder holds a base table, bucketed by ``row_id`` with one version of
every line, and the deliveries that arrived after it.  :func:`upsert_batches` adds a
delivery and touches nothing else; :func:`compact` folds all deliveries into the next
base.  Only the deliveries are shuffled for that: they meet the base bucket by bucket.
Right after it, a read is a plain scan.

A batch is known by its lines, so one that is applied again changes nothing, while
further lines for the same batch, however late, are one more delivery.  A folder counts
once its write has finished; what a lost job left behind is never read.  One
writer at a time may change a target.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bizlens.operators.cleaning import CLEAN_LINE_COLUMNS, clean_order_lines
from bizlens.plans.registry import exists, folder_names
from bizlens.plans.workspace import new_run_dir
from bizlens.sources.tables import ORDER_LINES_SCHEMA, read_table

BATCH_COLUMN = "batch_date"
DELIVERY_COLUMN = "delivery"
#: What makes one version of a line newer than another, the weightiest first.
VERSION = [BATCH_COLUMN, "ingested_at", DELIVERY_COLUMN]
_LINE = VERSION + [c for c in CLEAN_LINE_COLUMNS if c not in ("row_id", "ingested_at")]
_APPLIED = f"{BATCH_COLUMN} string, content string"


class Part(NamedTuple):
    """A folder of the target: a ``delivery``, or a ``base`` of all parts with smaller numbers."""

    kind: str
    number: int
    buckets: int
    path: str


def batch_key(lines: DataFrame, hours: int = 24) -> DataFrame:
    """Tag raw lines with their batch: the start of the span of ``hours`` that holds ``ingested_at``."""
    return lines.withColumn(BATCH_COLUMN, F.date_format(F.window("ingested_at", f"{hours} hours")["start"], "yyyy-MM-dd'T'HH"))


def upsert_batches(target_dir: str, batches: DataFrame) -> None:
    """Merge one or more tagged batches, whole or in part, into the target table.

    Lines are cleaned (unparseable order dates left out) and stored without a shuffle;
    repeats go when lines are merged.  Batches whose very lines were applied before are
    passed over.
    """
    spark = batches.sparkSession
    parts = live_parts(spark, target_dir)
    lines = F.sum(F.xxhash64(*batches.columns).cast("decimal(20,0)"))
    contents = batches.groupBy(BATCH_COLUMN).agg(F.md5(F.concat_ws(" ", F.count("*"), lines)).alias("content"))
    if parts:
        contents = contents.join(_applied(spark, parts), [BATCH_COLUMN, "content"], "left_anti")
    fresh = contents.collect()  # one row for each batch of this delivery
    if not fresh:
        return
    names = spark.createDataFrame(fresh, _APPLIED)
    part = _new_part(target_dir, "delivery", 1 + max((p.number for p in parts), default=0))
    names.coalesce(1).write.parquet(f"{part.path}/applied")
    fresh_lines = batches.join(F.broadcast(names.select(BATCH_COLUMN)), BATCH_COLUMN)
    _stored_lines(fresh_lines, part.number).write.parquet(f"{part.path}/lines")


def read_merged(spark: SparkSession, target_dir: str) -> DataFrame:
    """One row per ``row_id``: the version from the newest batch (then newest ingestion, then latest delivery)."""
    return _merged(spark, live_parts(spark, target_dir)).select(*CLEAN_LINE_COLUMNS)


def compact(spark: SparkSession, target_dir: str, buckets: int | None = None) -> None:
    """Fold the deliveries into a new base table of ``buckets`` files.

    By default the number of buckets stays; a first base gets one for each shuffle
    partition.  Aim at 100 to 500 MB a bucket.
    """
    parts = live_parts(spark, target_dir)
    present = next((p.buckets for p in parts if p.kind == "base"), None)
    buckets = buckets or present or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if not parts or (buckets == present and len(parts) == 1):
        return
    merged = _merged(spark, parts, buckets)
    if present not in (None, buckets):
        merged = merged.repartition(buckets, "row_id")
    base = _new_part(target_dir, "base", 1 + max(p.number for p in parts), buckets)
    _applied(spark, parts).coalesce(1).write.parquet(f"{base.path}/applied")
    name = _table_name()
    merged.write.format("parquet").bucketBy(buckets, "row_id").sortBy("row_id").option("path", f"{base.path}/lines").saveAsTable(name)
    spark.sql(f"DROP TABLE {name}")  # the catalog entry; the files stay


def live_parts(spark: SparkSession, target_dir: str) -> list[Part]:
    """The newest base, if any, and the deliveries after it, oldest first.

    Reads need no other folder of the target: once no running job reads an older
    state, the rest may be removed.
    """
    found = []
    for name in folder_names(spark, target_dir):
        kind, number, buckets, _ = name.split("-")
        found.append(Part(kind, int(number), int(buckets), f"{target_dir}/{name}"))
    whole = lambda part: exists(spark, f"{part.path}/lines/_SUCCESS")
    bases = sorted((p for p in found if p.kind == "base"), key=lambda p: p.number, reverse=True)
    base = [next(filter(whole, bases))] if any(map(whole, bases)) else []
    after = base[0].number if base else 0
    return base + sorted((p for p in found if p.kind == "delivery" and p.number > after and whole(p)), key=lambda p: p.number)


def _stored_lines(batches: DataFrame, number: int) -> DataFrame:
    lines = clean_order_lines(batches, keys=[BATCH_COLUMN], repeats=True)
    # Minus zero becomes zero, as where repeats are removed.
    lines = lines.withColumns({c: F.when(F.col(c) == 0, 0.0).otherwise(F.col(c)) for c in ("sales", "discount", "profit")})
    return lines.withColumn(DELIVERY_COLUMN, F.lit(number)).select("row_id", *_LINE)


def _stored_schema(spark: SparkSession) -> StructType:
    return _stored_lines(spark.createDataFrame([], ORDER_LINES_SCHEMA).withColumn(BATCH_COLUMN, F.lit("")), 0).schema


def _new_part(target_dir: str, kind: str, number: int, buckets: int = 0) -> Part:
    return Part(kind, number, buckets, f"{target_dir}/{kind}-{number:06d}-{buckets}-{uuid.uuid4().hex}")


def _applied(spark: SparkSession, parts: list[Part]) -> DataFrame:
    return spark.read.schema(_APPLIED).parquet(*[f"{p.path}/applied" for p in parts])


def _merged(spark: SparkSession, parts: list[Part], buckets: int | None = None) -> DataFrame:
    """The newest version of every line; deliveries are spread over the base's buckets."""
    base = next((p for p in parts if p.kind == "base"), None)
    deliveries = [f"{p.path}/lines" for p in parts if p.kind == "delivery"]
    schema = _stored_schema(spark)
    if not parts:
        return spark.createDataFrame([], schema)
    if not deliveries:
        return spark.read.schema(schema).parquet(f"{base.path}/lines")
    count = base.buckets if base else buckets
    lines = spark.read.schema(schema).parquet(*deliveries)
    line = F.struct(*_LINE)
    new = (lines.repartition(count, "row_id") if count else lines).groupBy("row_id").agg(F.max(line).alias("new"))
    if base is None:
        return new.select("row_id", "new.*")
    old = _bucketed(spark, base, schema).select("row_id", line.alias("old"))
    return old.join(new, "row_id", "full").select("row_id", F.greatest("old", "new").alias("line")).select("row_id", "line.*")


def _bucketed(spark: SparkSession, base: Part, schema: StructType) -> DataFrame:
    """The base table read with its buckets, so that joins on ``row_id`` needn't shuffle it."""
    name = _table_name()
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (row_id) SORTED BY (row_id) "
        f"INTO {base.buckets} BUCKETS LOCATION '{base.path}/lines'"
    )
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the catalog entry; the files stay
    return table


def _table_name() -> str:
    return f"merge_{uuid.uuid4().hex}"


def sales_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the feed's daily batches, oldest first, to an empty target and return the merged table.

    The days of one year share a write; each is still a batch of its own.
    """
    target = new_run_dir(spark, "sales_incremental_merge")
    lines = batch_key(read_table(spark, tables_dir, "order_lines"))
    year = F.substring(BATCH_COLUMN, 1, 4)
    for r in sorted(lines.select(year.alias("year")).distinct().collect()):
        upsert_batches(target, lines.filter(year == F.lit(r["year"])))
    compact(spark, target)
    return read_merged(spark, target)
