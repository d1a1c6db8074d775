"""Streaming and incremental jobs: equal to the batch table, and safe to stop,
restart and replay."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bizlens.plans import sales
from bizlens.plans import sales_sql as q
from bizlens.sources.tables import read_table
from bizlens.streaming import feed, merge, weekly
from tests.conftest import duck_query, frames_match, spark_rows


@pytest.fixture(scope="module")
def landing(data_root):
    """The odd feed split into four files by ingestion time, landed one by one."""
    src = os.path.join(data_root, "odd", "order_lines.parquet")
    table = pq.read_table(src).sort_by("ingested_at")
    n = table.num_rows
    parts = [table.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4) for i in range(4)]
    return parts


def _land(folder, parts, upto):
    for i in range(upto):
        path = os.path.join(folder, f"order_lines_{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(parts[i], path)


def test_clean_stream_survives_restarts(spark, data_root, landing):
    run = tempfile.mkdtemp(prefix="stream-")
    src, table, ck = (os.path.join(run, p) for p in ("src", "table", "ck"))
    os.makedirs(src)
    # three separate runs of the stream, with new files landing between them
    for upto in (1, 3, 4):
        _land(src, landing, upto)
        feed.start_clean_stream(spark, src, table, ck, max_files_per_trigger=1).awaitTermination()
    got = spark_rows(feed.read_clean_stream_table(spark, table))
    want = duck_query(q.SALES_CLEAN_SQL, os.path.join(data_root, "odd"))
    frames_match(got, want, ["row_id"])
    # a further restart with nothing new changes nothing
    feed.start_clean_stream(spark, src, table, ck).awaitTermination()
    assert feed.read_clean_stream_table(spark, table).count() == len(want)


def test_weekly_stream_survives_restarts(spark, data_root, landing):
    run = tempfile.mkdtemp(prefix="weekly-")
    src, table, ck = (os.path.join(run, p) for p in ("src", "table", "ck"))
    os.makedirs(src)
    for upto in (2, 4):
        _land(src, landing, upto)
        weekly.start_weekly_stream(spark, src, table, ck, max_files_per_trigger=1).awaitTermination()
    got = spark_rows(weekly.read_weekly_table(spark, table))
    want = duck_query(q.WEEKLY_SALES_STREAM_SQL, os.path.join(data_root, "odd"))
    frames_match(got, want, ["region", "week"])


def test_repeat_across_batches_counted_once(spark, landing):
    """A line repeated in a later file is kept once by the stream."""
    run = tempfile.mkdtemp(prefix="repeat-")
    src, table, ck = (os.path.join(run, p) for p in ("src", "table", "ck"))
    os.makedirs(src)
    first = landing[0].slice(0, 50)
    pq.write_table(first, os.path.join(src, "order_lines_000.parquet"))
    feed.start_clean_stream(spark, src, table, ck).awaitTermination()
    before = feed.read_clean_stream_table(spark, table).count()
    pq.write_table(first.slice(40, 10), os.path.join(src, "order_lines_001.parquet"))
    feed.start_clean_stream(spark, src, table, ck).awaitTermination()
    assert feed.read_clean_stream_table(spark, table).count() == before


def test_merge_equals_clean_for_any_batching_and_replay(spark, data_root):
    tables = os.path.join(data_root, "odd")
    raw = merge.batch_key(read_table(spark, tables, "order_lines")).persist()
    dates = sorted(r[0] for r in raw.select(merge.BATCH_COLUMN).distinct().collect())
    cut = dates[len(dates) // 2]
    target = tempfile.mkdtemp(prefix="merge-")
    merge.upsert_batches(target, raw.filter(F.col(merge.BATCH_COLUMN) < F.lit(cut)))
    merge.upsert_batches(target, raw.filter(F.col(merge.BATCH_COLUMN) >= F.lit(cut)))
    # replaying a batch changes nothing
    merge.upsert_batches(target, raw.filter(F.col(merge.BATCH_COLUMN) == F.lit(dates[3])))
    got = spark_rows(merge.read_merged(spark, target))
    want = spark_rows(sales.clean_lines(spark, tables))
    frames_match(got, want, ["row_id"])
    # half days applied one after the other, then folded into one table
    early = F.col("ingested_at") < F.lit("2015-03-01")
    halves = merge.batch_key(read_table(spark, tables, "order_lines").filter(early), hours=12)
    want = spark_rows(sales.clean_lines(spark, tables).filter(early))
    assert len(want) > 10
    parts = tempfile.mkdtemp(prefix="merge-halves-")
    for noon in (False, True):
        merge.upsert_batches(parts, halves.filter(F.col(merge.BATCH_COLUMN).endswith("T12") == noon))
    frames_match(spark_rows(merge.read_merged(spark, parts)), want, ["row_id"])
    merge.compact(spark, parts)
    frames_match(spark_rows(merge.read_merged(spark, parts)), want, ["row_id"])


def test_merge_keeps_every_delivery_of_a_day(spark, data_root):
    """A day arrives in two parts, the later hours first; a replay and a correction follow."""
    tables = os.path.join(data_root, "odd")
    early = F.col("ingested_at") < F.lit("2015-03-01")
    raw = merge.batch_key(read_table(spark, tables, "order_lines").filter(early))
    afternoon = F.hour("ingested_at") >= 12
    target = tempfile.mkdtemp(prefix="merge-parts-")
    for part in (raw.filter(afternoon), raw.filter(~afternoon), raw.filter(afternoon)):
        merge.upsert_batches(target, part)
    want = spark_rows(sales.clean_lines(spark, tables).filter(early))
    frames_match(spark_rows(merge.read_merged(spark, target)), want, ["row_id"])
    one = int(want.row_id.min())
    merge.upsert_batches(target, raw.filter(F.col("row_id") == one).withColumn("sales", F.lit(1.2345)))
    merge.upsert_batches(target, raw.filter(afternoon))
    merge.upsert_batches(target, raw.filter(~afternoon))
    merged = merge.read_merged(spark, target)
    assert merged.filter(F.col("row_id") == one).first()["sales"] == 1.2345 and merged.count() == len(want)


def _plan(df):
    return df._jdf.queryExecution().toString()


def test_deliveries_fold_into_a_bucketed_base(spark, data_root):
    """Reads after folding shuffle nothing, later ones only the new lines; old batches stay known."""
    tables = os.path.join(data_root, "odd")
    early = F.col("ingested_at") < F.lit("2015-04-01")
    raw = merge.batch_key(read_table(spark, tables, "order_lines").filter(early))
    months = [raw.filter(F.month("ingested_at") == m) for m in (1, 2, 3)]
    want = spark_rows(sales.clean_lines(spark, tables).filter(early))
    target = tempfile.mkdtemp(prefix="merge-fold-")
    for month in months[:2]:
        merge.upsert_batches(target, month)
    merge.compact(spark, target, buckets=4)
    assert [(p.kind, p.buckets) for p in merge.live_parts(spark, target)] == [("base", 4)]
    assert "Exchange" not in _plan(merge.read_merged(spark, target))
    merge.upsert_batches(target, months[0])  # folded already
    assert len(merge.live_parts(spark, target)) == 1
    merge.upsert_batches(target, months[2])
    os.makedirs(os.path.join(target, "delivery-000009-0-lost"))  # a writer that never finished
    joined = merge.read_merged(spark, target)
    shuffles = _plan(joined).split("== Physical Plan ==")[1].count("Exchange")
    assert shuffles == 1 and "Bucketed: true" in joined._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    frames_match(spark_rows(joined), want, ["row_id"])
    for buckets in (None, 3):
        merge.compact(spark, target, buckets)
        frames_match(spark_rows(merge.read_merged(spark, target)), want, ["row_id"])
    (base,) = merge.live_parts(spark, target)
    files = [f for f in os.listdir(os.path.join(base.path, "lines")) if f.endswith(".parquet")]
    assert base.buckets == len(files) == 3


def test_merging_an_empty_feed(spark, data_root):
    tables = tempfile.mkdtemp(prefix="merge-empty-")
    source = pq.read_table(os.path.join(data_root, "odd", "order_lines.parquet"))
    pq.write_table(source.slice(0, 0), os.path.join(tables, "order_lines.parquet"))
    assert merge.sales_incremental_merge(spark, tables).count() == 0


def test_merge_replaces_a_present_row(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    raw = merge.batch_key(read_table(spark, tables, "order_lines"))
    target = tempfile.mkdtemp(prefix="merge-upd-")
    merge.upsert_batches(target, raw)
    one = raw.filter(F.col("row_id") == raw.agg(F.min("row_id")).first()[0])
    # a later batch carrying a corrected sales value for an existing row_id
    newer = one.withColumn("sales", F.lit(1.2345)).withColumn("ingested_at", F.col("ingested_at") + F.expr("interval 9000 days"))
    merge.upsert_batches(target, merge.batch_key(newer))
    merged = merge.read_merged(spark, target)
    assert merged.filter(F.col("row_id") == one.first()["row_id"]).first()["sales"] == 1.2345
    assert merged.count() == sales.clean_lines(spark, tables).count()


def test_late_files_and_folder_tables_lose_no_line(spark, data_root, landing):
    """Files land newest first, as the parts of a folder table; both streams still hold every line."""
    tables = tempfile.mkdtemp(prefix="folder-feed-")
    folder = os.path.join(tables, "order_lines.parquet")
    os.makedirs(folder)
    run = tempfile.mkdtemp(prefix="late-")
    for i in reversed(range(4)):
        pq.write_table(landing[i], os.path.join(folder, f"part-{i}.parquet"))
        source, glob = feed.feed_source(spark, tables)
        feed.start_clean_stream(spark, source, f"{run}/table", f"{run}/checkpoint", glob).awaitTermination()
    want = duck_query(q.SALES_CLEAN_SQL, os.path.join(data_root, "odd"))
    frames_match(spark_rows(feed.read_clean_stream_table(spark, f"{run}/table")), want, ["row_id"])
    weeks = duck_query(q.WEEKLY_SALES_STREAM_SQL, os.path.join(data_root, "odd"))
    frames_match(spark_rows(weekly.weekly_sales_stream(spark, tables)), weeks, ["region", "week"])
