"""The corpus operators bound to a folder of tables.

``tables_dir`` holds ``documents.parquet`` (doc_id, text, lang, source),
``labels.parquet`` (doc_id, quality), ``benchmark.parquet`` (item_id, text) and
``pages.parquet`` (page_id, url).  Every function reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.llm import balance, contamination, language, lexical_search, line_runs, minhash_join, neighbours, order_minhash
from bizlens.llm import packing, quality, simhash, token_shards, tokens, url_rules
from bizlens.llm.common import key_remainder, read_table

#: From this probability of good text on, a document counts as good.
GOOD_FROM = 0.3

#: (host, path, verdict) of the site's crawl rules.
CRAWL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is never learnt from."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(key_remainder("doc_id", 5) == 0, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    model = quality.fit_quality_model(documents, labels.select("doc_id", F.col("quality").alias("good")))
    return documents.select("doc_id", held_out.alias("held_out"), quality.quality_score("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int")
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's ids packed into sequences of at most 1024."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokens.read_vocabulary())


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl rule that decides each page's URL; pages without one are allowed."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How alike every document's fingerprint is to that of an edited copy and of the next document.

    The edited copy has its last third replaced by as much of the next document's
    beginning.
    """
    rows = neighbours.beside_next(read_table(spark, tables_dir, "documents"))
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - third), F.substring(F.col("next_text"), F.lit(1), third))
    versions = F.when(F.col("guest"), F.array(F.col("text"))).otherwise(F.array(F.col("text"), edited))
    keys = ["range", "place"]
    prints = order_minhash.order_minhash(rows.select(*keys, F.posexplode(versions).alias("version", "text")), [*keys, "version"])
    of = lambda version: F.max(F.when(F.col("version") == version, F.col("fingerprint")))
    prints = prints.groupBy(*keys).agg(of(0).alias("fingerprint"), of(1).alias("edited_fingerprint"))
    prints = prints.withColumn("next", F.lead("fingerprint").over(Window.partitionBy("range").orderBy("place")))
    facts = rows.where(~F.col("guest")).select(
        *keys, "doc_id", size.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256")
    )
    return facts.join(prints, keys).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        order_minhash.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        order_minhash.likeness("fingerprint", "next").alias("near_next"),
    )


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is never learnt from."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(key_remainder("doc_id", 4) == 2, F.lit(False))
    model = language.fit_language_model(documents.where(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), language.predict_language("text", model).alias("predicted")
    ).select("doc_id", "held_out", F.col("predicted.lang").alias("lang_pred"), F.col("predicted.score").alias("score"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without later copies of passages of 50 words or more."""
    return line_runs.drop_repeated_runs(read_table(spark, tables_dir, "documents"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each benchmark item found in each document, exact or edited."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.find_passages(documents, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("passages").alias("passage")).select("doc_id", "passage.*")


def training_order_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's ids written to binary shards in training order, and where they lie."""
    return token_shards.write_token_shards(read_table(spark, tables_dir, "documents"), tokens.read_vocabulary())


def byte_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in one of eight shards of nearly equal bytes, equal texts together."""
    return balance.balanced_shards(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def minhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document's set of four-word shingles, its near-duplicate component, and whether it is kept."""
    return minhash_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    return lexical_search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
