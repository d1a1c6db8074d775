"""Fitted models kept on shared storage, keyed by their input and parameters.

A job that needs a model another job fits (for example the forest whose
importances are reported) loads the kept model when its input files are
unchanged, and fits and keeps it otherwise.  The key covers every input
file's path, length and modification time, so new data means a new fit.
"""

from __future__ import annotations

import hashlib
import json
import os
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from bizlens.operators.forests import Forest
from bizlens.plans.workspace import shared_root


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def input_fingerprint(spark: SparkSession, paths: Sequence[str], *params) -> str:
    parts = []
    for path in paths:
        fs, p = _hadoop_path(spark, path)
        for found in fs.globStatus(p) or []:
            files = fs.listFiles(found.getPath(), True)
            while files.hasNext():
                status = files.next()
                parts.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
    parts += [repr(x) for x in params]
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:20]


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    fs, p = _hadoop_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def _kept_path(spark: SparkSession, name: str, fingerprint: str) -> str:
    return os.path.join(shared_root(spark), "bizlens", "models", name, fingerprint)


def kept_table(spark: SparkSession, name: str, fingerprint: str, build: Callable[[], DataFrame]) -> DataFrame:
    """A table kept beside the models; its rows must follow from what ``fingerprint`` covers."""
    path = _kept_path(spark, name, fingerprint)
    if not exists(spark, os.path.join(path, "_SUCCESS")):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def kept_values(spark: SparkSession, name: str, fingerprint: str, build: Callable[[], dict]) -> dict:
    """A few statistics, such as fill values, kept beside the models that need them."""
    table = kept_table(spark, name, fingerprint, lambda: spark.createDataFrame([(json.dumps(build()),)], "values string"))
    return json.loads(table.first()["values"])


def kept_model(spark: SparkSession, name: str, fingerprint: str, loader, fit: Callable[[], object], refit: bool = False):
    """Load model ``name`` for ``fingerprint`` if kept (unless ``refit``), else fit it and keep it."""
    path = _kept_path(spark, name, fingerprint)
    if not refit and exists(spark, os.path.join(path, "metadata")):
        return loader.load(path)
    model = fit()
    model.write().overwrite().save(path)
    return model


def kept_forest(spark: SparkSession, name: str, fingerprint: str, fit: Callable[[], Forest], refit: bool = False) -> Forest:
    """Load the newest forest ``name`` for ``fingerprint`` (unless ``refit``), else fit one and keep it."""
    path = _kept_path(spark, name, fingerprint)
    kept = [] if refit else [n for n in folder_names(spark, path) if exists(spark, f"{path}/{n}/tops/_SUCCESS")]
    newest = max(kept, default=None)
    if newest is None:
        newest = f"{time.time_ns():020d}"
        fit().save(f"{path}/{newest}")
    return Forest.load(spark, f"{path}/{newest}")
