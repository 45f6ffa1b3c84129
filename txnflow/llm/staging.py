"""Intermediate tables kept in the shared work folder, so a lost executor never loses them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txnflow.session import work_dir

#: Spark's setting to delete a query's shuffle files when the query ends.
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet and free the disk that its shuffles took.

    Readers take the written table, so nothing needs the shuffle files again.
    Without this they stay until the Spark driver happens to collect garbage.
    """
    conf = df.sparkSession.conf
    before = conf.get(_RELEASE_SHUFFLES, "false")
    conf.set(_RELEASE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_RELEASE_SHUFFLES, before)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back.

    The result no longer depends on how it was computed, so several consumers
    share one computation. The folder stays until the checkpoint folder is
    cleaned, because readers may use it at any later time.
    """
    path = work_dir(df.sparkSession, label)
    write_once(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
