"""Tables published as releases that readers see whole or not at all.

A release is staged in as many batches and tables as it takes, below folders
named after it and its version.  Nothing of it is visible until one line of the manifest
names the version: the manifest is a table itself, and Spark moves the single
file of each commit into place at once.  A later version of a release replaces the one
before; until it is committed, or if it fails, readers keep seeing the old one.
Files of replaced versions stay, so readers that began earlier can finish.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostream.sinks.writers import read_published

PLACE = ["release", "version", "batch"]
MANIFEST = "release STRING, table_name STRING, version STRING, batch BIGINT, number BIGINT"


def new_version() -> str:
    return uuid.uuid4().hex


def stage(rows: DataFrame, path: str, table: str, version: str, batch: int = 0, release: str | None = None) -> None:
    """Write one batch of a table of a release; writing the batch again replaces it.

    Without ``release``, a text column ``release`` names the one each row
    belongs to, and many are staged together.
    """
    if release is not None:
        rows = rows.withColumn("release", F.lit(release))
    (rows.withColumns({"version": F.lit(version), "batch": F.lit(int(batch)).cast("bigint")})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PLACE).parquet(f"{path}/tables/{table}"))


def commit(releases: DataFrame, path: str, tables: list[str], version: str, batch: int = 0) -> None:
    """Make staged releases visible, all at once, with their batches up to ``batch``.

    ``releases`` has a text column ``release``.  One job at a time may commit to a folder.
    """
    last = _manifest(releases.sparkSession, path).agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
    names = F.explode(F.array(*map(F.lit, tables))).alias("table_name")
    lines = releases.select("release").distinct().select("release", names, F.lit(version).alias("version"),
                                                         F.lit(int(batch)).cast("bigint").alias("batch"), F.lit(last + 1).alias("number"))
    lines.coalesce(1).write.mode("append").parquet(f"{path}/manifest")  # one small line per release and table


def _manifest(spark: SparkSession, path: str) -> DataFrame:
    return read_published(spark, f"{path}/manifest", MANIFEST)


def visible(spark: SparkSession, path: str) -> DataFrame:
    """The versions that readers see: ``release, table_name, version, batch``."""
    newest = F.max_by(F.struct("version", "batch"), "number").alias("newest")
    return _manifest(spark, path).groupBy("release", "table_name").agg(newest).select("release", "table_name", "newest.*")


def read_released(spark: SparkSession, path: str, table: str, columns: str) -> DataFrame:
    """The rows of a table over all visible releases, with their ``release``.  ``columns`` declares the table's own ones."""
    rows = read_published(spark, f"{path}/tables/{table}", f"{columns}, release STRING, version STRING, batch BIGINT")
    seen = visible(spark, path).where(F.col("table_name") == table).select("release", "version", F.col("batch").alias("last"))
    return rows.join(seen, ["release", "version"]).where(F.col("batch") <= F.col("last")).drop("version", "batch", "last")
