"""Stored report stages: Parquet folders that later steps read back.

Each write of a stage makes a new version of it, and readers take the newest
complete one. A rerun therefore never deletes what an earlier run stored, and a
stage can be rebuilt while others read it. The master step treats a missing,
empty or keyless stage as absent and skips it. Old versions may be expired by age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duescope.session import scratch_path

VERSION = "version-"


def _versions(spark: SparkSession, folder: str) -> dict[int, bool]:
    """The versions below ``folder``, each with whether it is complete."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return {int(n.removeprefix(VERSION)): fs.exists(done(f"{folder}/{n}/_SUCCESS"))
            for n in names if n.startswith(VERSION)}


def new_version(spark: SparkSession, stage_dir: str, name: str) -> str:
    """The folder of the next version of a stage."""
    folder = f"{stage_dir.rstrip('/')}/{name}"
    return f"{folder}/{VERSION}{max(_versions(spark, folder), default=0) + 1}"


def write_stage(df: DataFrame, stage_dir: str, name: str) -> None:
    df.write.parquet(new_version(df.sparkSession, stage_dir, name))


def complete_versions(spark: SparkSession, stage_dir: str, name: str) -> list[str]:
    """The folders of the complete versions of a stage, newest first."""
    folder = f"{stage_dir.rstrip('/')}/{name}"
    complete = [version for version, done in _versions(spark, folder).items() if done]
    return [f"{folder}/{VERSION}{version}" for version in sorted(complete, reverse=True)]


def read_stage(spark: SparkSession, stage_dir: str, name: str) -> DataFrame | None:
    """The newest complete version of a stage, or None."""
    complete = complete_versions(spark, stage_dir, name)
    return spark.read.parquet(complete[0]) if complete else None


def optional_stage(spark: SparkSession, stage_dir: str, name: str,
                   key: str = "customer_id") -> DataFrame | None:
    """The stage with its key cast to text, or None when it is missing, has no
    key column or has no rows."""
    df = read_stage(spark, stage_dir, name)
    if df is None or key not in df.columns or not df.take(1):
        return None
    return df.withColumn(key, df[key].cast("string"))


def store_and_reload(df: DataFrame, stage_dir: str | None, name: str) -> DataFrame:
    """Write the stage when a folder is given and return what was stored;
    otherwise return ``df`` unchanged."""
    if not stage_dir:
        return df
    write_stage(df, stage_dir, name)
    return read_stage(df.sparkSession, stage_dir, name)


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back, for a
    table that several jobs read. Survives lost executors."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
