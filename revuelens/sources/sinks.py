"""Writers: Parquet datasets, resumable stage materialisation, CSV exports and text files.

Materialised stages go to the shared folder the session names in ``spark.checkpoint.dir``
(or to a folder the caller passes), never to a machine-local temporary folder. A stage
whose output is complete (its ``_SUCCESS`` marker exists) is read back instead of being
recomputed, so a restarted job resumes from the last complete stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """(Hadoop file system, Hadoop path) for ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a dataset at ``path`` was written to the end (Spark left its ``_SUCCESS`` marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` unless a complete copy is already there, then continue from the copy.

    This cuts the lineage (later stages re-read files instead of recomputing joins) and lets
    a restarted job skip every stage that finished.
    """
    spark = df.sparkSession
    if not is_complete(spark, path):
        write_parquet(df, path, partition_by)
    return spark.read.parquet(path)


def sink_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Overwrite a dataset, read it back and return its row count."""
    write_parquet(df, path, partition_by)
    return df.sparkSession.read.parquet(path).count()


def sink_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header; arrays are joined with ``|`` since CSV holds no nested values."""
    flat = df.select([F.array_join(F.col(f.name), "|").alias(f.name) if f.dataType.typeName() == "array"
                      else F.col(f.name) for f in df.schema.fields])
    flat.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def sink_text(df: DataFrame, column: str, path: str, partition_by: list[str] | None = None) -> None:
    """Write one plain-text line per row from ``column`` (one folder per partition value)."""
    w = df.select(column, *(partition_by or [])).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.text(path)


def feature_manifest(df: DataFrame, exclude: list[str]) -> DataFrame:
    """The sorted feature names of a model-ready table, as a one-column DataFrame."""
    names = sorted(c for c in df.columns if c not in set(exclude))
    return df.sparkSession.createDataFrame([(n,) for n in names], "feature string")
