"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from chalkline.sources.files import create_temp_dir


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = create_temp_dir(spark, tempfile.gettempdir())
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory on shared storage that is deleted when the application exits."""
    return create_temp_dir(spark, get_shared_dir(spark))


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, or a scratch directory for a trial run without one."""
    return out_dir or create_scratch_dir(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, which also gives downstream joins accurate size statistics."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, fixing its partitioning and the row order within each partition."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()
