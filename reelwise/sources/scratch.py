"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from reelwise.sources.files import resolve_hadoop_path


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = _register_cleanup(spark, tempfile.mkdtemp(prefix="reelwise-"))
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    return _register_cleanup(
        spark, f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def _register_cleanup(spark: SparkSession, directory: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return directory


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def written_copy(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but as Parquet: much smaller for large tables; allows column pruning."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'table')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
