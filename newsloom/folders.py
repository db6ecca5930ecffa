"""Hadoop FileSystem helpers, checkpointing and shared scratch directories."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from newsloom.session import SMALL_ARROW_BATCH_CONF, configured

SMALL_INPUT_BYTES = 1 << 30

_CHECKPOINT_ROOT_LOCK = threading.Lock()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically in every process."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    tmp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.tmp")
    stream = fs.create(tmp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(tmp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def checkpoint_root(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    with _CHECKPOINT_ROOT_LOCK:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (
            current_dir and current_dir.startswith(qualify_path(spark, configured_dir))
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if sc.master.split("[")[0] != "local":
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="newsloom-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a temporary directory that all executors can access and that is deleted when the application exits."""
    path = f"{checkpoint_root(spark)}/newsloom-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    checkpoint_root(rows.sparkSession)
    with configured(rows.sparkSession, SMALL_ARROW_BATCH_CONF):
        return rows.checkpoint()


def materialize_partitioned(rows: DataFrame, partition_column: str) -> DataFrame:
    """Materialize a DataFrame as partitioned Parquet on shared storage, so that filters can use partition pruning."""
    path = f"{create_scratch_dir(rows.sparkSession)}/rows"
    with configured(rows.sparkSession, SMALL_ARROW_BATCH_CONF):
        rows.hint("rebalance", partition_column).write.partitionBy(
            partition_column
        ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a few small input files across all cores before expensive per-row work.

    Large inputs are returned unchanged.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    files = [] if rows.isStreaming else rows.inputFiles()
    if not 0 < len(files) < num_cores:
        return rows
    resolved_paths = (
        _resolve_hadoop_path(spark, getattr(spark._jvm, "java.net.URI")(file))
        for file in files
    )
    total_bytes = sum(
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    )
    return rows.repartition(num_cores) if total_bytes < SMALL_INPUT_BYTES else rows
