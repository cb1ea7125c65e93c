"""Session settings and shared-folder discovery.

The caller owns the SparkSession. These helpers suggest settings and find the shared
folder (``spark.checkpoint.dir``) where jobs keep checkpoints, lake tables and intermediate
results that must survive the loss of an executor. The one setting they fill in, where the
caller has made none, is the size of the batches that go to Python.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def recommended_conf(shuffle_partitions: int | None = None,
                     input_bytes: int | None = None,
                     partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Settings the pipelines are designed for.

    UTC session time keeps window and day boundaries independent of the host, AQE
    re-plans joins, coalesces small shuffle partitions and splits skewed ones, and the
    RocksDB state store keeps streaming state (running counts, dedup keys) on local
    disk instead of the executor heap.

    With ``input_bytes`` (the size of the tables a job reads) the shuffle starts with
    about one partition per ``partition_bytes`` of input, so that partitions fit in
    executor memory at any scale; AQE then merges the small ones. Scan splits use the
    same size.
    """
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions is None and input_bytes:
        shuffle_partitions = max(200, -(-input_bytes // partition_bytes))
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


#: Spark's setting for the bytes of rows that go to a Python process at once.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python about 2 MB at a time, unless the session has a limit of its own.

    By default a batch takes up to 10,000 rows, which are tens of megabytes of text. Spark and
    Python both hold it, for each task that runs, and keep much of that memory afterwards.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "2m")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    On a cluster the setting is required: state written to a machine-local folder
    would be lost with the executor that wrote it. Only a local-mode session (tests,
    a laptop) without the setting gets a fresh temporary folder, kept as the context's
    checkpoint folder so that every job of the session shares it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/brook/{name}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


#: Folders that this process staged tables in, and may therefore remove.
_STAGED: set[str] = set()


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh run folder and read it back.

    Used where a plan would otherwise recompute an expensive input (JSON parsing,
    tokenization) in several branches: later stages read the columnar copy, and the
    lineage is cut, so a lost executor costs a re-read rather than a recomputation.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    _STAGED.add(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``stage`` returned in this process, once nothing reads them."""
    for table in tables:
        spark = table.sparkSession
        for folder in {name.rpartition("/")[0] for name in table.inputFiles()}:
            made = next((path for path in _STAGED if folder.endswith(re.sub("^[a-z]+:/*", "/", path))), None)
            if made:
                _STAGED.remove(made)
                path = spark._jvm.org.apache.hadoop.fs.Path(made)
                path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def small_side(table: DataFrame, most_rows: int = 2_000_000, most_bytes: int = 64 << 20) -> DataFrame:
    """Mark one side of a join for broadcast if it has at most ``most_rows`` rows and ``most_bytes`` bytes.

    Meant for stored tables, whose rows are cheap to count and whose size the planner knows from
    their files. A larger table comes back unmarked and is joined by a shuffle.
    """
    size = int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return F.broadcast(table) if size <= most_bytes and table.count() <= most_rows else table
