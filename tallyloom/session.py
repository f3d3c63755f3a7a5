"""Spark session setup and helpers for the shared directory that stores intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

K = TypeVar("K")
T = TypeVar("T")

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Results do not depend on these settings, so the library also works with an externally created session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tallyloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the default settings. If ``master`` is omitted, spark-submit's value applies."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A local session without the setting gets a temporary folder. A cluster has no safe default.
    """
    if configured_dir := spark.conf.get(SHARED_DIR_CONFIG_KEY, None):
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, grouped by application ID so that it can be cleaned up."""
    return f"{get_shared_dir(spark)}/tallyloom-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new path in the shared directory."""
    return output.rstrip("/") if output else new_scratch_path(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and return a DataFrame that reads it back.

    Unlike a cache, this survives executor loss. Parquet also enables column pruning downstream, and lets
    Spark choose broadcast joins based on the actual data size.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work if it has at most half as many partitions as cores.

    Text compresses so well that a few small files can take minutes to process. Larger scans are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a job summary. Reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, steps: Mapping[K, Callable[[], T]]
) -> dict[K, T]:
    """Run independent steps concurrently so that one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}
