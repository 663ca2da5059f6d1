"""SparkSession setup and helpers for caching, checkpointing and running actions concurrently."""

import re
import sys
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from uuid import uuid4

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance and disk usage. Results are the same in any session.
SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Most jobs start with the same cleaning stage; these two settings let them reuse its compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The JVM does not JIT-compile methods above this size, which a large rule set could otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Deduplication keys are nearly all unique, so the small first-level hash map only adds misses.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # AQE regenerates the full plan description after every stage, and this is the cheapest explain mode.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SPARK_CONF = {
    "spark.driver.memory": "12g",
    # A fixed-size young generation and small pages reuse the same memory, which is cheaper than touching new pages.
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn1g -XX:InitialRAMPercentage=10 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
    ),
    "spark.buffer.pageSize": "2m",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.ui.showConsoleProgress": "false",
}

# About two million trips, which one task can deduplicate in memory. Beyond the partition cap, tasks spill to disk.
INPUT_BYTES_PER_PARTITION = 32 << 20
MAX_SHUFFLE_PARTITIONS = 100_000


def build_session(
    cores: int | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local session with ``cores`` threads, or use the spark-submit master if ``cores`` is None."""
    builder = SparkSession.builder.appName("flagfall").config(map=SPARK_CONF)
    if cores is not None:
        builder = builder.master(f"local[{cores}]").config(map=LOCAL_SPARK_CONF)
        builder = builder.config("spark.sql.shuffle.partitions", cores)
    return builder.config(map=dict(extra_conf or {})).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Increase the shuffle partition count to match the Parquet input size. AQE still coalesces small shuffles."""
    target_partitions = min(
        input_bytes // INPUT_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
    )
    if target_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", target_partitions)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="flagfall-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for temporary files under ``scratch`` in the shared directory."""
    return f"{get_shared_dir(spark)}/scratch/{uuid4().hex}"


def new_result_path(spark: SparkSession) -> str:
    """Return a unique path for durable results in the warehouse, falling back to ``results`` in the shared directory.

    Spark's default warehouse is ignored because it is local to one machine's working directory.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    is_default = re.fullmatch("(file:.*/)?spark-warehouse", warehouse)
    parent = f"{get_shared_dir(spark)}/results" if is_default else warehouse
    return f"{parent}/flagfall-{uuid4().hex}"


def checkpoint_df(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(table.sparkSession)
    return table.checkpoint()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL setting, restoring the previous value on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lost partitions are recomputed from its lineage."""
    # By default a cached DataFrame keeps every shuffle partition, however small, and so does each scan of it.
    with setting(
        table.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently so that short stages don't leave the cluster idle."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(*module_names: str) -> None:
    """Pickle these modules' functions by value so that executors don't need the package installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
