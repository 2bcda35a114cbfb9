"""SparkSession creation, plus shared configuration and concurrency helpers."""

import functools
import gc
import operator
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

BROADCAST_BYTES = "spark.spendprint.broadcastBytes"
GROUP_ROWS = "spark.spendprint.groupRows"
CONCURRENT_JOBS = "spark.spendprint.concurrentJobs"

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_DEFAULT_LIMITS = {BROADCAST_BYTES: 64 << 20, GROUP_ROWS: 100_000, CONCURRENT_JOBS: 12}

_WIDE_TABLE_SETTINGS = {
    # A profile has over 100 fields per card, which by default disables whole-stage code generation
    # and makes the aggregation several times slower.
    "spark.sql.codegen.maxFields": "250",
    # Both periods generate the same code, which is compiled only once if the class names match.
    "spark.sql.codegen.useIdInClassName": "false",
    # Spark regenerates the plan description after each stage, by default listing every column.
    "spark.sql.ui.explainMode": "simple",
    # Preserve bucketing on a plain select from a bucketed table, so it writes one file per bucket.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    # Merge-join those files without re-sorting. A sort per block would not fit in task memory.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}

# These cover local sessions; on a cluster, give the executors the same options.
_JAVA_OPTIONS = (
    # The method that finalizes a profile exceeds 8,000 bytes, so by default it is not JIT-compiled.
    "-XX:-DontCompileHugeMethods",
    "-XX:ReservedCodeCacheSize=512m",
    # Batch jobs allocate large short-lived buffers and tolerate GC pauses.
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
)

_SESSION_SETTINGS = {
    **_WIDE_TABLE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site per expression dominates the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A feature store build generates far more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Tree training shuffles histograms, which the Java serializer copies element by element.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.driver.defaultJavaOptions": " ".join(_JAVA_OPTIONS),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for wide feature tables. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("spendprint")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS, sc.defaultParallelism)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def tasks_for_passes(
    spark: SparkSession,
    num_rows: int,
    min_rows: int,
    max_rows: int = 1_000_000,
    num_jobs: int = 1,
) -> int:
    """Return the number of tasks to use for an iterative computation over ``num_rows`` rows.

    Uses one task per core if each gets the ``min_rows`` that justify its overhead, and caps each
    task at ``max_rows``. The cores are divided among ``num_jobs`` concurrent jobs.
    """
    cores = spark.sparkContext.defaultParallelism
    cores_per_job = min(cores // num_jobs + 1, cores)
    return max(min(cores_per_job, num_rows // min_rows + 1), num_rows // max_rows + 1)


def limit(spark: SparkSession, name: str) -> int:
    """Return one of the library's tuning limits. These affect query plans, never results."""
    return int(spark.conf.get(name, str(_DEFAULT_LIMITS[name])))


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply session settings for the duration of a ``with`` block."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def tune_for_wide_aggregates(spark: SparkSession) -> AbstractContextManager[None]:
    """Tune code generation for wide feature tables, even in an externally created session."""
    return scoped_settings(spark, _WIDE_TABLE_SETTINGS)


def clean_up_shuffle_files(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark deletes unreferenced shuffle files.

    Spark detects them only after a JVM GC, which it requests just once every 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def shuffles_released(spark: SparkSession, seconds: float = 30.0) -> Iterator[None]:
    """Call `clean_up_shuffle_files` at an interval of ``seconds`` during a ``with`` block."""
    stop_event = threading.Event()

    def clean_up_periodically() -> None:
        while not stop_event.wait(seconds):
            clean_up_shuffle_files(spark)

    with ThreadPoolExecutor(1) as pool:
        cleanup_future = pool.submit(clean_up_periodically)
        try:
            yield
        finally:
            stop_event.set()
    cleanup_future.result()


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Apply ``func`` to the items concurrently, so straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor(max_workers or limit(spark, CONCURRENT_JOBS)) as pool:
        # Each call gets its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            for future in futures:
                future.cancel()


def run_in_parallel(spark: SparkSession, *funcs: Callable[[], object]) -> list:
    """Run zero-argument callables concurrently with `parallel_map` and return their results."""
    return parallel_map(spark, operator.call, funcs)


def run_once(func: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize ``func`` so it runs on the first call only. Concurrent callers wait for that call."""
    cached_func = functools.cache(func)
    lock = threading.Lock()

    def wrapper() -> Result:
        with lock:
            return cached_func()

    return wrapper


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few tuples, using Arrow to avoid running Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
