"""Session helpers: the shared folder jobs write to, and a builder for standalone runs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by the session's ``spark.checkpoint.dir``.

    Every executor must be able to read what another one wrote, so stored
    tables, stream checkpoints and lineage cuts all live under this folder.
    When the setting is unset and Spark runs in local mode (tests, a laptop),
    a fresh folder is created and registered; on a cluster an unset setting
    is an error, because a machine-local folder would not survive losing an
    executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = sc.getConf().get(CHECKPOINT_DIR_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder every executor shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-checkpoint-"))
    return sc.getCheckpointDir()


def stable_root(spark: SparkSession) -> str:
    """The configured shared folder itself, the same for every application that names it.

    ``shared_root`` adds a folder per application; state that must outlive
    the application (stream checkpoints) goes here instead.
    """
    configured = spark.sparkContext.getConf().get(CHECKPOINT_DIR_CONF, None)
    return configured.rstrip("/") if configured else shared_root(spark).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder under the shared root that no other run uses."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/runs/{label}-{uuid.uuid4().hex[:12]}"


def remove_run_dir(spark: SparkSession, folder: str) -> None:
    """Delete a folder that ``new_run_dir`` named in this run, with all it holds."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield ``store(df, name)``, which writes a table to the shared folder and reads it back.

    Stored steps survive the loss of an executor and are computed once. The
    tables go when the block ends, so what leaves the block must have been
    stored elsewhere before (``cut_lineage``) or be read no more.
    """
    folder = new_run_dir(spark, label)

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    try:
        yield store
    finally:
        remove_run_dir(spark, folder)


def build_session(app_name: str = "strata", master: str | None = None) -> SparkSession:
    """Session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time and splits skewed join partitions; partitioned writes keep a
    few files open per task instead of sorting each task's rows by the
    partition column; timestamps are kept in UTC.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config(OPEN_FILES_CONF, "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def write_unsorted(spark: SparkSession) -> None:
    """Let tasks that write a table in parts keep a few files open, unless the session says how many.

    Otherwise Spark sorts all rows of a task by their part first, which takes
    memory for each of them.
    """
    if spark.conf.get(OPEN_FILES_CONF, "0") == "0":
        spark.conf.set(OPEN_FILES_CONF, "4")


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame reading it back.

    Later actions start from the stored copy, so losing an executor never
    replays the plan that produced it.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_together(jobs: Iterable[Callable[[], object]], max_parallel: int = 6) -> list:
    """Run independent Spark calls from several threads and return their results in order.

    Spark schedules jobs submitted from different threads side by side, so
    writes of small tables proceed while a large one still runs instead of
    queueing behind it. The first failure is raised once all jobs ended.
    """
    jobs = list(jobs)
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(jobs))) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]
