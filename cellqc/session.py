"""Session construction and cluster settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes. Adaptive execution re-plans joins from measured
# shuffle sizes (a broadcast only happens below the threshold), coalesces small
# partitions and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "cellqc",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Master and shuffle partitions stay as ``spark-submit`` or the cluster sets
    them unless they are given here.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Pandas UDFs refer to functions of this package, so every executor's Python
    worker must be able to import it. The package is zipped once per session
    on the driver and added with ``addPyFile``, which copies it to each
    executor and puts it on the workers' path; executors that join later
    receive it too. A no-op after the first call for a session.
    """
    sc = spark.sparkContext
    if getattr(sc, "_cellqc_shipped", False):
        return
    archive = package_archive(tempfile.mkdtemp(prefix="cellqc-pkg-"))
    sc.addPyFile(archive)
    sc._cellqc_shipped = True


def package_archive(folder: str) -> str:
    """Write this package's modules and SQL files as ``cellqc.zip`` in ``folder``; return its path."""
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    archive = os.path.join(folder, "cellqc.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for current, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(current, name)
                    zf.write(path, os.path.relpath(path, root))
    return archive


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there. The folder must be on storage all
    executors share; this function never invents a machine-local one.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared checkpoint folder"
        )
    return found


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    The written table survives executor loss and ends the lineage. Reading it
    back (rather than keeping a checkpointed RDD) also gives the optimiser the
    real size of the table: a checkpointed plan carries the size estimate of
    the plan that produced it, and in loops that join a table with itself
    round after round those estimates multiply until planning stalls.
    """
    spark = df.sparkSession
    folder = work_folder(spark, "cellqc")
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def widen_shuffles(table: DataFrame, parts: int = 4) -> None:
    """Let shuffles start with at least ``parts`` partitions for each one that reading ``table`` takes.

    A fixed number of partitions would grow with the input, and with them what a
    task reads and holds. Adaptive execution joins partitions that turn out small.
    """
    conf, key = table.sparkSession.conf, "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = int(conf.get(key, None) or conf.get("spark.sql.shuffle.partitions"))
    wanted = parts * table.rdd.getNumPartitions()
    if wanted > before:
        conf.set(key, str(wanted))


def small_side(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """``df`` with a broadcast hint if it has no more than ``rows`` rows; else the planner chooses.

    ``df`` should be a stored table of narrow rows, as it is counted first.
    """
    return df.hint("broadcast") if df.count() <= rows else df


class WorkTables:
    """Parquet tables that one run keeps in the shared checkpoint folder.

    A written table survives the loss of executors, ends the lineage and has a
    known size. ``drop`` deletes a table that this object wrote once nothing
    reads it any more, so that a loop keeps only its latest state on disk.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._root = work_folder(spark, name)
        self._folders: dict[int, tuple[DataFrame, str]] = {}

    def write(self, df: DataFrame) -> DataFrame:
        folder = f"{self._root}/{len(self._folders)}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(folder)
        stored = self._spark.read.schema(df.schema).parquet(folder)
        self._folders[id(stored)] = (stored, folder)
        return stored

    def drop(self, *stored: DataFrame) -> None:
        jvm = self._spark.sparkContext._jvm
        conf = self._spark.sparkContext._jsc.hadoopConfiguration()
        for df in stored:
            path = jvm.org.apache.hadoop.fs.Path(self._folders[id(df)][1])
            path.getFileSystem(conf).delete(path, True)


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Inside, jobs send at most ``rows`` rows at a time to Python workers: for long texts and their large results."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def iterative_planning(spark: SparkSession) -> Iterator[None]:
    """Planner settings for loops that feed a checkpointed result into the next round.

    A checkpointed DataFrame keeps the constraints inferred for the plan that
    produced it; round after round they pile up and planning time grows
    geometrically. Constraint propagation is switched off inside the loop and
    restored afterwards.
    """
    key = "spark.sql.constraintPropagation.enabled"
    before = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)
