"""Where jobs write their files, and where lineage is cut.

Output and checkpoint locations come from the session: `spark.lendlake.outputDir`
for files, else a folder under `spark.checkpoint.dir`, which a cluster points
at shared storage. Only a local-mode session with neither setting gets a fresh
scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.lendlake.outputDir"
#: With this on, Spark removes a query's shuffle files when the query ends, not when the driver next collects garbage.
CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a new scratch folder only for a local session without one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lendlake-checkpoint-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Base folder for written feeds and side tables."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/lendlake-output"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the output root for one run of a job."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


_made: set[str] = set()
_lock = threading.Lock()
_writers: dict[str, tuple[int, str | None]] = {}


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each query that runs inside. The last of several threads restores the session's setting."""
    session = spark._jsparkSession.sessionUUID()
    with _lock:
        count, before = _writers.get(session) or (0, spark.conf.get(CLEANUP_KEY, None))
        _writers[session] = count + 1, before
        spark.conf.set(CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _lock:
            count, before = _writers.pop(session)
            if count > 1:
                _writers[session] = count - 1, before
            elif before is None:
                spark.conf.unset(CLEANUP_KEY)
            else:
                spark.conf.set(CLEANUP_KEY, before)


def materialize(df, tag: str):
    """Write `df` once as Parquet under the checkpoint folder and read it back.

    This cuts lineage like a reliable checkpoint but computes the frame only
    once; the table sits on the shared storage the session names in
    `spark.checkpoint.dir`, so it survives lost executors. What was shuffled to
    compute it goes from the local disks at once. Returns the frame and the
    folder, which the caller may remove once nothing reads it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/lendlake-{tag}-{uuid.uuid4().hex}"
    with _shuffles_removed(spark):
        df.write.parquet(path)
    _made.add(path)
    return spark.read.schema(df.schema).parquet(path), path


def discard(spark: SparkSession, *paths: str) -> None:
    """Remove tables that `materialize` wrote in this process, once nothing reads them any more."""
    for path in paths:
        if path in _made:
            _made.remove(path)
            target = spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)

