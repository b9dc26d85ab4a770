"""Service log lines: loading raw log files and parsing the two line layouts.

Syslog layout:  `YYYY-MM-DD hh:mm:ss host message`
Trace layout:   `[YYYY-MM-DD hh:mm:ss] service [LEVEL:pid:module:line:trace] text`

Parsing is regular expressions on the JVM side; a line whose time is not a
valid date and time fits no layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.sinks.paths import discard, materialize
from lendlake.sinks.versions import publish, versions

SYSLOG_PATTERN = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) (\S+) (.*)$"
TRACE_PATTERN = r"^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] (\S+) \[([^:\]]*):(\d+):([^:\]]*):([^:\]]*):(\d+)\] (.*)$"
LOG_LINE_SCHEMA = "file string, line_no bigint, line string"
LOADED_LINE_SCHEMA = f"{LOG_LINE_SCHEMA}, run int"
LOADED_FILE_SCHEMA = "file string, bytes bigint, lines bigint, since int"


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """(uri, path, file, size) of every file below `folder`; file is its name from there on."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath().rstrip("/")
    path = F.regexp_replace("path", r"^[a-z0-9]+:(//[^/]*)?(?=/)", "")
    return found.select(F.col("_metadata.file_path").alias("uri"), "path", F.substring(path, F.lit(len(root) + 2), F.length(path)).alias("file"), F.col("length").alias("size"))


def numbered_lines(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame, str]:
    """Lines of text files, large files split over many tasks: (uri, line_no, line), (uri, lines, bytes), and the folder of both.

    Only LF ends a line; one not yet ended is left out. Each task numbers the
    lines of its part of a file, and the counts of earlier parts are added.
    """
    block = F.col("_metadata.file_block_start").alias("block")
    raw = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("uri"), block, F.col("_metadata.file_size").alias("size"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    raw, folder = materialize(raw, "log-lines")
    length = F.octet_length("line") + 1
    parts = raw.groupBy("uri", "block").agg(F.min("at").alias("first"), F.count("*").alias("n"), F.sum(length).alias("bytes"),
                                             F.max("size").alias("size"), F.max_by(length, "at").alias("last"))
    ends = parts.groupBy("uri").agg(F.sum("n").alias("lines"), F.sum("bytes").alias("bytes"), F.max("size").alias("size"),
                                     F.max_by("last", "block").alias("last"))
    # the last line has no LF if the lines with theirs are longer than the file
    open_end = F.col("bytes") > F.col("size")
    ends = ends.select("uri", (F.col("lines") - open_end.cast("int")).alias("lines"),
                       (F.col("bytes") - F.when(open_end, F.col("last")).otherwise(0)).alias("bytes"))
    earlier = Window.partitionBy("uri").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("uri", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    numbered = raw.join(parts, ["uri", "block"]).join(ends.select("uri", "lines"), "uri")
    return numbered.withColumn("line_no", F.col("at") + F.col("shift")).where("line_no <= lines").select("uri", "line_no", "line"), ends, folder


def load_log_files(spark: SparkSession, folder: str, table: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Load what is new in the log files below `folder` into the table at `table`; returns the lines of the chosen files.

    `first` and `last` (file names from `folder` on, both included) choose files;
    by default all. How far each file was read is kept with the table. Files of
    the same size as then aren't opened, longer ones give the lines added since,
    and those that became shorter replace their earlier lines; chosen files that
    are gone or empty lose theirs. The run's lines
    count once it is complete, so a stopped run leaves the table as it was.
    """
    chosen = F.lit(True)
    if first is not None:
        chosen = chosen & (F.col("file") >= first)
    if last is not None:
        chosen = chosen & (F.col("file") <= last)
    earlier = versions(spark, table)
    before = spark.read.parquet(f"{earlier[-1]}/files") if earlier else spark.createDataFrame([], LOADED_FILE_SCHEMA)
    files = _files(spark, folder).where(chosen).join(before.where(chosen), "file", "full")
    changed = files.where("NOT size <=> bytes").select(
        "uri", "path", "file", F.expr("bytes IS NULL OR size < bytes").alias("anew"), F.col("lines").alias("known"), "since")
    changed, listed = materialize(changed, "log-files")
    paths = [row.path for row in changed.select("path").dropna().collect()]  # names of files that Spark lists on the driver anyway

    def write(version: str) -> None:
        run = len(earlier)
        kept = before.join(changed, "file", "left_anti")
        if not paths:
            spark.createDataFrame([], LOADED_LINE_SCHEMA).write.parquet(f"{version}/lines")
            kept.write.parquet(f"{version}/files")
            return
        lines, ends, staged = numbered_lines(spark, paths)
        (lines.join(changed, "uri").where("anew OR line_no > known")
         .select("file", "line_no", "line", F.lit(run).alias("run")).write.parquet(f"{version}/lines"))
        now = changed.join(ends, "uri").select("file", "bytes", "lines", F.when(F.col("anew"), run).otherwise(F.col("since")).alias("since"))
        kept.unionByName(now).write.parquet(f"{version}/files")
        discard(spark, staged)

    publish(spark, table, write)
    discard(spark, listed)
    return loaded_lines(spark, table).where(chosen)


def loaded_lines(spark: SparkSession, table: str) -> DataFrame:
    """All lines that load_log_files() has put into `table`: (file, line_no, line), as the log jobs take them."""
    runs = versions(spark, table)
    if not runs:
        return spark.createDataFrame([], LOG_LINE_SCHEMA)
    current = spark.read.parquet(f"{runs[-1]}/files").select("file", "since")
    lines = spark.read.schema(LOADED_LINE_SCHEMA).parquet(*[f"{run}/lines" for run in runs])
    return lines.join(current, "file").where("run >= since").select("file", "line_no", "line")


def distinct_lines(logs: DataFrame) -> DataFrame:
    """One row per (file, line_no); repeated rows are identical copies."""
    return logs.dropDuplicates(["file", "line_no"])


def _ts(text: Column) -> Column:
    return F.when(text != "", text.try_cast("timestamp_ntz"))


def syslog_fields(line: Column | str = "line") -> dict[str, Column]:
    """Time, host and message of a syslog-layout line (NULL time when it does not fit)."""
    c = F.col(line) if isinstance(line, str) else line
    ts = _ts(F.regexp_extract(c, SYSLOG_PATTERN, 1))
    return {"ts": ts, "host": F.regexp_extract(c, SYSLOG_PATTERN, 2), "message": F.regexp_extract(c, SYSLOG_PATTERN, 3)}


def syslog_marks(logs: DataFrame, phrases: tuple[str, ...]) -> DataFrame:
    """Syslog-layout lines with their own time and host: (file, line_no, line, ts, host), repeated rows included.

    `line` is NULL where the text holds none of `phrases`, so checks that look
    for these move and store no other text.
    """
    f = syslog_fields()
    mentioned = F.lit(False)
    for phrase in phrases:
        mentioned = mentioned | F.col("line").contains(phrase)
    out = logs.select("file", "line_no", F.when(mentioned, F.col("line")).alias("line"), f["ts"].alias("ts"), f["host"].alias("host"))
    return out.where(F.col("ts").isNotNull())


def syslog_lines(logs: DataFrame, phrases: tuple[str, ...] = ("",)) -> DataFrame:
    """`syslog_marks` with each line once; by default every line keeps its text."""
    return distinct_lines(syslog_marks(logs, phrases))


def parse_lines(logs: DataFrame) -> DataFrame:
    """Every distinct line with its parsed fields and `layout` ('syslog', 'trace' or NULL)."""
    c = F.col("line")
    s_ts = _ts(F.regexp_extract(c, SYSLOG_PATTERN, 1))
    t_ts = _ts(F.regexp_extract(c, TRACE_PATTERN, 1))
    is_sys = s_ts.isNotNull()
    is_trace = ~is_sys & t_ts.isNotNull()

    def trace(i):
        return F.when(is_trace, F.regexp_extract(c, TRACE_PATTERN, i))

    return distinct_lines(logs).select(
        "file", "line_no",
        F.when(is_sys, s_ts).when(is_trace, t_ts).alias("ts"),
        F.when(is_sys, F.regexp_extract(c, SYSLOG_PATTERN, 2)).alias("host"),
        trace(2).alias("service"),
        F.trim(trace(3)).alias("level"),
        trace(4).try_cast("bigint").alias("pid"),
        trace(7).try_cast("bigint").alias("trace"),
        F.when(is_sys, F.regexp_extract(c, SYSLOG_PATTERN, 3)).when(is_trace, F.regexp_extract(c, TRACE_PATTERN, 8))
        .alias("message"),
        "line",
        F.when(is_sys, "syslog").when(is_trace, "trace").alias("layout"))
