"""Feed file formats: the two CSV dialects, tagged lines, and single-file assembly.

Rows are formatted into text lines by Spark expressions and written in
parallel as part files: hash-partitioned on the row key and line (so one
busy key, such as a much-lent copy's transactions, still spreads) and sorted
within each part, so that a rerun writes the same bytes without a second pass
to sample range bounds. The
parts are then streamed, in order and without passing through Python, into
the one named file a recipient expects, behind an optional header and
trailer. Gzip files are assembled from gzip members, which concatenate into
one valid gzip stream.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def snapshot_text(c: Column) -> Column:
    """Snapshot dialect for text: drop one trailing slash, then trailing white space; double quotes;
    quote when any character is not an ASCII letter or digit."""
    s = F.regexp_replace(c, r"/$", "")
    s = F.regexp_replace(s, r"\s+$", "")
    s = F.replace(s, F.lit('"'), F.lit('""'))
    return F.when(s.rlike(r"[^a-zA-Z0-9]"), F.concat(F.lit('"'), s, F.lit('"'))).otherwise(s)


def lending_text(c: Column) -> Column:
    """Lending dialect for quoted text: double quotes; quote when any character is not an ASCII letter or digit."""
    s = F.replace(c, F.lit('"'), F.lit('""'))
    return F.when(s.rlike(r"[^a-zA-Z0-9]"), F.concat(F.lit('"'), s, F.lit('"'))).otherwise(s)


def csv_lines(df: DataFrame, quoted: list[str], protect) -> DataFrame:
    """One `value` line per row: fields joined by commas, NULL as empty, `quoted` columns protected."""
    fields = []
    for name in df.columns:
        c = F.col(name)
        text = protect(c) if name in quoted else c.cast("string")
        fields.append(F.coalesce(text, F.lit("")))
    return df.select(F.concat_ws(",", *fields).alias("value"), *[F.col(n).alias(f"_k{i}") for i, n in
                                                                  enumerate(df.columns[:1])])


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def tagged_lines(df: DataFrame, layout: list[str | None], key: str | None = None) -> DataFrame:
    """Tagged lines: fields in `layout` order (None = blank) joined by commas; non-empty text wrapped in
    `##`, numbers bare, NULL and empty text empty; nothing is escaped. Lines sort by `key`."""
    kinds = {f.name: f.dataType for f in df.schema.fields}
    fields = []
    for name in layout:
        if name is None:
            fields.append(F.lit(""))
        elif isinstance(kinds[name], T.StringType):
            c = F.col(name)
            fields.append(F.when(c.isNull() | (c == ""), F.lit("")).otherwise(F.concat(F.lit("##"), c, F.lit("##"))))
        else:
            fields.append(F.coalesce(F.col(name).cast("string"), F.lit("")))
    first = key or next(n for n in layout if n is not None)
    return df.select(F.concat_ws(",", *fields).alias("value"), F.col(first).alias("_k0"))


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    fs.setWriteChecksum(False)
    return jvm, conf, p, fs


def _write_member(jvm, out, data: bytes, gz: bool) -> None:
    if not data:
        return
    if gz:
        member = jvm.java.util.zip.GZIPOutputStream(out)
        member.write(bytearray(data))
        member.finish()
    else:
        out.write(bytearray(data))


class FeedFile:
    """One output file assembled from ordered sections of lines.

    Each section is a frame with a `value` line and `_k0` key; sections are
    written as part files in the order of key and line under a
    staging folder made for this run, then concatenated behind `head` and before `tail`. The staging folder
    is removed afterwards; the target file is replaced, never appended to.
    """

    def __init__(self, spark: SparkSession, target: str, line_sep: str = "\n", gz: bool = False):
        self.spark = spark
        self.target = target
        self.line_sep = line_sep
        self.gz = gz
        parent = target.rsplit("/", 1)[0]
        self.staging = f"{parent}/_staging_{uuid.uuid4().hex}"
        self.sections: list[str] = []

    def reserve(self) -> str:
        """Reserve the next section's place in the file (sections may then be written concurrently)."""
        path = f"{self.staging}/{len(self.sections):04d}"
        self.sections.append(path)
        return path

    def add(self, lines: DataFrame, path: str | None = None) -> int:
        """Write one section (at a reserved place, or the next one); returns its line count."""
        path = path or self.reserve()
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        counted = Observation()
        ordered = (lines.repartitionByRange(parts, F.col("_k0").asc_nulls_first(), F.col("value"))
                   .observe(counted, F.count(F.lit(1)).alias("lines"))
                   .sortWithinPartitions(F.col("_k0").asc_nulls_first(), F.col("value")).select("value"))
        writer = ordered.write.mode("errorifexists").option("lineSep", self.line_sep)
        if self.gz:
            writer = writer.option("compression", "gzip")
        writer.text(path)
        return counted.get["lines"]

    def finish(self, head: str = "", tail: str = "") -> None:
        jvm, conf, dst, fs = _jvm_fs(self.spark, self.target)
        Path = jvm.org.apache.hadoop.fs.Path
        out = fs.create(dst, True)
        try:
            _write_member(jvm, out, head.encode("utf-8"), self.gz)
            for section in self.sections:
                parts = [s.getPath() for s in fs.listStatus(Path(section)) if s.getPath().getName().startswith("part-")]
                for part in sorted(parts, key=lambda p: p.getName()):
                    inp = fs.open(part)
                    try:
                        jvm.org.apache.hadoop.io.IOUtils.copyBytes(inp, out, 1 << 16, False)
                    finally:
                        inp.close()
            _write_member(jvm, out, tail.encode("utf-8"), self.gz)
        finally:
            out.close()
        fs.delete(Path(self.staging), True)


def write_csv_feed(spark: SparkSession, df: DataFrame, target: str, header: str, quoted: list[str], protect,
                   line_sep: str = "\n") -> int:
    """Write `df` as one CSV file: header, then one protected line per row. Returns the data line count."""
    f = FeedFile(spark, target, line_sep)
    n = f.add(csv_lines(df, quoted, protect))
    f.finish(head=header + line_sep)
    return n


def ensure_dir(spark: SparkSession, path: str) -> None:
    jvm, conf, p, fs = _jvm_fs(spark, path)
    fs.mkdirs(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm, conf, p, fs = _jvm_fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
