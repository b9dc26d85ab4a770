"""Allowing and blocking pages by their URL, with a cascade of Bloom filters.

A rule names a host and the start of a path; it fits the host, its subdomains,
and every path that starts so. A URL therefore fits a rule exactly when one of
its own keys, host suffix plus path prefix, is the rule's key. All keys of all
pages are known, so a cascade can answer without error: the first filter holds
the listed keys, the second the unlisted keys that slip through the first, the
third the listed keys that slip through the second, and so on until none does.
Pages are then judged row by row, without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.bloom import constant_filter
from lendlake.llm.frames import read
from lendlake.sinks.paths import materialize

BITS_PER_KEY = 10
#: Filters are part of the query plan; longer lists than this are joined instead.
MOST_KEYS = 10_000
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Site rules of the crawl: host, start of the path, verdict.
CRAWL_RULES = """
    SELECT * FROM VALUES
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
    AS rules(host, path, verdict)
"""


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A-Z lower-cased; empty for other texts and null."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty for texts without `://` and null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every host suffix joined with every path prefix of one of the given lengths."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.array_compact(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]))
    return F.when(host != "", F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p)))))


def membership(listed: DataFrame, universe: DataFrame):
    """Exact test, for keys of `universe`, of being in `listed`; both have one column `key` of distinct strings."""
    inside, outside = listed, universe.join(listed, "key", "left_anti")
    tests, count = [], inside.count()
    while count:
        test = constant_filter(inside, max(64, count * BITS_PER_KEY), len(tests))
        tests.append(test)
        inside, outside = outside.where(test(F.col("key"))), inside
        count = inside.count()

    def listed_key(key: Column) -> Column:
        answer = F.lit(len(tests) % 2 == 1)
        for level in range(len(tests) - 1, -1, -1):
            answer = F.when(tests[level](key), answer).otherwise(F.lit(level % 2 == 1))
        return answer
    return listed_key


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id: str = "page_id", url: str = "url") -> DataFrame:
    """The verdict of the longest rule that fits each URL: id column, host, path, rule, verdict.

    `rules` has host, path (a prefix) and verdict (allow or block). `rule` is
    host and path of the rule, null where none fits; the verdict is then
    `default`, as for every URL on neither list. A null URL, or one without
    `://`, has empty host and path and fits no rule. A key listed with both
    verdicts is blocked. Rules with a null are ignored. Repeated pages are
    judged row by row; extra columns are ignored.
    """
    rules = rules.select(F.translate("host", _CAPITALS, _SMALL).alias("host"), "path", "verdict").dropna()
    counts = rules.groupBy(F.length("path").alias("length")).count().collect()
    lengths = sorted(r.length for r in counts)
    judged = pages.select(F.col(id), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    keys = _keys(F.col("host"), F.col("path"), lengths) if lengths else F.lit(None).cast("array<string>")
    listed = rules.groupBy(F.concat("host", "path").alias("key")).agg(F.min(F.col("verdict") != "block").alias("allowed"))
    if sum(r["count"] for r in counts) > MOST_KEYS:
        return _joined(judged, keys, listed, default, id)
    universe, _ = materialize(judged.select(F.explode(keys).alias("key")).distinct(), "url-keys")
    blocked, allowed = (membership(listed.where(F.col("allowed") == own).select("key"), universe) for own in (False, True))
    fits = F.filter(keys, lambda k: blocked(k) | allowed(k))
    best = F.array_max(F.transform(fits, lambda k: F.struct(F.length(k).alias("length"), k.alias("key"))))["key"]
    found = judged.withColumn("rule", best)
    verdict = F.when(F.col("rule").isNull(), F.lit(default)).when(blocked(F.col("rule")), "block").otherwise("allow")
    return found.withColumn("verdict", verdict)


def _joined(judged: DataFrame, keys: Column, listed: DataFrame, default: str, id: str) -> DataFrame:
    """The same result for lists too long to be part of a plan."""
    rows = judged.withColumn("row", F.struct("host", "path"))
    hits = (rows.select("row", F.explode(keys).alias("key")).distinct().join(listed, "key")
            .groupBy("row").agg(F.max(F.struct(F.length("key").alias("length"), F.col("key"), F.col("allowed"))).alias("best")))
    verdict = F.when(F.col("best").isNull(), F.lit(default)).when(F.col("best.allowed"), "allow").otherwise("block")
    return rows.join(hits, "row", "left").select(id, "host", "path", F.col("best.key").alias("rule"), verdict.alias("verdict"))


def crawl_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """The crawl's site rules applied to every page."""
    return judge_urls(read(spark, location, "pages"), spark.sql(CRAWL_RULES))
