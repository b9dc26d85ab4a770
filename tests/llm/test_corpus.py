"""Operators that compare documents, lines, URLs and vectors with each other: against plain loops on small made-up rows."""

import glob
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendlake.llm import line_dedup, set_join, substring_dedup, url_filter, vector_search
from lendlake.llm.linking import linked_groups
from lendlake.operators.components import components
from lendlake.sinks import paths

DOCS = "doc_id long, text string, node string"


def _texts():
    """Copies, near copies, shared passages, texts of one repeated word, empty and missing ones."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randrange(1, 120))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=12))
    out = [*base, *base[:6], *(f"{t} {passage} x{i}" for i, t in enumerate(base[6:14])), "a " * 60, "a " * 60, None, "", " \n"]
    for text in base[:12]:
        changed = text.split()
        changed[len(changed) // 2] = "changed"
        out.append(" ".join(changed))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(_texts())], DOCS)


def test_difference_covers_reach_every_residue():
    for period in (1, 2, 7, 13, 21):
        cover = substring_dedup.difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_repeated_passages_go_at_every_occurrence(docs):
    texts = [(t or "").split() for t in _texts()]
    seen = Counter(tuple(t[i:i + 8]) for t in texts for i in range(len(t) - 7))
    for row in substring_dedup.remove_repeated_passages(docs, window=8, period=5).collect():
        words = texts[row.doc_id]
        gone = {j for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.kept_text == " ".join(w for i, w in enumerate(words) if i not in gone)


def _groups(n, linked):
    group = list(range(n))
    for a in range(n):
        for b in range(a):
            if group[a] != group[b] and linked(a, b):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (2, 50)])
def test_groups_of_similar_sets(docs, width, percent):
    words = [(t or "").lower().split() for t in _texts()]
    sets = [{tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set() for w in words]
    group = _groups(len(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
    for row in set_join.similar_documents(docs, width, percent).collect():
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id])


def test_wide_sketches_tell_long_texts_apart():
    rng = np.random.default_rng(5)
    common, own, more = (np.unique(rng.integers(0, 1 << 63, 3000).astype(np.uint64)) for _ in range(3))
    sets = [np.sort(np.append(common, own[:100])), np.sort(np.append(common, more[:100])), own]
    owner, hashes = np.repeat(range(3), list(map(len, sets))), np.concatenate(sets)
    for sketch, bits in zip(set_join.sketches(owner, hashes, 3), (set_join.SKETCH, set_join.WIDE)):
        sketch = sketch.view(np.uint64)
        assert sketch.shape == (3, bits // 64)
        assert np.bitwise_count(sketch[0] ^ sketch[1]).sum() <= 200
    # two sets of 3000 are 85 % alike only if they differ in 486 n-grams at most
    assert np.bitwise_count(sketch[0] ^ sketch[2]).sum() > 486


def test_ngrams_of_more_sets_rank_higher(spark):
    texts = ["one two three"] * 40 + ["four five six"] * 33
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    ranks = set_join._frequencies(docs, 3)
    often, less = (ranks[int(set_join.shingles(pa.array([t]), 3)[1][0] % np.uint64(set_join.CELLS))] for t in (texts[0], texts[-1]))
    assert often > less > 0 and np.count_nonzero(ranks) == 2


def test_two_rows_that_met_by_chance_are_passed_over_but_no_link_is_lost(spark):
    rows = [(1, 1, 0), (1, 2, 255),  # alone in a bucket, with marks far apart
            (2, 3, 0), (2, 4, 1),  # near ones
            (3, 5, 0), (3, 6, 255), (3, 7, 255),  # more than two
            (4, 8, None), (4, 9, 255), (5, 10, None), (5, 11, None)]
    index = spark.createDataFrame(rows, "bucket long, node long, mark long")
    infos = spark.createDataFrame([(n, 50) for _, n, _ in rows], "node long, length long")
    calls = []

    def similar(pairs, nodes):
        calls.append({(r.a, r.b) for r in pairs.collect()})
        return pairs.where("a != 10")

    groups = linked_groups(index, lambda a, b: F.lit(True), similar, infos, most_bits=3)
    found = {r.node: r.component for r in groups.collect()}
    assert found == {3: 3, 4: 3, 5: 5, 6: 5, 7: 5, 8: 8, 9: 8}
    assert calls == [{(3, 4), (5, 6), (5, 7), (8, 9), (10, 11)}]


def test_written_tables_leave_no_shuffle_files(spark):
    def files():
        folders = [str(f) for f in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()]
        return {f for folder in folders for f in glob.glob(f"{folder}/*/shuffle_*.data")}

    before, setting = files(), spark.conf.get(paths.CLEANUP_KEY)
    table, path = paths.materialize(spark.range(1000).repartition(3, "id"), "shuffled")
    for _ in range(50):  # files go in the background
        if not files() - before:
            break
        time.sleep(0.1)
    assert not files() - before
    assert table.count() == 1000 and spark.conf.get(paths.CLEANUP_KEY) == setting
    paths.discard(spark, path)


def test_components_of_a_path_a_star_and_a_ring(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(200 + i, 200 + (i + 1) % 7) for i in range(7)] + [(5, 5)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: 0 if n < 100 else 100 if n < 200 else 200 for e in edges for n in e}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_of_each_group_of_lines_stays(spark):
    line = "the quick brown fox jumps over the lazy dog near the old river bank on a warm day in the late summer of that year"
    texts = [f"{line}\nfirst own line with enough words\nok", f"  {line.upper()}\nok", None, "", f"second own line, also with words\n{line}", line]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], DOCS)
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert [rows[i].text for i in range(6)] == [texts[0], "", None, "", "second own line, also with words", ""]
    assert [rows[i].n_removed for i in range(6)] == [0, 2, 0, 0, 1, 1] and rows[0].node == "clash"


def test_lines_that_differ_in_one_word_are_repeats(spark):
    rng = random.Random(5)
    texts = []
    for n in range(5, 51):
        words = ["".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(n)]
        at = rng.randrange(n)
        changed = [*words[:at], words[at][:-2] + "zz", *words[at + 1:]]
        texts += [" ".join(words), " ".join(changed), " ".join(words[:at] + ["x"] + words[at:])]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], DOCS)
    kept = {r.doc_id for r in line_dedup.remove_repeated_lines(docs).where("text != ''").collect()}
    assert kept == set(range(0, len(texts), 3))


def test_short_lines_and_lines_without_blanks_are_repeats_but_blank_ones_are_not(spark):
    texts = ["Read more\n\n図書館は毎日午前九時から午後八時まで開いています\n\r", "own\n\nread more\n\r\n図書館は毎日午前九時から午後八時まで開いています", "図書館は毎日午前九時から午後七時まで開いています\nlast"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, gone string")
    rows = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert rows == {0: texts[0], 1: "own\n\n\r", 2: "last"}


def test_url_rules_and_membership_without_errors(spark):
    urls = ["http://a.example.com/en/x?q", "HTTP://WWW.Example.com/en/", "https://x.net/fr", "http://net/fr/1", "notanexample.com/en/", None, "http://com", "s://b.com/#/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rows = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.judge_urls(pages, spark.sql(url_filter.CRAWL_RULES)).collect()}
    assert rows == {0: ("a.example.com", "example.com/en/", "block"), 1: ("www.example.com", "www.example.com/en/", "allow"),
                    2: ("x.net", None, "allow"), 3: ("net", "net/fr/", "block"), 4: ("", None, "allow"), 5: ("", None, "allow"),
                    6: ("com", None, "allow"), 7: ("b.com", "com/", "allow")}
    universe = spark.range(5000).selectExpr("cast(id AS string) AS key")
    listed = universe.where("key % 50 = 0")
    test = url_filter.membership(listed, universe)
    assert universe.where(test(universe.key)).count() == 100 == listed.where(test(listed.key)).count()


def test_nearest_vectors_with_ties_and_unusable_ones(spark):
    rng = random.Random(3)
    vectors = [[rng.randrange(-3, 4) / 4 for _ in range(5)] for _ in range(60)] + [None, [None] * 5, [float("nan")] * 5, [1.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    table = table.select("vec_id", vector_search.quantized(table.embedding).alias("vector")).unionByName(
        table.where("vec_id < 3").select("vec_id", vector_search.quantized(table.embedding).alias("vector")))
    rows = vector_search.top_k(table, table.vec_id % 20 == 0, k=7).collect()
    whole = {i: [int(256 * x) for x in v] for i, v in enumerate(vectors) if i < 60 or i == 63}
    for query in (0, 20, 40):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        assert sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == query) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores[:7])]
