"""Stages of the corpus pipeline on small made-up rows."""

import corpus_pipeline


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    words = [" ".join(f"{c}{i}" for i in range(60)) for c in "abcd"]
    rows = [(1, words[0]), (1, words[0]), (2, words[0] + " more"),  # a repeated row and a near copy
            (None, words[1]), (None, words[1]), (None, words[1] + " more"),  # copies without an id
            (3, words[2]), (4, words[2] + " more"), (4, words[3]),  # one id with two texts
            (5, None), (6, "")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    without_id = [t for i, t in kept if i is None]
    assert len(without_id) == 1 and without_id[0] in (words[1], words[1] + " more")
    assert sorted((i, t or "") for i, t in kept if i is not None) == [(1, words[0]), (3, words[2]), (4, words[3]), (5, ""), (6, "")]
