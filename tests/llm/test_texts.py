"""Operators that read each document or page: against plain loops, a library, or held-out labels, on small made-up rows."""

import os
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from lendlake.llm import bpe, decontaminate, line_quality, main_text, toxicity
from lendlake.llm.frames import read

WORDS = [f"w{i}" for i in range(400)]


def _docs(spark, texts):
    """Documents with a column that clashes with names the operators use."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, hit string")


def test_benchmark_passages_are_found_in_blocks_and_cut(spark):
    item, short = " ".join(WORDS[:14]), "Only three words"
    docs = _docs(spark, [f"before, {item.upper()}! after", "only THREE words", " ".join(WORDS[:9]), None, "", "clean text"])
    bench = spark.createDataFrame([(1, item), (1, item), (2, short), (3, None), (4, ""), (None, "clean text")], "item_id long, text string")
    for size in (1 << 20, 40):
        rows = decontaminate.find_benchmark_passages(docs, bench, carry=["doc_id", "hit"], block_bytes=size).collect()
        found = {r.carried.doc_id: (r.n_words, r.n_hit, r["items"], r.clean_text) for r in rows}
        assert found[0] == (16, 14, ["1"], "before, ! after")
        assert found[1] == (3, 3, ["2"], "")
        assert found[2][1:3] == (0, []) and found[3] == (0, 0, [], None) and found[4] == (0, 0, [], "")
        assert found[5] == (2, 2, [], "")


def test_tokens_equal_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ["Don't stop, WE'LL go!", "a" * 300 + "!" * 70, "<|endoftext|>x<|startoftext|> y <|no", "ΣΑΣ é e\u0301 İ \x1c \x7f", "日本 １２3", "", None, " \n\u3000"]
    rows = bpe.decode_ids(bpe.encode_texts(_docs(spark, texts), path, carry=["doc_id"])).collect()
    for row in rows:
        ids = library.encode(texts[row.carried.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


def test_merges_take_the_leftmost_pair_of_lowest_rank():
    ranks = {bpe.pair_key(1, 1): 0, bpe.pair_key(2, 1): 1}
    assert bpe.merge_pairs([1, 1, 1], ranks, [2, 3]) == [3]
    assert bpe.merge_pairs([1], ranks, [2, 3]) == [1] and bpe.merge_pairs([], ranks, [2, 3]) == []


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Site name</header>
<nav><ul><li><a href=/a>Home</a></li></ul></nav><div class="cookie-notice">We use cookies, as all do.</div>
<article><header><h1>A &amp; B</h1></header><p>First  paragraph, <b>quite</b> long.<p>Second&nbsp;one.<script>x("</p>")</script>
<aside>Buy this</aside><section id="comments"><p>Nice post, thanks for it!</p></section></article><form>Name <input></form><footer>(c)</footer>"""


def test_main_text_leaves_out_everything_around_the_article(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p>Just a < b & text")], "page_id long, html string")
    texts = {r.carried.page_id: r.text for r in main_text.extract_main_text(pages, main_text.train(pages), carry=["page_id"]).collect()}
    assert texts[1] == "A & B First paragraph, quite long. Second one."
    assert texts[2] == texts[3] == ""


TEXT = "<p>The first paragraph is long enough, and says something.</p><p>The second one, too, has a few words to say.</p>"
NAV = "<nav><a href=/a>Home</a></nav>"


@pytest.mark.parametrize("page", [
    f"<body><form id=aspnetForm>{NAV}<article>{TEXT}</article></form>",
    f"<body><form id=aspnetForm>{NAV}<div>{TEXT}</div></form>",
    f'<body>{NAV}<div class="elementor-widget elementor-widget-theme-post-content">{TEXT}</div>',
    f'<body>{NAV}<div class="sidebar-right"><article>{TEXT}</article></div>',
    f'<body>{NAV}<article><section id="search-methods">{TEXT}</section></article>',
    f'<body>{NAV}<main><section id="related-work">{TEXT}</section></main>',
    f"<html><head><title>T</title><body>{NAV}<article>{TEXT}</article>",
    f"<head><title>T</title>{NAV}<article>{TEXT}</article>",
    f'<body>{NAV}<article>{TEXT}</article><div class="related"><article><p>Another story, which you may like.</p></article></div>',
])
def test_wrappers_and_section_names_do_not_hide_the_text(page):
    import numpy as np

    text = main_text.content_text(main_text.page_blocks(page), np.array([-4.0, 1.0, -4.0, 0.5, 0, 0, 0, 0]))
    assert text == "The first paragraph is long enough, and says something. The second one, too, has a few words to say."


def test_minimum_cut_lets_strong_neighbours_decide():
    import numpy as np

    assert main_text.minimum_cut(np.array([5, -0.4, 5.0]), [(0, 1, 1.0), (1, 2, 1.0)]) == [True, True, True]
    assert main_text.minimum_cut(np.array([5, -4, 5.0]), [(0, 1, 1.0), (1, 2, 1.0)]) == [True, False, True]


@pytest.mark.parametrize(("scores", "label", "least"), [(line_quality.quality_scores, "quality", 0.97), (toxicity.toxicity_scores, "toxic", 0.93)])
def test_held_out_labels_are_predicted(spark, data_root, scores, label, least):
    """Every document is scored, those without text too."""
    rows = {r.doc_id: r for r in scores(spark, f"{data_root}/odd").collect()}
    known = [r for r in read(spark, f"{data_root}/odd", "labels").collect() if r[label] is not None and r.doc_id in rows and rows[r.doc_id].held_out]
    assert len(rows) == read(spark, f"{data_root}/odd", "documents").count() and all(0 <= r.score <= 1 for r in rows.values())
    assert sum(rows[r.doc_id].predicted == r[label] for r in known) >= least * len(known)


def test_scoring_without_labels_gives_even_scores(spark):
    docs, labels = _docs(spark, ["one text", None]), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in line_quality.score_documents(docs, line_quality.train(docs, labels)).collect()} == {0.5}
    assert len({r.score for r in toxicity.score_toxicity(docs, toxicity.build_index(docs, labels)).collect()}) == 1


def test_word_pattern_matches_the_byte_classes():
    import pyarrow as pa

    from lendlake.llm.wordhash import ALPHANUMERIC, word_slices

    text = "".join(map(chr, range(0x100))) * 2
    words = next(word_slices(pa.array([text]), ALPHANUMERIC, lower=True))
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    assert len(words.hashes) == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small))


def test_many_words_merge_as_single_ones():
    rng = np.random.default_rng(4)
    merges = {(int(a), int(b)): None for a, b in rng.integers(0, 12, (40, 2))}
    ranks = {bpe.pair_key(a, b): rank for rank, (a, b) in enumerate(merges)}
    merged = np.array([int(m) for m in rng.integers(0, 12, len(merges))])
    pairs = np.array(sorted(ranks))
    for width in (2, 4, 16):
        lengths = rng.integers(2, width + 1, 300)
        words = np.where(np.arange(width) < lengths[:, None], rng.integers(0, 12, (300, width)), -1)
        found = bpe.merge_words(words, pairs, np.array([ranks[p] for p in pairs.tolist()]), merged)
        for word, length, symbols in zip(words, lengths, found):
            assert symbols[symbols >= 0].tolist() == bpe.merge_pairs(word[:length].tolist(), ranks, merged.tolist())
