"""Corpus operators against brute-force versions, on small rows made up here and on the small tables.

All texts, names and secrets below are invented for these tests.
"""

import html
import os
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import exact_search, jobs, language_id, mixing, near_duplicates, page_wrappers, pieces, quality, secrets, vector_duplicates
from panelcast.llm.components import components
from tests.conftest import data_dir

ODD_TEXTS = [None, "", " ", "\n\t ", "one", "one", "a b c d e f", "a b c d e f", "A B C D E F", "é" * 50_000, "word " * 20_000, "\x00 ▁ 　x", "😀 tail "]
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, spans int, component int"


def odd_documents(spark, rows=None):
    """Nulls in any column, empty and very long texts, repeated rows, and columns named like results."""
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "s", None, "x", 1, 2) for i, t in enumerate(ODD_TEXTS)] if rows is None else rows
    return spark.createDataFrame([*rows, *rows[-1:], *([(None, "no id", None, None, None, None, None, None)] if rows else [])], DOCUMENTS)


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def smallest_reachable(ids, links):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(50, 50), (None, 3), (7, 5), (7, 5)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "x bigint, y bigint")).collect()}
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_all_pairs(spark, percent):
    random = np.random.default_rng(1)
    texts = []
    for _ in range(12):
        words = [f"w{x}" for x in random.integers(0, 500, random.integers(7, 200))]
        for copy in range(8):
            changed = list(words)
            for at in random.integers(0, len(words), copy // 2 * len(words) // 120 + copy % 2):
                changed[at] = "new"
            texts.append(" ".join(changed))
    texts += ODD_TEXTS
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sets = [shingles(t) for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = smallest_reachable(range(len(texts)), links)
    found = near_duplicates.near_duplicate_components(docs, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), low, low == i) for i, low in expected.items()}


def test_vector_duplicates_match_all_pairs(spark):
    random = np.random.default_rng(2)
    centres = random.standard_normal((15, 24))
    vectors = [(centres[i % 15] + 0.17 * random.standard_normal(24)).tolist() for i in range(300)]
    vectors[7], vectors[8] = vectors[6], [2 * x for x in vectors[6]]
    odd = [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] + [0.0] * 23, [1.0, 2.0]]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id bigint, embedding array<double>")
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    low = smallest_reachable(range(len(vectors)), np.argwhere(linked).tolist())
    expected = {i: (int(linked[i].sum()), low[i]) for i in range(300)} | {300 + i: (0, 300 + i) for i in range(len(odd))}
    assert {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.vector_components(rows, 0.95).collect()} == expected


def test_exact_search_matches_all_scores(spark):
    random = np.random.default_rng(3)
    vectors = (random.integers(-40, 40, (400, 6)) / 64).tolist()
    odd = [None, [0.5, None, 0, 0, 0, 0], [float("nan")] * 6, [0.0] * 6]
    rows = spark.createDataFrame([(i, v and [None if x is None else float(x) for x in v]) for i, v in enumerate(vectors + odd)], "vec_id bigint, embedding array<double>")
    whole = np.floor(1024 * np.array(vectors + [[0.0] * 6])).astype(int)
    ids = np.array([*range(400), 403])
    expected = []
    for query in range(0, 400, 50):
        order = [i for i in np.lexsort((ids, -(whole @ whole[query]))) if ids[i] != query][:10]
        expected += [(query, rank, int(ids[i]), int(whole[i] @ whole[query])) for rank, i in enumerate(order, 1)]
    found = exact_search.top_neighbours(rows, (F.col("vec_id") % 50 == 0) & (F.col("vec_id") < 400)).collect()
    assert sorted(map(tuple, found)) == expected


def test_mix_meets_the_targets(spark):
    random = np.random.default_rng(4)
    rows = [(i, "w " * int(random.lognormal(3, 1)), None, ["b", "a", None, "é", "z"][min(int(random.integers(0, 12)), 4)], None, "x", 1, 2) for i in range(400)]
    docs = odd_documents(spark, rows[:-1] + [(399, None, None, "only null", None, None, None, None)])
    found = mixing.mixed_documents(docs).toPandas()
    assert len(found) == docs.count() and (found["taken"] <= 2 * found["size"]).all() and (found["taken"] >= 0).all()
    source = {r.doc_id: r.source for r in docs.collect()}
    by_source = found.assign(source=[source[None if i != i else i] or "\U0010ffff" for i in found["doc_id"]]).groupby("source")
    sizes, targets, taken = by_source["size"].sum(), by_source["target"].first(), by_source["taken"].sum()
    assert (abs(taken - targets) <= 1).all()
    weights = np.array([(3, 1, 2)[i % 3] for i in range(len(sizes))], float)
    level = np.zeros(len(sizes))
    for _ in range(20):
        free = level < 2 * sizes
        rest = 1.5 * sizes.sum() - level[~free].sum()
        level = np.where(free, np.minimum(2 * sizes, rest * weights / max(weights[free].sum(), 1e-9)), level)
    assert np.allclose(targets, level)
    assert found.equals(mixing.mixed_documents(docs).toPandas()) or found.sort_values(["doc_id", "taken"]).taken.sum() == taken.sum()
    assert set(mixing.repeated_documents(docs).columns) == set(docs.columns)


def test_secrets(spark):
    random = "q8Zx0Lr5Vt2Nk7Bw3Jm9"  # invented, as are all below
    text = f'é password = "abcdefgh1" x token: short AKIA{"Z9" * 8} {"0123456789abcdef" * 2} see {random} but d41d8cd98f00b204e9800998ecf8427e'
    uuid = "run 123e4567-e89b-12d3-a456-426614174000 in /usr/share/module2/documentation"
    docs = odd_documents(spark, [(1, text, *[None] * 6), (2, uuid, *[None] * 6)])
    ranks = jobs.tokenizer_file("byte_bpe_50k.tiktoken")
    found = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.spans] for r in secrets.secret_spans(docs, ranks).collect()}
    assert [k for k, _ in found[1]] == ["assign", "access", "hex", "random", "hex"] and found[1][3][1] == random
    assert found[1][0][1] == 'password = "abcdefgh1' and found[2] == [] == found[None]
    clean = {r.doc_id: r for r in secrets.redacted(docs, ranks).collect()}
    assert clean[1].text.count("[secret]") == 5 and clean[2].text == uuid
    assert secrets.redacted(odd_documents(spark), ranks).count() == len(ODD_TEXTS) + 2


def test_secrets_joined_to_words():
    # Keys drawn at random for this test.
    draw = np.random.default_rng(5)
    letters = np.array(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"))
    encoder = secrets.encoding(jobs.tokenizer_file("byte_bpe_50k.tiktoken"))
    for before, after in (("", ""), ("production-database-credential=", ""), ("/documents/customers/download/", "/information/index"), ("0123456789abcdef" * 2 + "/", "")):
        hits = 0
        for _ in range(200):
            key = "".join(draw.choice(letters, 23)) + "7"
            text = f"see {before}{key}{after} there"
            at = text.index(key)
            hits += any(kind == 3 and start <= at and at + 24 <= end for start, kind, end in secrets.spans(text, encoder))
        assert hits == 200, before
    for plain in ("/archive/2024/05/12/10-is-it-a-conference/international-documentation/government", "information-about-the-2024-05-12T10-33-21Z-international-conference-documentation", "/documents/customers/download/123e4567-e89b-12d3-a456-426614174000", "/usr/share/module2/documentation/customers/information-2024/index"):
        assert secrets.spans(plain, encoder) == []


def test_pieces_match_the_library(spark):
    import sentencepiece

    model = jobs.tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [r.text for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").limit(60).collect()]
    texts += [*ODD_TEXTS, "  two  spaces  ", "a▁b", "tab\tand\r\nline", "日本語 ﬁ", "x" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in pieces.encoded_documents(docs, model).collect():
        ids = library.encode(texts[r.doc_id] or "", add_eos=True)
        assert r.ids == " ".join(map(str, ids)) and r.n_tokens == len(ids) and r.decoded == library.decode(ids)


def test_page_texts(spark):
    page = (
        "<html><head><title>T</title><style>p{{}}</style></head><body><header><p>Site</p></header><nav><ul><li><a href='/'>Home</a></ul></nav>"
        "<div class='cookie-notice'>We use cookies</div><article><h1>Head &amp; {0}</h1><p>First   <b>bold</b>\n&eacute; {0}<p>Second<br>line {0} text that goes on for a while</article>"
        "<aside>Other news</aside><section id='comments'><p>Nice one {0}</p></section><form><p>Your name</p></form><footer>(c)</footer><script>x('<p>no</p>')</script>"
    )
    rows = [(i, f"https://h{i % 3}.example/{i}", page.format(i)) for i in range(9)] + [(9, None, None), (10, "no address", ""), (11, None, "plain & simple")]
    found = {r.page_id: r for r in page_wrappers.main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    for i in range(9):
        assert found[i].text == f"Head & {i}\n\nFirst bold é {i}\n\nSecond line {i} text that goes on for a while"
        assert found[i].n_chars == len(found[i].text)
    assert found[9].text == found[10].text == "" and found[11].text == "plain & simple"


def texts_of_host(*pages):
    """Main texts of the pages of one host."""
    wrapper = []
    for page in pages:
        wrapper = page_wrappers.aligned(wrapper, page_wrappers.folded(page_wrappers.blocks(page)))
    paths = set(page_wrappers.text_slots(wrapper))
    return [[block.text for block in page_wrappers.main_blocks(page_wrappers.blocks(page), paths)] for page in pages]


def test_pages_of_two_templates_keep_title_and_lead():
    long = [f"<article><h1>Title {i}</h1><p>Lead {i}</p><div class=body><p>{f'long text {i} ' * 50}</p></div></article>" for i in range(4)]
    short = [f"<div class=story><p>Story {i}</p></div>" for i in range(4)]
    apart = [f"<div class=top><h1>Name {i}</h1><p>Intro {i}</p></div><article><p>{f'text {i} ' * 9}</p></article><div class=end><p>Other {i}</p></div>" for i in range(4)]
    found = texts_of_host(*long, *short, *apart)
    for i in range(4):
        assert found[i] == [f"Title {i}", f"Lead {i}", (f"long text {i} " * 50).strip()]
        assert found[4 + i] == [f"Story {i}"]
        assert found[8 + i] == [f"Name {i}", f"Intro {i}", (f"text {i} " * 9).strip()]


def test_names_of_elements_that_hold_the_article():
    whole = [f"<body class='single has-sidebar'><article class='post category-social'><div class=entry-header><h1>Title {i}</h1></div><p>Text {i}</p></article><div class=sidebar>News {i}</div>" for i in range(4)]
    inner = [f"<form id=all><div class='content with-comments'><h2>Head {i}</h2><p>Some more text {i}</p></div><div class=share-box>Send {i}</div></form>" for i in range(4)]
    talk = [f"<article><p>Brief {i}</p><section id=comments><p>{f'talk {i} ' * 20}</p></section></article>" for i in range(4)]
    found = texts_of_host(*whole, *inner, *talk)
    for i in range(4):
        assert found[i] == [f"Title {i}", f"Text {i}"]
        assert found[4 + i] == [f"Head {i}", f"Some more text {i}"]
        assert found[8 + i] == [f"Brief {i}"]


def test_pages_with_ids_of_their_own_share_their_slots():
    page = "<article id=post-{0} class='post-{0} topic-{0}'><h1 id=title-{0}>Title</h1><div id='text{0}' class='text-{0} tag{0}'><p>Text {0}</p></div></article>"
    shapes = {tuple(slot.path for slot in page_wrappers.folded(page_wrappers.blocks(page.format(i)))) for i in range(50)}
    assert len(shapes) == 1


def test_text_that_begins_alike_or_is_copied_is_no_template():
    title = "Minutes of the ordinary meeting of the municipal council of the town number"
    page = "<div class=ad>Buy {1}</div><article><h1>{0}</h1><p>Text {1}</p></article><div><p>Written by our own staff</p></div>"
    assert texts_of_host(*(page.format(f"{title} {i}", i) for i in range(4))) == [[f"{title} {i}", f"Text {i}"] for i in range(4)]
    copies = ["<div class=ad>Buy {}</div><article><h1>Title</h1><p>Text</p></article>".format(i) for i in range(4)]
    assert texts_of_host(*copies) == [["Title", "Text"]] * 4
    found = texts_of_host(*(f"<div><h2>All our news</h2></div><div class=story><p>Story {i}</p></div>" for i in range(4)))
    assert found == [[f"Story {i}"] for i in range(4)]


def test_articles_keep_what_looks_like_a_menu():
    page = (
        "<body><nav><a href=/>Home</a></nav><article><h1>Title {0}</h1><p>Text {0}</p><h2>Background</h2><p class='social-impact'>More {0}</p>"
        "<ul><li><a href=/x>Source {0}</a></li><li><a href=/y>Other {0}</a></li></ul><blockquote><a href=/z>Said {0}</a></blockquote></article>"
        "<div><button>Share me</button><select><option>One<option selected>Two</select></div><ol class=commentlist><li>First! {0}</li></ol></body>"
    )
    expected = [[f"Title {i}", f"Text {i}", "Background", f"More {i}", f"Source {i}", f"Other {i}", f"Said {i}"] for i in range(5)]
    assert texts_of_host(*(page.format(i) for i in range(5))) == expected


def test_markup_left_open():
    cases = {
        "<p title='a > b'>x</p>": ["x"],
        '<p title="never closed>x</p><p>y</p>': ["x", "y"],
        "<p>1 < 2</p><p": ["1 < 2", "<p"],
        "<button>go<p>text</p>": ["text"],
        "<script>if (a < b) '</p>'</SCRIPT >x<!-- y > -->z": ["xz"],
        "<p>a<script>never closed": ["a"],
    }
    assert {page: [block.text for block in page_wrappers.blocks(page)] for page in cases} == cases


@pytest.mark.parametrize("piece", ['<a b="', "<a b='>", "<div>", "<div>x", "<p>x<", "<button>", "<!--", '<i b="c">x', "</div>"])
def test_long_pages_take_no_longer_for_open_markup(piece):
    page = piece * (1_000_000 // len(piece))
    start = time.process_time()
    page_wrappers.folded(page_wrappers.blocks(page))
    assert time.process_time() - start < 5


def test_page_texts_of_the_small_table(spark):
    texts = {r.page_id: r.text for r in jobs.page_texts(spark, data_dir("sf0.001")).collect()}
    for r in spark.read.parquet(f"{data_dir('sf0.001')}/pages.parquet").collect():
        article = re.search("<article>(.*?)</article>", r.html, re.DOTALL)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", x)).split()) for x in re.split("</?(?:p|h1)>", article)]
        assert texts[r.page_id] == "\n\n".join(filter(None, blocks))


def test_language_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    known = {r.doc_id: r.lang for r in docs.collect()}
    held = [r for r in jobs.document_languages(spark, data_dir("sf0.001")).collect() if r.held_out]
    assert np.mean([r.lang_pred == known[r.doc_id] for r in held]) > 0.97
    trees = language_id.trained_trees(docs)
    found = {r.doc_id: r for r in language_id.predicted_languages(odd_documents(spark), trees).collect()}
    assert found[0].lang_pred == found[1].lang_pred == "und" and all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in language_id.document_languages(docs.where("lang is null")).collect()} <= {"und"}


def test_quality_of_held_out_documents(spark):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet").collect()}
    held = [r for r in jobs.document_quality(spark, data_dir("sf0.01")).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in held]) > 0.95
    odd = quality.scored_documents(odd_documents(spark), spark.createDataFrame([(3, 1), (3, 1), (4, None), (99, 0)], "doc_id bigint, quality int")).collect()
    assert len(odd) == len(ODD_TEXTS) + 2 and all(0 <= r.score <= 1 for r in odd)


def test_pipeline_stages(spark):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    copies = docs.limit(20).withColumn("doc_id", F.col("doc_id") + 1_000_000)
    kept = docs.unionByName(copies).unionByName(spark.createDataFrame([(5_000_000, None, None, None, None)], docs.schema))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, data_dir("sf0.001"))
        assert kept.columns == docs.columns, name
        if name == "near duplicates":
            assert kept.where("doc_id between 1000000 and 4000000").isEmpty()
    assert corpus_pipeline.STAGES[-1][1](spark, kept, data_dir("sf0.001")).where("n_tokens < 1").isEmpty()
    assert os.environ["TOKENIZER_DIR"]


def test_pipeline_stages_on_odd_documents(spark):
    import corpus_pipeline

    random = np.random.default_rng(9)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(random.choice(words, 60)) for _ in range(40)]
    rows = [(i, text, None, None, None, "clashes", 1, 2) for i, text in enumerate(texts)] + [(5, texts[5], None, None, None, "clashes", 1, 2)] * 3
    rows += [(100, texts[7], *[None] * 6), (7, texts[7], *[None] * 6), (200, None, *[None] * 6), (201, "", *[None] * 6), (202, "long " * 100_000, *[None] * 6)]
    docs = odd_documents(spark, rows)
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["near duplicates"](spark, docs, data_dir("sf0.001"))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is not None, r.doc_id or 0) for r in kept.collect()) == [(False, 0)] + [(True, i) for i in [*range(40), 200, 201, 202]]
    assert {r.doc_id: r.text for r in kept.collect()}[7] == texts[7]
    masked = stages["secrets"](spark, docs, data_dir("sf0.001"))
    assert masked.columns == docs.columns and sorted(map(str, masked.collect())) == sorted(map(str, docs.collect()))
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, data_dir("sf0.001"))
        assert found.count() <= 2 * docs.count()
        assert stage(spark, docs.limit(0), data_dir("sf0.001")).count() == 0
    assert found.where("doc_id in (200, 201)").select("n_tokens").distinct().collect() == [(1,)]
