"""Linked embeddings against all pairs, and the layout of made-up pages."""

import time

import numpy as np

from tablewright.llm.page_text import extract_text, page_to_text
from tablewright.llm.similar_vectors import _tiles, similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_links_equal_all_pairs(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(40, 12))
    made = np.concatenate([centres[draw.integers(40, size=2500)] + 0.35 * draw.normal(size=(2500, 12)), np.repeat(centres[:1], 30, axis=0)]).astype(np.float32)
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] * 12, [float("inf")] + [1.0] * 11, [1.0, 2.0]]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(made)] + [(9000 + i, v, 1) for i, v in enumerate(odd)]
    unit = made.astype(float) / np.linalg.norm(made.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    label = np.arange(len(made))
    while True:
        now = np.minimum(label, np.where(linked, label, len(made)).min(axis=1))
        if (now == label).all():
            break
        label = now
    want = {i: (int(linked[i].sum()), int(label[i]), bool(label[i] == i)) for i in range(len(made))} | {9000 + i: (0, 9000 + i, True) for i in range(len(odd))}
    got = similar_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == want and len(got) == len(rows)


def test_empty_and_unusable_tables(spark):
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [tuple(r) for r in similar_vectors(spark.createDataFrame([(1, None, 0)], SCHEMA)).collect()] == [(1, 0, 1, True)]


def test_vectors_of_every_length_are_linked(spark):
    vectors = [[1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0], [1.0, 0.0], [1.0, 0.1], [1.0, 0.0], [0.0, 1.0], [2.0], [3.0], [1.0] * 5, [1.0] * 5]
    got = similar_vectors(spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], SCHEMA)).collect()
    found = {r.vec_id: (r.n_links, r.component_id) for r in got}
    assert [found[i] for i in range(12)] == [(1, 0), (1, 0), (0, 2), (0, 3), (2, 4), (2, 4), (2, 4), (0, 7), (1, 8), (1, 8), (1, 10), (1, 10)]


def test_a_block_is_sent_once_for_each_tile_it_meets(spark):
    every = {(a, b) for a in range(36) for b in range(a, 36)}
    sent = _tiles(spark.createDataFrame(sorted(every), "a long, b long"), 3).collect()
    assert {(r.block, b) for r in sent for b in r.partners} == every and sum(len(r.partners) for r in sent) == len(every)
    assert len(sent) == 36 * 12


def test_layout_of_a_page():
    html = """<title>no</title><h1>Head</h1><p>One <b>two</b>three<p>Four<br>five
      <ul><li>a<li>b<ol><li>c<li>d</ol><li>e</ul>tail<div hidden>no</div><div style="display: none">no</div>
      <table><tr><th>Name<th>N<tr><td>long name<td>1</table><pre>a  b\n  c</pre>&amp; end<script>if (a < b) no</script>"""
    text = "Head\n\nOne twothree\n\nFour\nfive\n\n- a\n- b\n  1. c\n  2. d\n- e\n\ntail\n\nName       N\nlong name  1\n\na  b\n  c\n\n& end"
    assert page_to_text(html) == text


def test_formulas_and_labels_of_drawings_are_seen():
    html = """<p>Area <math><semantics><mrow><mi>a</mi><mo>=</mo><mi>b</mi></mrow><annotation encoding="TeX">no</annotation></semantics></math> holds.
      <svg><title>no</title><desc>no</desc><metadata>no</metadata><path d="M0 0"/><text>North</text><text>South</text></svg> <desc>yes</desc>"""
    assert page_to_text(html) == "Area a=b holds. North South yes"


def test_an_open_head_ends_where_the_page_begins():
    assert page_to_text("<head><title>no</title><meta charset=utf-8><a href=x>Link</a> and <b>more</b><p>End") == "Link and more\n\nEnd"
    assert page_to_text("<html><head><style>no</style>\nText <i>first</i>") == "Text first"
    assert page_to_text("<head><noscript><img src=x>no</noscript><title>no</title></head><body>Body") == "Body"


def test_code_keeps_its_lines():
    assert page_to_text("<p>See<pre>\n<b>def</b> <i>f</i>(x):\n    <span>return</span> x<br>\n\nend\n</pre>done") == "See\n\ndef f(x):\n    return x\n\n\nend\n\ndone"
    assert page_to_text("<pre>foo <b>bar</b> baz</pre>") == "foo bar baz"


def test_cells_over_several_rows_and_columns_keep_tables_aligned():
    html = "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td colspan=2>f<td>g</table>"
    assert page_to_text(html) == "a  b  c\n   d  e\nf     g"


def test_numbers_of_lists_and_parts_of_forms():
    assert page_to_text("<ol start=3><li>a<li value=7>b<li>c<li value=x>d</ol>") == "3. a\n7. b\n8. c\n9. d"
    assert page_to_text("<textarea>Note</textarea><button>Send</button>") == "Note Send"


def test_deep_pages_take_linear_time():
    start = time.process_time()
    assert page_to_text("<p><button>" + "<div>" * 40_000 + "deep") == "deep"
    assert page_to_text("<svg>" * 20_000 + "</i>" * 20_000 + "deep") == "deep"
    assert time.process_time() - start < 10


def test_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, "<p>x", "old"), (2, None, "old"), (3, "", None), (4, "<div>" * 3000 + "deep", "")], "page_id long, html string, text string")
    got = extract_text(pages)
    assert got.columns == ["page_id", "html", "text"]
    assert {r.page_id: r.text for r in got.collect()} == {1: "x", 2: None, 3: "", 4: "deep"}
