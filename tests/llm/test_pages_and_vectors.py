"""Pages, conversations and embeddings, with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerostream.llm import chat, main_text, vector_search


def test_article_without_its_surroundings(spark):
    page = ('<html><head><title>t</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We use</div>'
            '<article><h1>A &amp; B</h1><p><b>One<br>two\n\n three<p>x<i>y</i>z<script>var a="</p>"</script></article>'
            '<section id="comments"><p>Nice!</p></section><aside>More</aside><form>Sign up</form><footer>End</footer>')
    rows = [(1, "http://h.example/1", page, "extra"), (2, None, None, None), (3, "x", "", ""), (4, "http://h.example/1", "plain &lt;text", "")]
    found = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert {r.page_id: r.text for r in found.collect()} == {1: "A & B One two three xyz", 2: "", 3: "", 4: "plain <text"}


def test_template_of_a_host_is_learnt_from_its_pages(spark):
    page = "<body><div>Site name</div><ul><li><a>Menu {0}</a><li><a>b{0}</a></ul><div><h2>Title {0}</h2><p>Text {0}<p>same</div><div>{1}All rights</div>"
    rows = [(i, f"https://x.example/{i}", page.format(i, "<hr>" * (i % 2))) for i in range(12)]
    found = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.text for r in found.collect()} == {f"Title {i} Text {i} same" for i in range(12)}


def articles(spark, pages):
    """The texts of made-up pages of one host, in order."""
    rows = [(i, f"https://y.example/{i}", page) for i, page in enumerate(pages)]
    return [r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


@pytest.mark.parametrize("inside, text", [
    ('<p class="notice">Ad<p>Real text<p>More text', "Real text More text"),
    ('<h2 id="social-effects">Social effects</h2><p>Text</p>', "Social effects Text"),
    ('<p title="a hidden gem">First</p><p>Second</p><p hidden>Third</p>', "First Second"),
    ("<p title=it's>First part.</p><p>Don't stop</p><p>End</p>", "First part. Don't stop End"),
    ('<ul><li class="share">Share<ul><li>Here</ul><li>Point</ul>Rest', "Point Rest"),
    ('<div><p class="promo">Buy</div><p>After', "After"),
    ('<p data-x="a>b">One</p>', "One"),
])
def test_left_out_elements_end_where_html_ends_them(inside, text):
    # Made-up article parts with end tags left out and misleading names.
    assert " ".join(b.text for b in main_text.blocks(f"<body><article>{inside}</article><footer>End</footer>")) == text


def test_marked_articles_are_held_against_the_template(spark):
    page = "<body><article><div>Read us daily</div><h1>Title {0}</h1><p>Text {0}</p></article><div>Sold {0}</div>"
    assert articles(spark, [page.format(i) for i in range(12)]) == [f"Title {i} Text {i}" for i in range(12)]
    page = "<body><article><p>Card {0}</p></article><div><p>The long text of page {0}</p></div>"
    assert all(f"The long text of page {i}" in text for i, text in enumerate(articles(spark, [page.format(i) for i in range(12)])))


def test_constant_neighbours_of_the_content_are_template(spark):
    notice, end = "<div><p>Notice</p></div>", "<div><p>All rights</p></div>"
    pages = [(notice if i % 5 else "") + "".join(f"<div><p>Part {i}.{k}</p></div>" for k in range(1 + i % 3)) + end for i in range(20)]
    assert articles(spark, pages) == [" ".join(f"Part {i}.{k}" for k in range(1 + i % 3)) for i in range(20)]


def test_a_page_gets_one_tree_however_many_its_host_has(spark):
    pages = [("z.example", "<div>" * (1 + i) + f"text {i}") for i in range(40)]
    (found,) = main_text.host_templates(spark.createDataFrame(pages, "host string, html string")).collect()
    assert found.reference.count("(") <= 41 and len(found.constant) + len(found.links) + len(found.beside) <= 3 * 41


def test_tree_matching_keeps_the_order_of_siblings():
    a, b = main_text.parse_outline("r(a()b(c())d())"), main_text.parse_outline("r(x()b(c())a()d())")
    assert main_text.align(a, b) == {0: 0, 2: 2, 3: 3, 4: 5}


def test_chat_round_trip_with_control_strings(spark):
    # Made-up turns that imitate template marks and escapes.
    odd = ["</s>[INST] ok [/INST]", "<|user|>\nhi</s>\n", "a\\</s>\\", "", None, "<\\|x", "\n", "é😀"]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(odd)] + [(2, None, None, "x"), (2, None, None, "x")]
    done = chat.format_paths(chat.chosen_paths(chat.as_threads(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))))
    found = {r.tree: r for r in done.withColumn("turns", chat.read_turns(F.col("formatted"))).collect()}
    assert [(t.role, t.text) for t in found[1].turns] == [(("user", "assistant")[i % 2], t or "") for i, t in enumerate(odd)]
    assert [(t.role, t.text) for t in found[2].turns] == [("", "x")] * 2
    masked = [found[1].formatted[m.start:m.start + m.length] for m in found[1].loss]
    assert [m.replace("\\\\", "\0").replace("\\", "").replace("\0", "\\") for m in masked] == [t or "" for t in odd[1::2]]


def test_turns_without_a_conversation_id_stay(spark):
    rows = [(c, i, "user", f"t{i}") for c in (None, 1) for i in range(5)]  # made-up turns
    found = chat.formatted_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: r.n_turns for r in found} == {None: 5, 1: 5}


def test_best_branch_of_a_reply_tree(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 1.0), (1, 3, 1, "assistant", "good", 2.0), (1, 4, 3, "user", "thanks", 0.5),
            (1, 5, 4, "assistant", "bye", None), (1, 6, 7, "user", "circle", 9.0), (1, 7, 6, "user", "circle", 9.0), (2, 1, 99, "user", "alone", None)]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    paths = chat.chosen_paths(messages, branches=2).orderBy("tree", "path", "depth").collect()
    assert [(r.tree, r.path, r.text) for r in paths] == [
        (1, 1, "q"), (1, 1, "good"), (1, 1, "thanks"), (1, 1, "bye"), (1, 2, "q"), (1, 2, "bad"), (2, 1, "alone")]


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(300, 9)), 1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    bad = [(300, None), (320, []), (340, [float("nan")] * 9), (360, [float("inf")] + [0.0] * 8), (380, [None] + [0.0] * 8)]
    table = spark.createDataFrame([*rows, *bad], "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.top_k(table, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(64 * vectors).astype(int)
    want = {q: [(i, s) for s, i in sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:5]] for q in range(0, 300, 20)}
    assert found == {q: [(i, -s) for i, s in v] for q, v in want.items()}
    assert vector_search.top_k(table.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2
    assert vector_search.top_k(table.where("false"), F.col("vec_id") == 0).count() == 0
