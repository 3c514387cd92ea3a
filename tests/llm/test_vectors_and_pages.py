"""Vector search and duplicates against all pairs; archives and page text on pages made up for the test."""

import hashlib

import numpy as np
import pytest

from orderlens.llm import html_text, vector_dedup, vector_search, warc


def table(spark, n=900):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(60, 24))
    x = [(centres[i % 60] + draw.normal(scale=(0.1, 0.9)[i % 2], size=24)).astype("float32").tolist() for i in range(n)]
    x[5] = x[65] = x[125]
    rows = [(i, v, None if i % 50 == 7 else i % 2) for i, v in enumerate(x)]
    rows += [(n, None, 1), (n + 1, [0.0] * 24, 1), (n + 2, [float("nan")] * 24, 1), (n + 3, [None] * 24, 1)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_nearest_vectors_recall(spark):
    rows, vectors = table(spark)
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 10 = 0")).collect()
    x = vector_search.unit(np.array([v for _, v, _ in rows[:900]], float))
    close = x[::10] @ x.T
    close[np.arange(90), np.arange(0, 900, 10)] = -2
    fifth = np.sort(close, 1)[:, -5]
    assert len(found) == 450 and all(abs(r["score"] - close[r["query_id"] // 10, r["vec_id"]]) < 1e-12 for r in found)
    assert np.mean([r["score"] >= fifth[r["query_id"] // 10] - 1e-12 for r in found]) >= 0.9


def test_queries_of_a_small_group_of_equal_vectors_get_all_neighbours(spark):
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(11, 24))
    x = np.array([centres[i % 11] + draw.normal(scale=0.05, size=24) for i in range(900)], np.float32)
    x[:4] = draw.normal(size=24)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id < 6")).collect()
    close = vector_search.unit(x.astype(float)) @ vector_search.unit(x.astype(float)).T
    np.fill_diagonal(close, -2)
    for i in range(6):
        scores = [r["score"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == i]
        assert np.allclose(scores, -np.sort(-close[i])[:5], atol=1e-12) and len(scores) == 5


def test_vectors_of_each_length_are_searched_apart(spark):
    rows = [(i, [float(i + 1), 1.0] if i % 3 else [1.0, float(i), 2.0]) for i in range(12)]
    vectors = spark.createDataFrame([*rows, (20, [0.0, 0.0]), (21, None), (22, [])], "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id in (0, 1, 20, 21, 22)"), 5).collect()
    assert {r["vec_id"] for r in found if r["query_id"] == 0} == {3, 6, 9}
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 1] == [2, 4, 5, 7, 8]
    assert {r["query_id"] for r in found} == {0, 1}
    assert vector_search.nearest_vectors(vectors.limit(0), vectors).count() == 0


def test_vector_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "TILE", 200)
    rows, vectors = table(spark)
    x = vector_search.unit(np.array([v for _, v, _ in rows[:900]], float))
    label = np.array([-1 if y is None else y for _, _, y in rows[:900]])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label) & (label >= 0)
    np.fill_diagonal(linked, False)
    low, before = np.arange(900), None
    while before is None or (low != before).any():
        before = low
        low = np.minimum(low, np.where(linked, low, 900).min(1))
    found = {r["vec_id"]: tuple(r)[1:] for r in vector_dedup.vector_duplicates(vectors).collect()}
    assert found == {i: (int(linked[i].sum()), int(low[i]), bool(low[i] == i)) for i in range(900)} | {i: (0, i, True) for i in range(900, 904)}


def test_archives_round_trip(spark, tmp_path):
    long = "<p>" + "same text " * 30
    rows = [(4, "http://a.example/x y", long), (2, None, long), (9, "http://b.example/", "short"), (3, "u", "short"), (7, "u", None), (8, "u\r\nX: 1", "é" * 60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = warc.write_archives(pages, str(tmp_path / "archives"))
    found = {r["page_id"]: r for r in warc.read_archives(spark, files).collect()}
    assert len(found) == 6
    for i, _, page in rows:
        payload, r = (page or "").encode(), found[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 2) if i == 4 else ("response", None))
        assert i == 4 or bytes(r["payload"]) == payload


def test_page_text():
    field = html_text.train_field(html_text.labelled_pages(400))
    held_out = html_text.labelled_pages(100, seed=77)
    assert all(len(page) for page in held_out)
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href='/'>Home</a></ul></nav><div class=ad>Buy now.</div>"
        "<article><h1>A &amp; B</h1><p>First\n  line<br>goes on.<p>Second &eacute;.</p></article><section class='comments'><p>I disagree.</p></section>"
        "<footer>&copy; someone</footer><script>var t='<p>no</p>'</script>"
    )
    assert html_text.main_text(field, page) == "A & B\nFirst line goes on.\nSecond é."
    assert [html_text.main_text(field, p) for p in (None, "", "<", "<!-- open", "<script>x")].count("") >= 3


@pytest.mark.parametrize(
    "tag",
    [
        '<div class="a"">',
        "<img alt=John's>",
        '<img alt="John"s pic">',
        "<img alt = 'a > b' title=\"it's > that\">",
        "<svg/>",
        '<svg class="a > b" />',
        "<svg-icon>",
        "<svg><text>no</text></svg>",
        "<script src='a>b'/>no</script>",
    ],
)
def test_text_after_odd_tags_stays(tag):
    # Malformed markup, made up for the test.
    rest = "<p>It's the first.</p><p>The second isn't.</p>"
    last = """<p id="x" title='y'>Last.</p>"""
    assert [b.text for b in html_text.page_blocks(tag + rest + last)] == ["It's the first.", "The second isn't.", "Last."]
