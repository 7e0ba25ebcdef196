"""Tokenizers, page text and vector search against direct computation on made-up rows."""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridewise.llm import byte_pairs, dom, nearest_vectors, page_text, token_counts

PIECES = [" ", "  ", "\n", "a", "b'll", "'re", "12", "é", "日", "!", "...", "\t", "xyz", " \n ",
          "<|endoftext|>", "՘", "\x85", "\U0001F600"]


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)
    return ["".join(rnd.choices(PIECES, k=rnd.randrange(300))) for _ in range(150)] + [
        None, "", "a" * 3000, " " * 3000, "word " * 20000]


@pytest.mark.parametrize("chunk, overlap", [(40, 20), (32768, 4096)])
def test_chunked_encoding_equals_whole(spark, documents, texts, chunk, overlap):
    pairs = byte_pairs.BytePairs(spark)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY), "rb") as file:
        whole = byte_pairs._encoding(file.read())
    rows = pairs.encode(documents(texts), chunk, overlap).withColumn("back", pairs.decode("token_ids"))
    got = {r.doc_id: r for r in rows.collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i].token_ids == whole.encode_ordinary(text or ""), i
        assert bytes(got[i].back) == (text or "").encode()


def test_counts_equal_the_tokenizer(spark, documents, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    counted = token_counts.counted(documents(texts), token_counts.token_counter(spark)("text"))
    got = {r.doc_id: r for r in counted.collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert tuple(got[i]) == (i, len((text or "").encode()), n, n > 512)


def test_page_text(spark):
    # Made-up pages: one with an article, and two of a host whose frame never changes.
    article = ("<html><head><title>t</title><style>p{}</style></head><body><nav>menu</nav><div class='ad'>buy"
               "</div><article><h1>A &amp; B</h1><p>one\n two<p><b>three<br></article><footer>f</footer>")
    plain = "<body><div id=top>Welcome</div><div id=x><p>{}</p><form>f</form></div><div class=comments>c</div>"
    rows = [(1, "http://a.example/1", article), (2, "http://b.example/1", plain.format("first &lt;")),
            (3, "http://b.example/2", plain.format("second")), (4, None, None), (5, "x", ""),
            (6, "http://a.example/1", article), (7, "http://c.example", "<p>5 < 6 <script>x</script> end")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in page_text.page_texts(pages).collect()}
    assert got[1] == got[6] == ("A & B\none two\nthree", 19)
    assert got[2][0] == "first <" and got[3][0] == "second"
    assert got[4] == got[5] == ("", 0)
    assert got[7][0].startswith("5 < 6")
    assert page_text.page_texts(pages.limit(0)).collect() == []


def test_slots_choose_the_content(spark):
    # Made-up pages: articles are teasers, the same on every page, and the body is a div.
    page = "<body><article><h2>Read this too</h2></article><div id=b><p>{}</p></div></body>"
    bodies = ["first body", "second body", "second body", "third body"]
    rows = [(i, f"http://a.example/{i}", page.format(b)) for i, b in enumerate(bodies)]
    rows += [(i, f"http://b.example/{i}", page.format("copied")) for i in (4, 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.page_texts(pages).collect()}
    assert [got[i] for i in range(4)] == bodies
    assert got[4] == got[5] == "Read this too"


def test_articles_stay_whole(spark):
    # Made-up pages: heading and closing sentence are the same on every page, as is the frame.
    page = ("<body><div id=top>Welcome</div><{0} id=x><h2>Summary</h2><p>{1}</p><div>Thanks for reading.</div></{0}>"
            "<div id=legal>All rights reserved</div></body>")
    rows = [(10 * i + k, f"http://{tag}.example/{k}", page.format(tag, f"body number {k} of the page"))
            for i, tag in enumerate(["div", "article", "section"]) for k in range(3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.page_texts(pages).collect()}
    for k in range(3):
        whole = f"Summary\nbody number {k} of the page\nThanks for reading."
        assert got[k] == got[10 + k] == whole
        assert f"body number {k}" in got[20 + k] and "Welcome" not in got[20 + k]


def test_deep_and_long_pages(spark):
    # Made-up pages: 5,000 nested elements, and 2,000 sections with names of their own.
    deep = "<body>" + "<div>" * 5000 + "<p>{}</p>" + "</div>" * 5000
    long = "<body><article>{}</article></body>"
    rows = [(i, f"http://deep.example/{i}", deep.format(f"text {i}")) for i in range(2)]
    for i in (2, 3):
        sections = "".join(f"<section id=s{k}><h2>Part</h2><p>text {i} {k}</p></section>"
                           for k in range(0, 2000 * (i - 1), i - 1))
        rows.append((i, f"http://long.example/{i}", long.format(sections)))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.page_texts(pages).collect()}
    assert got[0] == "text 0" and got[1] == "text 1"
    for i in (2, 3):
        assert got[i] == "\n".join(f"Part\ntext {i} {k}" for k in range(0, 2000 * (i - 1), i - 1))


def _largest_match(one, two, a=0, b=0):
    """Size of the largest match by trying every choice of children."""
    if one[a][1] != two[b][1]:
        return 0
    left = [i for i, n in enumerate(one) if n[0] == a]
    right = [i for i, n in enumerate(two) if n[0] == b]
    return 1 + max(sum(_largest_match(one, two, x, y) for x, y in zip(xs, ys))
                   for k in range(min(len(left), len(right)) + 1)
                   for xs in itertools.combinations(left, k) for ys in itertools.combinations(right, k))


def test_tree_matching_finds_the_largest_match():
    rnd = random.Random(5)
    for _ in range(60):
        trees = []
        for _ in range(2):
            tree = [(-1, "")]
            for _ in range(rnd.randrange(9)):
                node = (rnd.randrange(len(tree)), rnd.choice("abcd"))
                tree += [node] if node not in tree else []
            trees.append(tree)
        matched = dom.tree_matching(*trees)
        assert len(matched) == _largest_match(*trees)
        assert all(trees[0][a][1] == trees[1][b][1] for a, b in matched.items())


def test_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)).astype("float32")
    vectors[100:400] = vectors[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [None] * 16), rows[100]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in sorted(nearest_vectors.nearest_vectors(df, F.col("vec_id") % 100 == 0).collect()):
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert sorted(found) == list(range(0, 3000, 100))
    exact, hits = vectors.astype(float), 0
    for q, near in found.items():
        d = np.sqrt(((exact - exact[q]) ** 2).sum(1))
        best = sorted((d[i], i) for i in range(3000) if i != q)[:10]
        hits += len({i for _, i in best} & {i for _, i in near})
        assert near == sorted(near) and all(s == pytest.approx(d[i], abs=1e-12) for s, i in near)
    assert hits >= 0.9 * 10 * len(found)
    assert [i for _, i in found[100]] == list(range(101, 111))
    few = nearest_vectors.nearest_vectors(df.limit(4), F.col("vec_id") == 0).collect()
    assert len(few) == 3
    assert nearest_vectors.nearest_vectors(df.limit(0), F.lit(True)).collect() == []


def test_each_length_is_searched_by_itself(spark):
    rng = np.random.default_rng(4)
    vectors = [rng.normal(size=8 if i % 3 else 5) for i in range(300)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors.nearest_vectors(df, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == {0, 50, 100, 150, 200, 250}
    for q in (0, 150):  # of the rarer length, searched whole
        others = sorted((np.linalg.norm(vectors[q] - v), i) for i, v in enumerate(vectors) if len(v) == 5 and i != q)
        assert [found[q][k][0] for k in range(1, 11)] == [i for _, i in others[:10]]
    assert all(len(vectors[i]) == len(vectors[q]) for q in found for i, _ in found[q].values())


def test_clustered_vectors_are_found_in_few_lists():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(80, 32)) * 4
    vectors = centres[rng.integers(0, 80, 20000)] + rng.normal(size=(20000, 32))
    graph = nearest_vectors.CentroidGraph(vectors, 78)
    at, met = graph.search(vectors, nearest_vectors.JOIN_WIDTH)
    asked = vectors[::200]
    lists, far = graph.search(asked, nearest_vectors.READ_WIDTH)
    held, hits, read = at[:, 0], 0, 0
    for i, query in enumerate(asked):
        opened = lists[i][far[i] <= far[i, 0] * nearest_vectors.READ_RATIO]
        gap = np.linalg.norm(vectors - query, axis=1)
        near = np.argsort(gap)[1:11]
        hits += np.isin(held[near], opened).sum()
        read += np.isin(held, opened).sum()
    assert hits >= 0.9 * 10 * len(asked)
    assert read <= 0.1 * len(asked) * len(vectors)


def test_vectors_without_queries_near_them(spark):
    rng = np.random.default_rng(9)
    # The query lies in one of two clusters, so the lists of the other are read by nobody.
    vectors = np.vstack([rng.normal(size=(600, 8)), rng.normal(size=(4000, 8)) + 100])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_vectors(df, F.col("vec_id") == 4000).collect()
    assert len(found) == 10 and all(r.vec_id >= 600 for r in found)


def test_very_long_white_space_is_encoded():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY), "rb") as file:
        encoding = byte_pairs._encoding(file.read())
    for space in (" ", "\n", " \t"):
        for before, after in (("", ""), ("one", "two"), ("one ", "\x1c"), ("", "'s")):
            text = before + space * 20_001 + after  # short enough for the library, long enough for a cut
            assert byte_pairs.token_ids(encoding, text).tolist() == encoding.encode_ordinary(text)
    text = "one" + " " * 3_000_000 + "two"
    assert encoding.decode_bytes(byte_pairs.token_ids(encoding, text).tolist()) == text.encode()
