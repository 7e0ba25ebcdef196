"""Main text of web pages by wrapper induction.

Pages of one host share a template.  Each page's tree is folded to an outline, in
which like siblings are one node, and aligned by simple tree matching with
the outline of one page of its host.  Over all distinct pages of the host, nodes whose
text never changes are template and nodes whose text varies are content slots.  Copies of
a page count once, so they don't turn its content into template.

The slots choose the content: it is the smallest container that holds nine tenths of
their text, or the article or main element around it.  All text in there counts, headings
and sentences that every page repeats included, and so do slots elsewhere.  Where only the
whole body holds that much, its parts without slots are template.  Menus, headers, footers, sidebars, notices,
adverts, forms, scripts, styles and reader comments are known by tag or name and never
count, even if they vary.  Only where a host has no template, or a page nothing in its
slots, does an article or main element tell the content, if the page has one.

Each block is one line, with character references decoded and white space as single
spaces.  Null and empty pages give an empty text.  Pages without a host, or whose
host has no other distinct page, have no template.  Repeated rows each give a row.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.llm import dom
from ridewise.llm.tables import keep, read

_FURNITURE_TAGS = frozenset(
    ("head nav header footer aside form button select input dialog noscript template iframe "
     "object svg canvas menu").split())
_FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|banner|promo\w*|sidebar|menu|nav\w*|header|footer|"
    r"breadcrumbs?|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|related|"
    r"comments?|disqus\w*|contentinfo|complementary|search)(?:$|[\s_-])")
_CONTAINERS = frozenset(["", "html", "body", "div", "td", "article", "main"])
_ARTICLES = frozenset(["article", "main"])
_OUTLINE = T.ArrayType(T.StructType().add("parent", T.IntegerType()).add("name", T.StringType())
                       .add("text", T.LongType()))
_ARROW_OUTLINE = pa.list_(pa.struct([("parent", pa.int32()), ("name", pa.string()),
                                     ("text", pa.int64())]))
_PLACES = T.ArrayType(T.StructType().add("place", T.IntegerType()).add("text", T.LongType()))


def _tree(outline: list[dict] | None) -> list[tuple[int, str]]:
    return [(n["parent"], n["name"]) for n in outline or []]


@F.arrow_udf(_OUTLINE)
def _outline(pages: pa.Array) -> pa.Array:
    return pa.array([[{"parent": p, "name": n, "text": t}
                      for p, n, t in dom.outline(dom.parse(page or "")[0])[0]]
                     for page in pages.to_pylist()], _ARROW_OUTLINE)


@F.arrow_udf(_PLACES)
def _aligned(outlines: pa.Array, references: pa.Array) -> pa.Array:
    """Texts of a page under the places of its host's reference."""
    rows = []
    for page, reference in zip(outlines.to_pylist(), references.to_pylist()):
        matched = dom.tree_matching(_tree(page), _tree(reference))
        rows.append([{"place": b, "text": page[a]["text"]} for a, b in matched.items()])
    return pa.array(rows, pa.list_(pa.struct([("place", pa.int32()), ("text", pa.int64())])))


def _content(nodes: list[dom.Node], runs: list[tuple[int, str]], slot: list[bool]) -> list[bool]:
    """Which elements lie in the region that the slots choose, or are slots."""
    held = [0] * len(nodes)
    for node, text in runs:
        if node >= 0 and slot[node]:
            held[node] += len(text.strip())
    for i in range(len(nodes) - 1, 0, -1):
        held[nodes[i].parent] += held[i]
    if not held[0]:
        return slot
    region = max(i for i, node in enumerate(nodes)
                 if node.tag in _CONTAINERS and 10 * held[i] >= 9 * held[0])
    up = region
    while up > 0:
        region = up if nodes[up].tag in _ARTICLES else region
        up = nodes[up].parent
    whole = nodes[region].tag in ("", "html", "body")
    inside = [region == 0]
    for i, node in enumerate(nodes[1:], 1):
        template = whole and node.tag in _CONTAINERS and not held[i]
        inside.append(i == region or (inside[node.parent] and not template))
    return [a or b for a, b in zip(inside, slot)]


def main_text(page: str, reference: list[tuple[int, str]], constant: set[int]) -> str:
    """One page's text, given its host's reference tree and the constant places in it."""
    nodes, runs = dom.parse(page)
    outline, place = dom.outline(nodes)
    matched = dom.tree_matching([n[:2] for n in outline], reference) if constant else {}
    furniture, article, slot = [False], [False], [0 not in constant]
    for i, node in enumerate(nodes[1:], 1):
        inside = article[node.parent]
        named = bool(node.names and node.tag not in ("html", "body")
                     and _FURNITURE_NAMES.search(node.names))
        furniture.append(furniture[node.parent] or named or (
            node.tag in _FURNITURE_TAGS and not (inside and node.tag == "header")))
        article.append(not furniture[i] and (inside or node.tag in _ARTICLES))
        slot.append(matched.get(place[i]) not in constant)
    plain = [not f for f in furniture]
    text = ""
    if constant:
        content = _content(nodes, runs, [p and s for p, s in zip(plain, slot)])
        text = dom.blocks(runs, [p and c for p, c in zip(plain, content)])
    if not text and any(article):
        text = dom.blocks(runs, [a and p for a, p in zip(article, plain)])
    return text or dom.blocks(runs, plain)


@F.arrow_udf(T.StringType())
def _main_text(pages: pa.Array, references: pa.Array, constants: pa.Array) -> pa.Array:
    return pa.array([main_text(page or "", _tree(reference), set(constant or ()))
                     for page, reference, constant in zip(
                         pages.to_pylist(), references.to_pylist(), constants.to_pylist())],
                    pa.string())


def _host(url: str):
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """One row per host: its reference outline and the places whose text never changes."""
    outlines = keep(pages.select(_host("url").alias("host"), _outline("html").alias("outline"))
                    .filter("host != ''")
                    .withColumn("page", F.xxhash64("outline")), "page-outlines")
    # Ties don't matter: equal hashes mean equal outlines.
    references = keep(outlines.groupBy("host").agg(
        F.min_by("outline", "page").alias("reference"), F.min("page").alias("one"),
        F.max("page").alias("other")).filter("one != other"), "page-references")
    constant = (outlines.join(references, "host")
                .select("host", "page", F.explode(_aligned("outline", "reference")).alias("n"))
                .groupBy("host", "n.place")
                .agg(F.min("n.text").alias("low"), F.max("n.text").alias("high"),
                     F.min("page").alias("one"), F.max("page").alias("other"))
                .filter("low = high and one != other")
                .groupBy("host").agg(F.collect_list("place").alias("constant")))
    return keep(references.select("host", "reference").join(constant, "host"), "page-wrappers")


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages``.

    Spark sends the wrappers to the pages where it finds them small enough, and
    else joins both by host.
    """
    wrappers = host_wrappers(pages).withColumnRenamed("host", "of")
    return (pages.select("page_id", "url", "html")
            .join(wrappers, _host("url") == F.col("of"), "left")
            .select("page_id", "url", _main_text("html", "reference", "constant").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def article_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return page_texts(read(spark, sf_dir, "pages"))
