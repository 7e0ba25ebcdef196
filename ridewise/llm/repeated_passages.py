"""Passages that repeat across documents, removed by sliding spans of sentences.

Texts are cut into pieces after each sentence and, in long sentences, at word boundaries
in between.  A sentence ends at a full stop, question or exclamation mark before white
space, or at a line break.  Where 8 word boundaries in a row hold no such end, the one
with the smallest hash of the two words around it is a cut.  So texts that share words are
cut at the same places, however long their sentences are and wherever the shared part
begins.

Every piece opens a span of consecutive pieces that ends as soon as it holds 25 words,
and closes one that begins as late as holds 25.  A repeated passage of 50 words thus
holds a whole span, and is covered up to the outermost cuts in it.  Spans are hashed
without regard to case and spacing and joined globally.  The document with the smallest
doc_id keeps a span where it first has it; the pieces of all others are removed.  Only
hashes and ids are shuffled: a document finds its own spans again.

A text that another one repeats whole is emptied in the later one.  Null and empty
texts, and those under 25 words, stay as they are.  Rows with the same doc_id are one
document, the last one if that is null, and keep what they share with each other.  Extra
columns are kept, whatever their names.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.llm.tables import keep, read

SPAN_WORDS = 25
#: Of so many word boundaries in a row, one at least is a cut.
CUT_WINDOW = 8
_WORD = re.compile(r"\S+")
_NO_ID = 2**63 - 1
_EVEN = 2**64 - 2
_NO_CUT = np.uint64(2**64 - 1)
#: Factor of the hash of word sequences; being odd, it has an inverse among 64-bit numbers.
_FACTOR = 6364136223846793005
_SPANS = T.StructType().add("hashes", T.ArrayType(T.LongType())).add("repeats_itself", T.BooleanType())


@lru_cache(1 << 18)
def _word(word: str) -> int:
    """Hash of a word; its lowest bit tells whether a sentence ends with it."""
    return xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass")) & _EVEN | (word[-1] in ".!?")


@lru_cache(maxsize=64)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse."""
    both = []
    for base in (_FACTOR, pow(_FACTOR, -1, 2**64)):
        factors = np.full(n, base, np.uint64)
        factors[0] = 1
        both.append(np.cumprod(factors, dtype=np.uint64))
    return tuple(both)


def _hashes_and_cuts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and the words that a piece starts with, their number at the end.

    Between equal words there is no cut, so one word repeated stays whole.
    """
    text = text.lower()
    words = text.split()
    n = len(words)
    hashes = np.fromiter(map(_word, words), np.uint64, n)
    if n < 2:
        return hashes, np.arange(n + 1)
    before, after = hashes[:-1], hashes[1:]
    ends = (before & np.uint64(1)).astype(bool)
    if "\n" in text:
        line_ends = np.cumsum([len(line.split()) for line in text.split("\n")]) - 1
        ends[line_ends[(line_ends >= 0) & (line_ends < n - 1)]] = True
    mixed = (before * np.uint64(0x9E3779B97F4A7C15)) ^ after
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed[before == after] = _NO_CUT
    mixed[ends] = 0
    if n > CUT_WINDOW:
        windows = np.lib.stride_tricks.sliding_window_view(mixed, CUT_WINDOW)
        chosen = windows.argmin(axis=1) + np.arange(len(windows))
        ends[chosen[before[chosen] != after[chosen]]] = True
    return hashes, np.concatenate(([0], np.flatnonzero(ends) + 1, [n]))


def spans(text: str, least: int = SPAN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and end of every span, in the order of their first words."""
    hashes, cuts = _hashes_and_cuts(text)
    n = len(hashes)
    if n < least:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    opening = cuts[:np.searchsorted(cuts, n - least, "right")]
    closing = cuts[np.searchsorted(cuts, least):]
    first = np.concatenate((opening, cuts[np.searchsorted(cuts, closing - least, "right") - 1]))
    end = np.concatenate((cuts[np.searchsorted(cuts, opening + least)], closing))
    first, end = np.divmod(np.unique(first * (n + 1) + end), n + 1)
    powers, inverse = _powers(1 << (n - 1).bit_length())
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers[:n], dtype=np.uint64)))
    found = (sums[end] - sums[first]) * inverse[first]
    return (found ^ (found >> np.uint64(32))).view(np.int64), first, end


def pieces(text: str) -> list[str]:
    """The text cut after each sentence and in between; joined, they give the text back."""
    starts = [0, *(m.start() for m in _WORD.finditer(text))][1:]
    _, cuts = _hashes_and_cuts(text)
    inner = [starts[c] for c in cuts[1:-1].tolist()]
    return [text[a:b] for a, b in zip([0, *inner], [*inner, len(text)])]


def without_spans(text: str, repeated: np.ndarray) -> str:
    """The text without the spans of these hashes, and without those that it has before."""
    hashes, first, end = spans(text)
    _, earliest = np.unique(hashes, return_index=True)
    gone = np.ones(len(hashes), bool)
    gone[earliest] = False
    gone |= np.isin(hashes, repeated)
    if not gone.any():
        return text
    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    starts[0] = 0
    left, at = [], 0
    for a, b in zip(first[gone].tolist(), end[gone].tolist()):
        if a > at:
            left.append(text[starts[at]:starts[a]])
        at = max(at, b)
    return "".join([*left, text[starts[at]:]])


@F.arrow_udf(_SPANS)
def _spans(texts: pa.Array) -> pa.Array:
    found, repeats_itself = [], []
    for text in texts:
        hashes, *_ = spans(text.as_py() or "")
        distinct = np.unique(hashes)
        found.append(distinct)
        repeats_itself.append(len(distinct) < len(hashes))
    offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found))), pa.array(repeats_itself)],
        ["hashes", "repeats_itself"])


@F.arrow_udf(T.StringType())
def _without(texts: pa.Array, repeated: pa.Array) -> pa.Array:
    return pa.array([text.as_py() if hashes.values is None or not text.is_valid
                     else without_spans(text.as_py(), hashes.values.to_numpy())
                     for text, hashes in zip(texts, repeated)], pa.string())


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` without repeated passages, and n_removed_chars added."""
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))
    found = keep(documents.select(doc.alias("doc"), _spans("text").alias("s")).select("doc", "s.*"), "spans")
    spans_of = found.select("doc", F.explode("hashes").alias("hash"))
    firsts = keep(spans_of.groupBy("hash").agg(F.min("doc").alias("kept"), F.max("doc").alias("latest"))
                  .filter("kept != latest").select("hash", "kept"), "repeated-spans")
    foreign = spans_of.join(firsts, "hash").filter("doc != kept").select("doc", "hash")
    own = found.filter("repeats_itself").select("doc", F.lit(None).cast("long").alias("hash"))
    repeated = foreign.unionByName(own).groupBy("doc").agg(F.collect_set("hash").alias("hashes"))
    # Columns of the result are named by place, so none of a document can clash.
    row = documents.select(doc.alias("doc"), F.struct("*").alias("row"))
    rows = row.join(repeated, "doc", "left").select(
        "row", _without(F.col("row.text"), F.col("hashes")).alias("left"))
    removed = F.coalesce(F.char_length("row.text") - F.char_length("left"), F.lit(0)).cast("long")
    new = {"text": F.col("left"), "n_chars": F.char_length("left").cast("long")}
    return rows.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in documents.columns
                         if c != "n_removed_chars"], removed.alias("n_removed_chars"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole ``documents`` table without passages that an earlier document has."""
    return without_repeated_passages(read(spark, sf_dir, "documents")).select(
        "doc_id", "text", "n_removed_chars")
