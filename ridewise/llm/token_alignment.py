"""Links between the tokens of two tokenizers that read the same text.

Each tokenizer's tokens and the bytes they cover form a sparse matrix, kept as
compressed rows.  The product of one with the transpose of the other, row by row,
links tokens that overlap.  Runs of linked tokens are groups: between two groups, both
tokenizers end a token.  A second product, of token ids and groups with groups and
token ids, counts for each pair of ids how often the two share a group.

The first tokenizer is a byte-level one of the ``tokenizers`` library; it reads the text
after a space, as the second, a ``sentencepiece`` model, puts one there.  Special tokens
in a text are ordinary text.  A text that either tokenizer does not give back byte by
byte has no tokens, as have null and empty texts.

Long texts are aligned piece by piece.  A piece ends before a space, where both
tokenizers start a new token, so no group crosses it.  Repeated rows count as documents
of their own, an empty table gives no rows, and extra columns don't matter.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.llm.tables import keep, read
from ridewise.llm.token_ids import TokenIds, pieces, token_bytes

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
#: Characters that a worker aligns together, unless one piece is longer.
BATCH_CHARS = 262_144
#: Products of single numbers that are held at once, unless one row has more.
HELD_PRODUCTS = 2_000_000
#: A pair of ids is frequent with more than this share of all pairs of all documents, so
#: there are at most 500,000 frequent pairs.
FREQUENT_SHARE = 1 / 500_000
_ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
            "groups_sha256 string, pairs array<long>, times array<long>")


class Rows(NamedTuple):
    """A sparse matrix in compressed rows: where each row starts, its columns and values."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def summed(cls, keys: np.ndarray, values: np.ndarray | None, n_rows: int, width: int) -> Rows:
        """From keys row * width + column; values of equal keys, 1 by default, are added."""
        if values is None:
            keys, values = np.unique(keys, return_counts=True)
        elif len(keys):
            if (keys[1:] < keys[:-1]).any():
                order = np.argsort(keys)
                keys, values = keys[order], values[order]
            first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            keys, values = keys[first], np.add.reduceat(values, first)
        rows, columns = np.divmod(keys, width)
        return cls(np.searchsorted(rows, np.arange(n_rows + 1)), columns, values)

    def times(self, right: Rows, width: int) -> Rows:
        """The product with ``right``, which has ``width`` columns.

        Each row is the sum of the rows of ``right`` that its columns name (Gustavson).
        """
        n_rows = len(self.starts) - 1
        lengths = np.diff(right.starts)[self.columns]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        done, parts = 0, []
        while done < n_rows:
            held = ends[self.starts[done]] + HELD_PRODUCTS
            upto = max(done + 1, int(np.searchsorted(ends[self.starts], held, "right")) - 1)
            a, b = self.starts[done], self.starts[upto]
            length = lengths[a:b]
            near = np.repeat(right.starts[self.columns[a:b]] - ends[a:b], length) + np.arange(ends[a], ends[b])
            rows = np.repeat(np.arange(upto - done), np.diff(ends[self.starts[done:upto + 1]]))
            parts.append(Rows.summed(rows * width + right.columns[near],
                                     np.repeat(self.values[a:b], length) * right.values[near],
                                     upto - done, width))
            done = upto
        if len(parts) == 1:
            return parts[0]
        offsets = np.cumsum([0, *(p.starts[-1] for p in parts)])
        return Rows(np.concatenate([*(p.starts[:-1] + o for p, o in zip(parts, offsets)), offsets[-1:]]),
                    *(np.concatenate([*(p[i] for p in parts), np.empty(0, np.int64)]) for i in (1, 2)))


def token_groups(a_bytes: np.ndarray, b_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of both sides, from the tokens' lengths in bytes."""
    n = int(a_bytes.sum())
    one = np.ones(n, np.int64)
    a = Rows(np.concatenate(([0], np.cumsum(a_bytes))), np.arange(n), one)
    b_transposed = Rows(np.arange(n + 1), np.repeat(np.arange(len(b_bytes)), b_bytes), one)
    overlaps = a.times(b_transposed, len(b_bytes))
    first, last = overlaps.columns[overlaps.starts[:-1]], overlaps.columns[overlaps.starts[1:] - 1]
    group_a = np.concatenate(([0], np.cumsum(first[1:] > last[:-1])))
    group_b = np.empty(len(b_bytes), np.int64)
    group_b[overlaps.columns] = np.repeat(group_a, np.diff(overlaps.starts))
    return group_a, group_b


class _Document:
    """What is known of a document so far."""

    def __init__(self, doc_id: int | None):
        self.doc_id = doc_id
        self.lossless = True
        self.clear()

    def clear(self) -> None:
        self.n_a = self.n_b = self.n_groups = 0
        self.groups = None
        self.pairs: list[np.ndarray] = []
        self.times: list[np.ndarray] = []

    def add(self, groups: str) -> None:
        """Text of further groups, which ends with a semicolon."""
        if self.groups is None:
            self.groups = hashlib.sha256(groups[:-1].encode())
        else:
            self.groups.update((";" + groups[:-1]).encode())

    def row(self, number: int) -> dict:
        if not self.lossless:
            self.clear()
        pairs = np.concatenate([*self.pairs, np.empty(0, np.int64)])
        times = np.concatenate([*self.times, np.empty(0, np.int64)])
        if len(self.pairs) > 1:
            merged = Rows.summed(pairs, times, 1, int(pairs.max()) + 1)
            pairs, times = merged.columns, merged.values
        return {"row": number, "doc_id": self.doc_id, "n_a": self.n_a, "n_b": self.n_b,
                "n_groups": self.n_groups, "n_links": int(times.sum()),
                "groups_sha256": self.groups.hexdigest() if self.groups else "",
                "pairs": pairs, "times": times}


class Aligner:
    """Aligns texts in one worker."""

    def __init__(self, definition: str, model: bytes):
        self.a = TokenIds(definition, special_as_text=True)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        bytes_a = token_bytes(definition)
        size = self.b.get_piece_size()
        texts = [self.b.id_to_piece(i) for i in range(size)]
        if any("▁" in text.lstrip("▁") for text in texts):
            raise ValueError("pieces that hold a space after another character are not supported")
        self.bytes_b = [bytes([int(text[3:-1], 16)]) if self.b.is_byte(i) else
                        text.replace("▁", " ").encode() for i, text in enumerate(texts)]
        self.bytes_a = [bytes_a.get(i, b"") for i in range(max(bytes_a) + 1)]
        self.lengths_a = np.array([len(b) for b in self.bytes_a])
        self.lengths_b = np.array([len(b) for b in self.bytes_b])
        self.width_a, self.width_b = len(self.bytes_a), size
        ids = range(max(self.width_a, size))
        self.texts = [f"{i}{end}" for end in ",|;" for i in ids]

    def ids(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Token ids of both sides for a piece that starts with a space; none if a side
        loses bytes."""
        a, b = self.a.piece(text), self.b.encode(text[1:])
        for known, ids in ((self.bytes_a, a.tolist()), (self.bytes_b, b)):
            if b"".join([known[i] for i in ids]) != text.encode():
                return None
        return a.astype(np.int64), np.array(b, np.int64)

    def add(self, batch: list[tuple[_Document, str]]) -> None:
        """Aligns pieces of texts and adds what is found to their documents."""
        found = []
        for document, text in batch:
            if document.lossless:
                ids = self.ids(text)
                document.lossless = ids is not None
                if ids:
                    found.append((document, *ids))
        if not found:
            return
        n_a, n_b = (np.array([len(f[side]) for f in found]) for side in (1, 2))
        a, b = (np.concatenate([f[side] for f in found]) for side in (1, 2))
        group_a, group_b = token_groups(self.lengths_a[a], self.lengths_b[b])
        piece = np.repeat(np.arange(len(found)), n_a)
        n_groups = int(group_a[-1]) + 1

        # Ids of the first side in each piece, by groups; then groups by ids of the second side.
        named, row = np.unique(piece * self.width_a + a, return_inverse=True)
        left = Rows.summed(row * n_groups + group_a, None, len(named), n_groups)
        right = Rows.summed(group_b * self.width_b + b, None, n_groups, self.width_b)
        links = left.times(right, self.width_b)
        pairs = np.repeat(named % self.width_a, np.diff(links.starts)) * self.width_b + links.columns
        ends = links.starts[np.searchsorted(named, np.arange(len(found) + 1) * self.width_a)]

        last_a = np.concatenate((group_a[1:] != group_a[:-1], [True]))
        last_b = np.concatenate((group_b[1:] != group_b[:-1], [True]))
        size = len(self.texts) // 3
        text = np.empty(len(a) + len(b), np.int64)
        text[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + size * last_a
        text[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = b + 2 * size * last_b
        at_a, at_b = np.cumsum([0, *n_a]), np.cumsum([0, *n_b])
        texts = self.texts
        for i, (document, *_) in enumerate(found):
            document.n_a += int(n_a[i])
            document.n_b += int(n_b[i])
            document.n_groups += int(group_a[at_a[i + 1] - 1] - group_a[at_a[i]]) + 1
            document.add("".join([texts[t] for t in text[at_a[i] + at_b[i]:at_a[i + 1] + at_b[i + 1]].tolist()]))
            document.pairs.append(pairs[ends[i]:ends[i + 1]])
            document.times.append(links.values[ends[i]:ends[i + 1]])


@functools.lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def _batch(documents: list[_Document], numbers: list[int]) -> pa.RecordBatch:
    rows = [document.row(number) for document, number in zip(documents, numbers)]
    offsets = pa.array(np.cumsum([0, *(len(r["pairs"]) for r in rows)]), pa.int32())
    columns = {}
    for name, kind in (field.split() for field in _ALIGNED.split(", ")):
        values = [r[name] for r in rows]
        if kind.startswith("array"):
            flat = np.concatenate([*values, np.empty(0, np.int64)])
            columns[name] = pa.ListArray.from_arrays(offsets, pa.array(flat))
        else:
            columns[name] = pa.array(values, pa.string() if kind == "string" else pa.int64())
    return pa.RecordBatch.from_pydict(columns)


def aligned(documents: DataFrame, byte_level: str | None = None, pieces_model: str | None = None) -> DataFrame:
    """Tokens, groups and links of each row, and its linked pairs of ids with their counts.

    A pair is one number: the first side's id times the second vocabulary's size, plus the
    second side's id.  ``row`` is different in every row.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level or os.path.join(folder, BYTE_LEVEL), encoding="utf-8") as file:
        definition = file.read()
    with open(pieces_model or os.path.join(folder, PIECES), "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast((definition, file.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            rows = [_Document(doc_id) for doc_id in batch["doc_id"].to_pylist()]
            numbers = batch["row"].to_pylist()
            held, chars, done = [], 0, 0
            for i, text in enumerate(batch["text"]):
                text = text.as_py()
                for piece in pieces(" " + text) if text else ():
                    held.append((rows[i], piece))
                    chars += len(piece)
                    if chars >= BATCH_CHARS:
                        aligner.add(held)
                        held, chars = [], 0
                        yield _batch(rows[done:i], numbers[done:i])
                        rows[done:i] = [None] * (i - done)
                        done = i
            aligner.add(held)
            yield _batch(rows[done:], numbers[done:])

    return documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                            F.col("text").cast("string")).mapInArrow(align, _ALIGNED)


def with_pair_counts(found: DataFrame, width: int) -> DataFrame:
    """Adds n_best and count_sum to the rows of ``aligned``.

    A pair counts as often as rows hold it.  n_best counts a row's links whose pair is the
    most common one of its first id; count_sum adds the counts of all its links.  ``width``
    is the second vocabulary's size.
    """
    links = found.select("row", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times"))
    counts = keep(links.groupBy("pair").agg(F.count("*").alias("n")), "pair-counts")
    first = F.call_function("div", F.col("pair"), F.lit(width))
    best = counts.groupBy(first.alias("a")).agg(F.max("n").alias("most"))
    counts = keep(counts.withColumn("a", first).join(best, "a").select(
        "pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best")), "pair-ranks")
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") > total * FREQUENT_SHARE
    # Frequent pairs are few, whatever the corpus; the others are no hot keys.
    marked = links.join(F.broadcast(counts.filter(frequent)), "pair", "left")
    rare = marked.filter("n IS NULL").select("row", "pair", "times").join(counts.filter(~frequent), "pair")

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"),
                                       F.sum(F.col("times") * F.col("n")).alias("count_sum"))

    sums = summed(marked.filter("n IS NOT NULL")).unionByName(summed(rare)).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return found.join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])


def alignment_summary(documents: DataFrame) -> DataFrame:
    """Per document, its tokens, groups and links, and how common the links' pairs are."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECES)
    width = sentencepiece.SentencePieceProcessor(model_file=model).get_piece_size()
    return with_pair_counts(keep(aligned(documents), "aligned"), width).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links between two tokenizers over every whole text of ``documents``."""
    return alignment_summary(read(spark, sf_dir, "documents"))
