"""Token counts by the whole-token shortcut.

Most pre-tokens of a text are tokens of the vocabulary.  The driver proves once
which vocabulary strings encode alone as one token; texts are then split into
pre-tokens, those strings count as one, and only the rest is merged by the
tokenizer, once per distinct pre-token.

The count is the tokenizer's own for the whole text, without added special tokens;
a special token's string inside the text counts as that token.  Null counts as empty.
A text with a character that the two libraries' Unicode tables class differently
goes to the tokenizer whole.
"""

from __future__ import annotations

import functools
import os

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ridewise.llm.tables import read

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
_PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pre-tokens that a worker remembers at once; more are merged anew.
_REMEMBERED = 500_000


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """Vocabulary strings that are one pre-token and encode alone as one token."""
    strings = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())],
                                     skip_special_tokens=True)
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return [s for s, e in zip(strings, encoded)
            if len(e.ids) == 1 and _PRE_TOKENS.findall(s) == [s]]


def disputed_characters(tokenizer: Tokenizer) -> str:
    """Ranges, for a character class, of characters that the pattern splits unlike
    the tokenizer.  Those beyond U+FFFF count as such untested."""
    found: list[int] = []
    for first in range(0, 0x10000, 0x1000):
        points = [c for c in range(first, first + 0x1000) if not 0xD800 <= c < 0xE000]
        text = "".join(f"a{chr(c)}1{chr(c)} {chr(c)}!" for c in points)
        ours = {m.start() for m in _PRE_TOKENS.finditer(text)}
        theirs = {at for _, (at, _) in tokenizer.pre_tokenizer.pre_tokenize_str(text)}
        found += sorted({points[i // 7] for i in ours ^ theirs})
    ranges: list[list[int]] = []
    for c in found:
        if ranges and ranges[-1][1] == c - 1:
            ranges[-1][1] = c
        else:
            ranges.append([c, c])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in [*ranges, [0x10000, 0x10FFFF]])


class _Counter:
    """Counts texts in one worker."""

    def __init__(self, definition: str, whole: tuple[str, ...], disputed: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.whole = dict.fromkeys(whole, 1)
        self.known = dict(self.whole)
        self.disputed = regex.compile(f"[{disputed}]")
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def merged(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def count(self, text: str) -> int:
        if not text.isascii() and self.disputed.search(text):
            return self.merged(text)
        parts = self.special.split(text) if self.special else [text]
        total = len(parts) - 1
        for part in parts:
            pieces = _PRE_TOKENS.findall(part)
            try:
                total += sum(map(self.known.__getitem__, pieces))
            except KeyError:
                if len(self.known) > _REMEMBERED:
                    self.known = dict(self.whole)
                for piece in {p for p in pieces if p not in self.known}:
                    self.known[piece] = self.merged(piece)
                total += sum(map(self.known.__getitem__, pieces))
        return total


@functools.lru_cache(maxsize=1)
def _counter(definition: str, whole: tuple[str, ...], disputed: str) -> _Counter:
    return _Counter(definition, whole, disputed)


@functools.lru_cache(maxsize=2)
def _proven(path: str) -> tuple[str, tuple[str, ...], str]:
    tokenizer = Tokenizer.from_file(path)
    return tokenizer.to_str(), tuple(whole_tokens(tokenizer)), disputed_characters(tokenizer)


def token_counter(spark: SparkSession, path: str | None = None):
    """A column function that counts a text's tokens, for a tokenizer's JSON file.

    It serves byte-level tokenizers that split texts by the pattern above.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    proven = spark.sparkContext.broadcast(_proven(path))

    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(*proven.value)
        return pa.array([counter.count(t or "") for t in texts.to_pylist()], pa.int64())

    return count


def counted(documents: DataFrame, n_tokens: Column, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every row."""
    return documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every whole text of ``documents``."""
    return counted(read(spark, sf_dir, "documents"), token_counter(spark)("text"))
