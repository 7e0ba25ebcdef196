"""Byte-level BPE encoding and decoding.

A text of one chunk is encoded as it is.  A longer one is cut into overlapping
chunks that are spread over the cluster and split into pre-tokens there.  Splitting
depends only on what follows a boundary, so where two neighbours agree on one, they
agree on all later ones: that boundary becomes the stitch.  The pieces between
stitches are encoded in parallel and their tokens joined in order.  A text whose
chunks never agree, such as one endless word, is encoded in one piece.

Null and empty texts have no tokens.  Decoding joins the tokens' raw bytes, which
gives the text's UTF-8 bytes back.  Repeated rows and extra columns are kept.
"""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.llm.tables import keep, read

#: How the vocabulary's training split texts into pre-tokens.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CHUNK_CHARS = 32768
OVERLAP_CHARS = 4096
#: The pattern looks no further than this past a boundary.
_LOOKAHEAD = 4
_IDS = T.ArrayType(T.IntegerType())
_LONG_SPACE = regex.compile(r"[^\S\x1c-\x1f]{20000,}")


@functools.lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
        base64.b64decode(token): int(rank) for token, rank in pairs})


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a whole text.

    The library's splitter gives up on very long white space, so that is cut out here as
    the pattern would: all of it, but for a last character before a word.
    """
    found, start = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        found.append(encoding.encode_to_numpy(text[start:run.start()], disallowed_special=()))
        found.append(np.array(encoding._encode_single_piece(text[run.start():end]), np.uint32))
        start = end
    found.append(encoding.encode_to_numpy(text[start:], disallowed_special=()))
    return np.concatenate(found)


def boundaries(text: str) -> list[int]:
    """Where pre-tokens start with a space or line break after another character.

    Other boundaries can't be stitches: white space that ends a piece would split
    differently there, and on rare letters the Unicode tables of the two libraries
    disagree.
    """
    starts = (m.start() for m in regex.finditer(PATTERN, text))
    return [i for i in starts if i and text[i] in " \n" and not text[i - 1].isspace()]


class BytePairs:
    """One vocabulary, read on the driver and shared with the executors."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
        with open(path, "rb") as file:
            ranks = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf(_IDS)
        def encode(texts: pa.Array) -> pa.Array:
            encoding = _encoding(ranks.value)
            ids = [token_ids(encoding, t.as_py() or "") for t in texts]
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            values = np.concatenate([*ids, np.empty(0, np.uint32)]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))

        @F.arrow_udf(T.BinaryType())
        def decode(ids: pa.Array) -> pa.Array:
            encoding = _encoding(ranks.value)
            return pa.array([encoding.decode_bytes(x.values.to_numpy().tolist())
                             if x.is_valid else b"" for x in ids], pa.binary())

        # Spark would otherwise encode once for the tokens and again for decoding them.
        self._encode, self.decode = encode.asNondeterministic(), decode

    def encode(self, documents: DataFrame, chunk: int = CHUNK_CHARS,
               overlap: int = OVERLAP_CHARS) -> DataFrame:
        """``documents`` with token_ids, the tokens of the whole text.

        A column of that name is replaced.
        """
        documents = documents.drop("token_ids")
        n = F.coalesce(F.char_length("text"), F.lit(0))
        short = documents.filter(n <= chunk).withColumn("token_ids", self._encode("text"))
        long = keep(documents.filter(n > chunk).select(
            F.struct(*documents.columns).alias("document"),
            F.monotonically_increasing_id().alias("row")), "long-texts")
        stitched = self._stitched(long.select("row", "document.text"), chunk, overlap)
        whole = self._encode(F.when(F.col("ids").isNull(), F.col("document.text")))
        joined = long.join(stitched, "row", "left").withColumn(
            "token_ids", F.coalesce("ids", whole))
        return short.unionByName(joined.select("document.*", "token_ids"))

    def _stitched(self, long: DataFrame, chunk: int, overlap: int) -> DataFrame:
        """row and ids of the texts whose chunks all resynchronise."""
        last = F.call_function("div", F.char_length("text") - 1, F.lit(chunk)).cast("int")
        pieces = (long.select("row", F.posexplode(F.transform(
            F.sequence(F.lit(0), last),
            lambda i: F.substr("text", i * chunk + 1, F.lit(chunk + overlap)))).alias("at", "piece"))
            .repartition("row", "at").withColumn("edges", _edges(chunk)("piece")))
        order = Window.partitionBy("row").orderBy("at")
        stitch = F.when(F.col("at") == 0, 0).otherwise(F.array_min(F.array_intersect(
            "edges.head", F.lag("edges.tail").over(order))))
        pieces = (pieces.withColumn("start", stitch)
                  .withColumn("end", F.lead("start").over(order) + chunk)
                  .withColumn("lost", F.max(F.col("start").isNull()).over(Window.partitionBy("row")))
                  .filter("not lost"))
        end = F.coalesce("end", F.char_length("piece"))
        ids = self._encode(F.substr("piece", F.col("start") + 1, end - F.col("start")))
        return (pieces.select("row", "at", ids.alias("ids")).groupBy("row")
                .agg(F.sort_array(F.collect_list(F.struct("at", "ids"))).alias("parts"))
                .select("row", F.flatten("parts.ids").alias("ids")))


def _edges(chunk: int):
    """Boundaries in a chunk's own first part and in its overlap with the next,
    both counted from where the part begins."""
    @F.arrow_udf(T.StructType().add("head", _IDS).add("tail", _IDS))
    def edges(pieces: pa.Array) -> pa.Array:
        found = [(boundaries(text), len(text) - _LOOKAHEAD) for text in pieces.to_pylist()]
        return pa.array([{"head": [i for i in at if i < chunk],
                          "tail": [i - chunk for i in at if chunk <= i <= end]}
                         for at, end in found],
                        pa.struct([("head", pa.list_(pa.int32())), ("tail", pa.list_(pa.int32()))]))
    return edges


def token_digests(documents: DataFrame, pairs: BytePairs) -> DataFrame:
    """doc_id, n_tokens, and digests of the token ids and of the decoded bytes."""
    encoded = pairs.encode(documents.select("doc_id", "text")).drop("text")
    return encoded.select("doc_id", "token_ids", pairs.decode("token_ids").alias("bytes")).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every whole text of ``documents``, encoded and decoded again."""
    return token_digests(read(spark, sf_dir, "documents"), BytePairs(spark))
