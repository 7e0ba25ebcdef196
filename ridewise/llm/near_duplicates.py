"""Near-duplicate documents by MinHash, confirmed on full shingle sets.

Words are what ASCII white space separates after A-Z is lower-cased.  A text's
set holds its distinct runs of five words, or the whole text as one run if it
has fewer words.  Two texts are linked when the sets' intersection is at least
0.75 of their union, and linked texts form groups.

1. Texts with equal sets collapse into one class, so exact copies never make
   pairs.
2. Each class is sketched by one-permutation hashing: one hash per shingle,
   whose top bits choose a bin and whose minimum per bin is kept.  An empty bin
   borrows from the first filled bin of its own pseudorandom order (optimal
   densification).  Bands of four bins are the buckets.
3. Each bucket sends one edge from each member to its hub, the member that
   shares most buckets, so a bucket of n classes makes n - 1 pairs.
4. Links that a star cannot show run between members of one bucket that are
   still in different groups.  Those are paired as well, but only where two upper
   bounds on their similarity allow a link: one from the shingles that occur in
   any other unsettled class, one from comparing parity bitmaps of the sets.

A link of similarity 0.75 shares a bucket with probability above 0.99999.
Null, empty and blank texts have an empty set and stay alone.  Rows that repeat
a doc_id get a result each.  Extra columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.llm.components import connected_components
from ridewise.llm.tables import keep, read, unused

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BINS = 128
BAND_BINS = 4
PARITY_WORDS = 16

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BIN_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
_BIN_STARTS = np.arange(BINS, dtype=np.uint64) << _BIN_SHIFT
#: For each bin, the order in which it looks for a filled one.
_PROBES = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)

_SKETCH = (T.StructType().add("n", T.LongType()).add("set_a", T.LongType())
           .add("set_b", T.LongType()).add("bands", T.ArrayType(T.LongType())))
_FULL_SET = (T.StructType().add("set_a", T.LongType()).add("set_b", T.LongType())
             .add("shingles", T.ArrayType(T.LongType())).add("parity", T.ArrayType(T.LongType())))


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _MULTIPLIER
    h = (h ^ (h >> np.uint64(29))) * _MULTIPLIER
    return h ^ (h >> np.uint64(32))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingle_hashes(text: str | None, known: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    span = min(SHINGLE_WORDS, len(h))
    out = np.full(len(h) - span + 1, span, np.uint64)
    for i in range(span):
        out = _mix(out + h[i:len(h) - span + 1 + i])
    return np.unique(out)


def bands(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of the densified one-permutation sketch."""
    at = np.searchsorted(shingles, _BIN_STARTS)
    filled = np.diff(np.append(at, len(shingles))) > 0
    source = np.where(filled, np.arange(BINS), 0)
    empty = np.flatnonzero(~filled)
    order = _PROBES[empty]
    source[empty] = order[np.arange(len(empty)), filled[order].argmax(axis=1)]
    minima = shingles[at[source]].reshape(-1, BAND_BINS)
    key = np.arange(len(minima), dtype=np.uint64)
    for i in range(BAND_BINS):
        key = _mix(key + minima[:, i])
    return key


def parity(shingles: np.ndarray) -> np.ndarray:
    """A bitmap that holds, per bit, whether an odd number of shingles falls on it.

    Shingles common to two sets cancel out, so the bitmaps of two sets differ in at
    most as many bits as the sets have shingles that are not common.
    """
    bit = (shingles & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64)
    odd = np.bincount(bit, minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _fingerprint(shingles: np.ndarray) -> tuple[int, int]:
    raw = shingles.tobytes()
    return xxhash.xxh64_intdigest(raw) - 2**63, xxhash.xxh64_intdigest(raw, seed=1) - 2**63


def _signed_lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    values = np.concatenate([*arrays, np.empty(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


@F.arrow_udf(_SKETCH)
def _sketch(texts: pa.Array) -> pa.Array:
    known, n, a, b, keys = _WordHashes(), [], [], [], []
    for text in texts:
        shingles = shingle_hashes(text.as_py(), known)
        set_a, set_b = _fingerprint(shingles)
        n.append(len(shingles))
        a.append(set_a)
        b.append(set_b)
        keys.append(bands(shingles) if len(shingles) else shingles)
    return pa.StructArray.from_arrays(
        [pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
         _signed_lists(keys)], ["n", "set_a", "set_b", "bands"])


@F.arrow_udf(_FULL_SET)
def _full_set(texts: pa.Array) -> pa.Array:
    known = _WordHashes()
    sets = [shingle_hashes(text.as_py(), known) for text in texts]
    a, b = zip(*map(_fingerprint, sets)) if sets else ((), ())
    return pa.StructArray.from_arrays(
        [pa.array(a, pa.int64()), pa.array(b, pa.int64()), _signed_lists(sets),
         _signed_lists([parity(s) for s in sets])], ["set_a", "set_b", "shingles", "parity"])


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - both
    return (pairs.join(left, "a").join(right, "b")
            .filter(both * 100 >= union * SIMILARITY_PERCENT).select("a", "b"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of ``documents``.

    Then follow text_hash and group, a key of the group (null without words).

    component_id is the smallest doc_id of the row's group, and kept is true
    for the row that carries it.  Null ids never name a group unless it has no
    other; such a row is then kept.
    """
    sketched = keep(documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                     _sketch("text").alias("s"))
                    .select("doc_id", "text_hash", "s.*"), "sketches")
    rows = sketched.select("doc_id", "text_hash", "n", "set_a", "set_b")
    classes = keep(
        sketched.filter("n > 0").groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("first_id"), F.min("n").alias("n"),
             F.first("bands").alias("bands"))
        .withColumn("node", F.xxhash64("set_a", "set_b")), "classes")

    members = classes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members = keep(members.join(shared, "bucket"), "buckets")
    central = members.groupBy("node").agg(F.sum("size").alias("weight"))
    weighed = members.join(central, "node").select("bucket", "node", "weight")
    hubs = weighed.groupBy("bucket").agg(
        F.max(F.struct("weight", "node"))["node"].alias("hub"))
    stars = (members.join(hubs, "bucket").filter("node != hub")
             .select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct())

    # One text of each class that shares a bucket, found by the class's smallest
    # id; rows that repeat the id with another text fall out by their set.
    wanted = central.select("node").join(classes.select("node", "first_id"), "node")
    sets = keep(
        documents.select("doc_id", "text")
        .join(wanted.select("first_id").distinct(),
              F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
        .select(_full_set("text").alias("s"))
        .select(F.xxhash64("s.set_a", "s.set_b").alias("node"), "s.shingles", "s.parity")
        .join(central.select("node"), "node", "left_semi")
        .dropDuplicates(["node"]), "sets")

    links = keep(_linked(stars, sets), "star-links")
    rest = _unsettled_pairs(members.select("bucket", "node"),
                            connected_components(links), sets)
    links = links.unionByName(_linked(rest, sets))
    groups = connected_components(links)

    grouped = (classes.select("set_a", "set_b", "node", "first_id")
               .join(groups, "node", "left")
               .withColumn("group", F.coalesce("component", "node")))
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "group").select(
        "set_a", "set_b", "component_id", "group")
    return (rows.join(named, ["set_a", "set_b"], "left")
            .withColumn("component_id", F.when(F.col("n") == 0, F.col("doc_id"))
                        .otherwise(F.col("component_id")))
            .select("doc_id", F.col("n").alias("n_shingles"), "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
                    "text_hash", "group"))


def one_of_each(documents: DataFrame) -> DataFrame:
    """One row of ``documents`` for each group, and every text without words."""
    text, doc, chosen_text = (unused(documents, name) for name in ("text_hash", "chosen_id", "chosen_text"))
    found = near_duplicates(documents.select("doc_id", "text")).filter("kept")
    chosen = (found.filter("group is not null").groupBy("group")
              .agg(F.min(F.struct("doc_id", "text_hash")).alias("row")).select("row.*")
              .unionByName(found.filter("group is null").select("doc_id", "text_hash"))
              .distinct().select(F.col("doc_id").alias(doc), F.col("text_hash").alias(chosen_text)))
    columns = documents.columns
    return (documents.withColumn(text, F.xxhash64("text"))
            .join(chosen, F.col("doc_id").eqNullSafe(F.col(doc))
                  & (F.col(text) == F.col(chosen_text)), "left_semi")
            .dropDuplicates(["doc_id", text]).select(*columns))


def _unsettled_pairs(members: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of one bucket, in different groups, that may still be similar.

    A shingle found in no other unsettled class can't be part of a common set.
    With s shared shingles in the poorer class, two sets of sizes m and n have
    a similarity of at most s / (m + n - s).  Two sets whose parity bitmaps differ in
    d bits have at least d shingles that are not common, hence a similarity of at most
    (m + n - d) / (m + n + d).  The largest group of a bucket meets the others there
    but never itself.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    placed = members.join(groups.join(sizes, "component"), "node", "left").withColumn(
        "group", F.struct(F.coalesce("size", F.lit(1)).alias("size"),
                          F.coalesce("component", "node").alias("id")))
    mixed = (placed.groupBy("bucket")
             .agg(F.min("group").alias("low"), F.max("group").alias("high"))
             .filter("low != high").select("bucket"))
    placed = keep(placed.join(mixed, "bucket").select("bucket", "node", "group"), "mixed")
    loose = (sets.join(placed.select("node").distinct(), "node")
             .select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("x")))
    common = loose.groupBy("x").agg(F.count("*").alias("c")).filter("c > 1").select("x")
    shared = loose.join(common, "x").groupBy("node", "n").agg(F.count("*").alias("s"))

    def reaches(s, total):
        return s * 100 >= (total - s) * SIMILARITY_PERCENT

    rows = placed.join(shared.join(sets.select("node", "parity"), "node"), "node")
    least = rows.groupBy("bucket").agg(F.min("n").alias("least"))
    rows = (rows.join(least, "bucket")
            .filter(reaches(F.col("s"), F.col("n") + F.col("least"))).drop("least"))
    still = (rows.groupBy("bucket")
             .agg(F.min("group").alias("low"), F.max("group").alias("largest"))
             .filter("low != largest").select("bucket", "largest"))
    rows = keep(rows.join(still, "bucket"), "unsettled")
    left, right = rows.filter("group != largest").alias("l"), rows.alias("r")
    total = F.col("l.n") + F.col("r.n")
    differ = sum(F.bit_count(F.col("l.parity")[i].bitwiseXOR(F.col("r.parity")[i]))
                 for i in range(PARITY_WORDS))
    return (left.join(right, (F.col("l.bucket") == F.col("r.bucket"))
                      & (F.col("l.group") < F.col("r.group"))
                      & reaches(F.least("l.s", "r.s"), total)
                      & ((total - differ) * 100 >= (total + differ) * SIMILARITY_PERCENT))
            .select(F.col("l.node").alias("a"), F.col("r.node").alias("b")).distinct())


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read(spark, sf_dir, "documents"))
