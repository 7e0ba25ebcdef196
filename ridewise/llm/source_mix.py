"""Mixing sources to target weights.

The words of each source, in document order, are packed into blocks of a fixed
length.  The mix is as long as all sources together and is dealt into output
shards.  Every source has a number of slots in the mix, from its target.  A
pseudorandom permutation scatters all slots over the shards: the counts per shard
are multinomial draws, held to the total of each source, so no source strays from
its target by more than a block.  A second permutation, per source and pass, maps
the source's slots to its blocks.  Blocks join slots by their index and are written by
shard and position; what the mix takes of each document is read from these rows.

Sources, in code-point order with null last, weigh 5, 2, 1 and so on in turn.
Targets stop at three times the source's size; the excess goes to the others by
weight.  Size counts what ASCII white space separates; null and empty texts have
size 0 and give nothing.  Repeated rows are packed as separate documents.
Everything runs as built-in column functions, and reruns give the same mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewise.llm.line_quality import words_of
from ridewise.llm.tables import keep, let, read

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 64
SHARD_BLOCKS = 8192
SEED = 20

_PERMUTATION_ROUNDS = 24
_SLOT_CHUNK = 4096


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """A keyed pseudorandom permutation of 0 .. size - 1.

    Each swap-or-not round pairs x with k - x (modulo size) and lets a hash of the
    larger of the two decide whether they trade places, which suits any size.
    """
    def step(x: Column, r: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(r, *key), size) - x, size)
        return F.when(F.xxhash64(r, F.greatest(x, other), *key) % 2 == 0, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_PERMUTATION_ROUNDS)), index, step)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """source, source_size and target, from one row per document with its size.

    Only the table of sources is ordered, never the documents.  In order of limit
    over weight, the sources at their limit come first; the rest share what these
    leave by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", "place")
    earlier = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("source_size") * MAX_REPEATS
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left_words = F.sum("source_size").over(everything) - F.coalesce(
        F.sum(limit).over(earlier), F.lit(0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(
        F.sum("weight").over(earlier), F.lit(0))
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(order) - 1)
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("place") % len(weights)))
        .withColumn("ratio", limit / F.col("weight"))
        .withColumn("level", left_words / left_weight)
        .withColumn("level", F.min(F.when(F.col("ratio") >= F.col("level"), F.struct("ratio", "place", "level")))
                    .over(everything)["level"])
        .select("source", "source_size",
                F.least(limit.cast("double"),
                        F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))).alias("target")))


def _packed(documents: DataFrame) -> DataFrame:
    """Adds ``start``: the words of the source before this document.

    Documents fall into about sqrt(rows) cells by a hash of their id; offsets are
    summed within cells and over the cells' totals, so no task orders a source.
    """
    cells = max(1, math.isqrt(documents.count()))
    rows = documents.withColumn("cell", F.pmod(F.xxhash64("doc_id", "size"), F.lit(cells)))
    totals = rows.groupBy("source", "cell").agg(F.sum("size").alias("total")).select(
        F.col("source").alias("of"), F.col("cell").alias("in"),
        F.coalesce(F.sum("total").over(Window.partitionBy("source").orderBy("cell").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    inside = Window.partitionBy("source", "cell").orderBy("doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    return (rows.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(totals, F.col("source").eqNullSafe(F.col("of"))
                  & (F.col("cell") == F.col("in")))
            .withColumn("start", F.col("start") + F.col("base"))
            .drop("cell", "of", "in", "base"))


def drawn_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """The mix itself: shard, position, source, turn and block of every slot.

    A source's slots take each of its blocks once per turn, the last turn some of them.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    # The last block may be short, so slots follow the mean length of a block.
    plan = (targets.filter("source_size > 0").withColumn("blocks", blocks)
            .withColumn("slots", F.round(F.col("target") * F.col("blocks")
                                         / F.col("source_size")).cast("long"))
            .withColumn("first", F.sum("slots").over(
                Window.orderBy(F.col("source").asc_nulls_last())) - F.col("slots"))
            .withColumn("all", F.sum("slots").over(Window.partitionBy(F.lit(1))))
            .filter("slots > 0"))
    chunks = plan.withColumn("chunk", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("slots") - 1, F.lit(_SLOT_CHUNK).cast("long"))))
    # A stated number of partitions: few rows come in, many go out.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = chunks.repartition(tasks, "source", "chunk").withColumn("slot", F.explode(F.sequence(
        "chunk", F.least(F.col("chunk") + _SLOT_CHUNK, F.col("slots")) - 1)))
    place = permuted(F.col("first") + F.col("slot"), F.col("all"), F.lit(seed))
    turn = F.floor(F.col("slot") / F.col("blocks"))
    block = permuted(F.col("slot") % F.col("blocks"), F.col("blocks"),
                     F.lit(seed), F.col("first"), turn)
    return (slots.withColumn("place", place)
            .select(F.floor(F.col("place") / SHARD_BLOCKS).alias("shard"),
                    (F.col("place") % SHARD_BLOCKS).alias("position"),
                    "source", turn.alias("turn"), block.alias("block")))


def mixed_blocks(packed: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The output shards: shard, position, source, turn, block and the pieces of documents in it.

    A piece names its document by where that starts in its source, with the words before
    the piece and in it.  Each shard is written by one task, in order of position; its
    length is fixed, so that task doesn't grow with the input.
    """
    end = F.col("start") + F.col("size")
    first = F.col("at") * block_words
    blocks = (packed.filter("size > 0").select("source", "start", "size")
              .withColumn("at", F.explode(F.sequence(
                  F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))))
              .groupBy(F.col("source").alias("of"), "at").agg(F.sort_array(F.collect_list(F.struct(
                  "start", (F.greatest("start", first) - F.col("start")).alias("skip"),
                  (F.least(end, first + block_words) - F.greatest("start", first)).alias("n")))).alias("pieces")))
    # Spark takes the few sources for the size of their slots and would broadcast these.
    slots = drawn_slots(targets, block_words).hint("merge")
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keep(slots.join(blocks, F.col("source").eqNullSafe(F.col("of")) & (F.col("at") == F.col("block")))
                .select("shard", "position", "source", "turn", "block", "pieces")
                .repartition(tasks, "shard").sortWithinPartitions("shard", "position"), "mix-shards")


def _pieces(blocks: DataFrame) -> DataFrame:
    """One row per piece of a document in the mix: source, start, turn, words before, words in it."""
    return blocks.select(F.col("source").alias("of"), "turn", F.explode("pieces").alias("piece")).select(
        "of", F.col("piece.start").alias("begin"), "turn", "piece.skip", "piece.n")


def _sized(documents: DataFrame) -> DataFrame:
    return documents.withColumn("size", F.size(words_of(F.col("text"))).cast("long"))


def mixed_sizes(documents: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """doc_id, size, source_size, target and taken (words in the mix) of every row."""
    sizes = keep(_sized(documents).select("doc_id", "source", "size"), "mix-sizes")
    targets = keep(source_targets(sizes), "mix-targets")
    packed = keep(_packed(sizes), "mix-packed")
    taken = _pieces(mixed_blocks(packed, targets, block_words)).groupBy("of", "begin").agg(
        F.sum("n").alias("taken"))
    whole = packed.join(taken, F.col("source").eqNullSafe(F.col("of"))
                        & (F.col("start") == F.col("begin")) & (F.col("size") > 0), "left").drop("of")
    named = targets.withColumnRenamed("source", "of")
    return whole.join(named, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target",
        F.coalesce("taken", F.lit(0).cast("long")).alias("taken"), "source")


def mixed_documents(documents: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mixed text, in the columns of ``documents``.

    A document that the mix takes r times at most gives r rows, the k-th with the
    words taken at least k times.  A text that is taken whole keeps its white space.
    """
    columns = documents.columns
    sized = _sized(documents.select("doc_id", "source", "text", F.struct("*").alias("document")))
    packed = keep(_packed(sized.drop("text")), "mix-texts")
    targets = keep(source_targets(packed.select("source", "size")), "mix-targets")
    pieces = _pieces(mixed_blocks(packed, targets, block_words)).groupBy("of", "begin", "turn").agg(
        F.sort_array(F.collect_list(F.struct("skip", "n"))).alias("pieces"))
    turns = packed.join(pieces, F.col("source").eqNullSafe(F.col("of"))
                        & (F.col("start") == F.col("begin")) & (F.col("size") > 0))
    kept = F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["n"])
    cut = let(words_of(F.col("document.text")), lambda w: F.array_join(F.flatten(F.transform(
        "pieces", lambda p: F.slice(w, (p["skip"] + 1).cast("int"), p["n"].cast("int")))), " "))
    text = F.when(kept == F.col("size"), F.col("document.text")).otherwise(cut)
    changed = {"text": F.col("mixed"), "n_chars": F.char_length("mixed").cast("long")}
    return turns.withColumn("mixed", text).select(*[
        changed.get(c, F.col("document")[c]).alias(c) for c in columns])


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the mix takes of every row of the whole ``documents`` table."""
    return mixed_sizes(read(spark, sf_dir, "documents"))
