"""Quality rules: line frequency across documents, and repetition within one.

A line that stands in many otherwise different texts of one source is page furniture, not
prose, and is removed there.  What counts is its share of the source's texts, so neither
other sources nor the size of the corpus change the verdict.  Lines are compared by the hash of their lower-cased, trimmed form.  Copies
and near copies of a text share all their lines, which doesn't make those common: texts
count as different by their smallest hash of a five-word run, which near copies mostly
share.  A document that keeps too few of its words is rejected, as is one that fails the
base rules: fewer than 10 words, or over 20 % of its words in five-word runs that it
repeats.

Words are what ASCII white space separates.  A null or empty text has no words,
so it is rejected.  A null source is a source of its own.  Repeated rows get the same
verdict, and extra columns are kept, whatever their names.  Everything runs as built-in
column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.llm.tables import keep, let, read

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
RUN_WORDS = 5
#: A line is common in a source if so many different texts there hold it, and they are this
#: share of all different texts of the source.
COMMON_DOCUMENTS = 10
COMMON_SHARE = 0.02
#: They are also this share of its distinct texts; of near copies, about a seventh differ.
LEAST_DIFFERENT = 0.25
#: A document is depleted if less than this share of its words is left.
LEAST_LEFT = 0.3

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
_HAS_WORD = r"[^\x20\x09-\x0D]"


def words_of(text: Column) -> Column:
    """The words of a text; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _runs(words: Column) -> Column:
    """Hashes of all five-word runs; a shorter text is one run."""
    return F.when(F.size(words) <= RUN_WORDS, F.array(F.xxhash64(words))).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(words) - RUN_WORDS),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(RUN_WORDS)])))


def _repeated_words(runs: Column) -> Column:
    """How many words lie in runs of five that occur at least twice."""
    def covered(runs: Column) -> Column:
        by_hash = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = let(by_hash, lambda s: F.filter(
            s, lambda x, k: x["h"].eqNullSafe(F.get(s, k - 1)["h"])
            | x["h"].eqNullSafe(F.get(s, k + 1)["h"])))
        starts = F.sort_array(F.transform(repeats, lambda x: x["i"]))
        # Each run adds the words up to the next repeated run, five at most.
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(-RUN_WORDS).alias("last")),
            lambda a, i: F.struct((a["n"] + F.least(F.lit(RUN_WORDS), i - a["last"])).alias("n"),
                                  i.alias("last")), lambda a: a["n"])

    return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(covered(runs))


def _lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(_HAS_WORD))


def _line_hash(line: Column, source: str = "source") -> Column:
    """Hash of a line in its source."""
    return F.xxhash64(F.col(source).isNull(), source, F.lower(F.btrim(line)))


def _facts(documents: DataFrame) -> DataFrame:
    """Per row: its hash, its text's hash and mark, its distinct lines and its counts."""
    text = F.coalesce("text", F.lit(""))

    def without(characters: str) -> Column:
        return F.char_length(F.translate(text, characters, "")).cast("long")

    def of_words(words: Column) -> Column:
        return let(_runs(words), lambda runs: F.struct(
            F.size(words).cast("long").alias("n_words"), F.array_min(runs).alias("mark"),
            _repeated_words(runs).cast("long").alias("n_repeat_words")))

    return keep(
        documents.select(
            _row_hash().alias("row"), F.xxhash64("text").alias("text_hash"), "source",
            let(words_of(text), of_words).alias("w"), without(SPACES).alias("word_chars"),
            (F.char_length(text) - without(SYMBOLS)).alias("n_symbols"),
            let(_lines(text), lambda x: F.struct(
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                F.array_distinct(F.transform(x, lambda line: _line_hash(line))).alias("hashes"))).alias("l"))
        .select("row", "text_hash", "source", "w.mark", F.col("l.hashes").alias("lines"), F.struct(
            "w.n_words", "word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words").alias("counts")),
        "line-facts")


def _row_hash() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def common_lines(facts: DataFrame) -> DataFrame:
    """Hashes of the lines that many different texts of their source hold."""
    totals = facts.select("source", "mark").distinct().groupBy("source").agg(F.count("*").alias("total"))
    many = (facts.select("source", F.explode("lines").alias("common"), "mark", "text_hash").distinct()
            .groupBy("source", "common", "mark").agg(F.count("*").alias("texts"))
            .groupBy("source", "common").agg(F.count("*").alias("different"), F.sum("texts").alias("texts"))
            .filter((F.col("different") >= COMMON_DOCUMENTS)
                    & (F.col("different") >= F.col("texts") * LEAST_DIFFERENT)))
    return keep(many.join(totals, many["source"].eqNullSafe(totals["source"]))
                .filter(F.col("different") >= F.col("total") * COMMON_SHARE).select("common"), "common-lines")


def with_verdict(documents: DataFrame) -> DataFrame:
    """``row``, a struct of each document's columns, its ``text`` without common lines, and
    the struct ``quality``: counts of the whole text and the verdict."""
    facts = _facts(documents)
    found = (facts.select("row", "counts", F.explode_outer("lines").alias("line"))
             .join(common_lines(facts), F.col("line") == F.col("common"), "left")
             .groupBy(F.col("row").alias("row_hash"))
             .agg(F.first("counts").alias("counts"), F.collect_set("common").alias("common")))
    rows = documents.select(_row_hash().alias("row_hash"), F.struct("*").alias("row")).join(found, "row_hash")
    text = F.col("row.text")
    left = F.when(F.size("common") == 0, text).otherwise(F.array_join(F.filter(
        F.split(text, "\n"), lambda x: ~F.array_contains("common", _line_hash(x, "row.source"))), "\n"))
    rows = rows.select("row", "counts", "common", left.alias("text"))
    n_words = F.col("counts.n_words")
    n_common = F.when(F.size("common") == 0, 0).otherwise(n_words - F.size(words_of(F.col("text"))))
    failed = (n_words < MIN_WORDS) | (
        F.col("counts.n_repeat_words") * 100 > n_words * MAX_REPEATED_PERCENT)
    n_left = n_words - F.col("n_common_words")
    enough = (n_left >= MIN_WORDS) & (n_left >= n_words * LEAST_LEFT)
    return rows.withColumn("n_common_words", n_common.cast("long")).select("row", "text", F.struct(
        "counts.*", failed.alias("base_failed"), (~failed & enough).alias("kept"), "n_common_words").alias("quality"))


def line_quality(documents: DataFrame) -> DataFrame:
    """Counts, verdict and remaining text for every row of ``documents``.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, n_common_words (words in lines removed as common) and text.
    """
    return with_verdict(documents.select("doc_id", "source", "text")).select(
        "row.doc_id", "quality.*", "text")


def good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the rules keep, without their common lines.

    n_chars, where present, follows the remaining text.
    """
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return with_verdict(documents).filter("quality.kept").select(
        *[new.get(c, F.col("row").getField(c)).alias(c) for c in documents.columns])


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts, verdicts and remaining texts of the whole ``documents`` table."""
    return line_quality(read(spark, sf_dir, "documents"))
