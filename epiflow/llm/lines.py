"""Line dedup: delete repeated runs of lines, keeping the first copy.

Every line gets an ID from its text, and a document is the sequence of its
lines' IDs. Ranks of runs come from prefix doubling: the rank of 2n lines is made
of the ranks of its two halves, so equal ranks mean equal runs. Suffixes that
share a long enough prefix form an interval of the suffix array, and all carry
that prefix's rank; an interval of two or more suffixes is a repeated run, of
which all but the first copy go. Which interval comes before which is never
needed, so they are gathered by rank and not sorted, and a passage that very many
documents share is counted in every task before it is shuffled.

It is enough to look at the shortest run of ``LEAST_WORDS`` words from each line
on, and up to each line: a longer repeated run is exactly covered by those inside
it, whatever its length. Only DataFrame and SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from epiflow.llm.texts import set_aside
from epiflow.operators.layout import write_and_reread
from epiflow.sources.tables import read_table

LEAST_WORDS = 50
# Tells rows with one id but different texts apart.
DOC_KEY = "xxhash64(doc_id, text)"


def line_ids(docs: DataFrame) -> DataFrame:
    """One row per line that has a word: ``doc_id, doc_key, line`` (from 0), ``words`` (parted by ASCII white space) and its ID.

    The ID is a pair of independent 64-bit hashes, so that different lines never meet in practice.
    """
    lines = docs.select("doc_id", F.expr(DOC_KEY).alias("doc_key"), F.posexplode(F.split("text", "\n")).alias("line", "own"))
    spaced = F.col("own")
    for blank in "\t\v\f\r":
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    return lines.select(
        "doc_id",
        "doc_key",
        "line",
        F.size(F.array_remove(F.split(spaced, " "), "")).alias("words"),
        F.struct(F.xxhash64("own").alias("a"), F.xxhash64(F.lit(1), "own").alias("b")).alias("rank_0"),
    ).where("words > 0")


def run_ranks(lines: DataFrame, least_words: int) -> DataFrame:
    """The shortest runs of ``least_words`` words from and up to each line, with their ranks.

    Such a run has at most ``least_words`` lines, as each has a word. Its rank is
    made of the ranks of the two longest runs of 2^k lines at its ends, which
    together cover it. Columns: ``doc_id, doc_key, start, stop`` (lines, both
    included) and ``rank``.
    """
    in_order = Window.partitionBy("doc_id", "doc_key").orderBy("line")
    levels = range(least_words.bit_length())
    df = lines.withColumn("upto", F.sum("words").over(in_order)).withColumn("before", F.expr("upto - words"))
    for k in levels[1:]:
        half = F.lead(f"rank_{k - 1}", 2 ** (k - 1)).over(in_order)
        pair = [F.col(f"rank_{k - 1}"), half]
        df = df.withColumn(f"rank_{k}", F.struct(F.xxhash64(*pair).alias("a"), F.xxhash64(F.lit(1), *pair).alias("b")))
    begins = F.array(*(F.col(f"rank_{k}") for k in levels))
    ends = F.array(*(F.lag(f"rank_{k}", 2**k - 1).over(in_order) for k in levels))
    df = df.select("doc_id", "doc_key", "line", "words", "upto", "before", begins.alias("begins"), ends.alias("ends"))
    # Lines that begin within the next least_words words, and those that end within the last ones.
    onward = Window.partitionBy("doc_id", "doc_key").orderBy("before").rangeBetween(0, least_words - 1)
    upward = Window.partitionBy("doc_id", "doc_key").orderBy("upto").rangeBetween(1 - least_words, 0)

    def run(frame, start, stop, begins, ends):
        return F.struct(
            start.alias("start"),
            stop.alias("stop"),
            F.count("line").over(frame).alias("lines"),
            F.sum("words").over(frame).alias("words"),
            begins.alias("begins"),
            ends.alias("ends"),
        )

    line, begin, end = F.col("line"), F.col("begins"), F.col("ends")
    df = df.select(
        "doc_id",
        "doc_key",
        run(onward, line, F.last("line").over(onward), begin, F.last("ends").over(onward)).alias("on"),
        run(upward, F.first("line").over(upward), line, F.first("begins").over(upward), end).alias("up"),
    )
    level = "CAST(floor(log2(run.lines)) AS INT)"
    return (
        df.select("doc_id", "doc_key", F.explode(F.array("on", "up")).alias("run"))
        .where(f"run.words >= {least_words}")
        .selectExpr(
            "doc_id",
            "doc_key",
            "run.start",
            "run.stop",
            f"named_struct('lines', run.lines, 'begin', run.begins[{level}], 'end', run.ends[{level}]) AS rank",
        )
    )


def later_copies(runs: DataFrame) -> DataFrame:
    """Line spans to delete: every run but the first of its rank, joined where they overlap.

    First is the copy with the smallest ``doc_id`` (null before all), then the
    smallest line. Where a passage repeats so closely that a later copy begins inside
    the first one, only the lines after the first copy go, so that it stays whole.
    Columns: ``doc_id, doc_key, spans``.
    """
    place = F.struct("doc_id", "doc_key", "start", "stop")
    repeated = (
        runs.groupBy("rank").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").drop("last")
    )
    overlaps = "doc_id <=> first.doc_id AND doc_key = first.doc_key AND start <= first.stop"
    later = runs.join(repeated, "rank").where(place > F.col("first")).withColumn("start", F.expr(f"IF({overlaps}, first.stop + 1, start)"))
    in_order = Window.partitionBy("doc_id", "doc_key").orderBy("start", "stop")
    reach = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        later.select("doc_id", "doc_key", "start", "stop")
        .withColumn("opens", F.coalesce(F.col("start") > reach + 1, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("opens").over(in_order))
        .groupBy("doc_id", "doc_key", "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("doc_id", "doc_key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    )


def delete_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated runs deleted from ``text``, and ``deleted``, their line spans.

    Rows that repeat another row's id and text count as one document and are
    edited alike. A null text stays null. Other columns are kept as they are, but for
    one that is called ``deleted``, which is replaced.
    """
    docs, names = set_aside(docs.drop("deleted"), ("doc_id", "text"))
    runs = write_and_reread(docs.sparkSession, run_ranks(line_ids(docs), least_words), "line_runs")
    gone = later_copies(runs).select(F.col("doc_id").alias("gone_id"), F.col("doc_key").alias("gone_key"), "spans")
    kept = "filter(split(text, '\\n'), (l, i) -> NOT exists(spans, s -> i BETWEEN s.start AND s.stop))"
    columns = [F.expr(f"IF(spans IS NULL, text, array_join({kept}, '\\n'))").alias(c) if c == "text" else docs[c] for c in docs.columns]
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["gone_id"]) & (F.expr(DOC_KEY) == gone["gone_key"]), "left").select(
        *columns, F.coalesce("spans", F.expr("array()")).alias("deleted")
    ).withColumnsRenamed(names)


def dedup_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier place already has."""
    edited = delete_repeated_lines(read_table(spark, tables_dir, "documents"))
    return edited.select("doc_id", "text", "deleted", F.expr("size(deleted) > 0").alias("changed"))
