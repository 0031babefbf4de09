"""Mix sources to target weights by Poisson replication.

Each source has a repetition rate: its target share of the text over the share
it has. A document's number of copies is drawn from a Poisson distribution of
that mean by inverting the distribution at a hash of the document, so the same
documents, weights and seed give the same mixture on any cluster. The copies are
then dealt out and sorted by a second hash, which shuffles them globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.texts import set_aside
from epiflow.operators.joins import broadcast_if_small
from epiflow.sources.tables import read_table

SEED = 20
# A larger mean is drawn as a sum of Poisson draws of at most this mean, which
# has the same distribution and keeps exp(-mean) far from underflow. Beyond
# TERMS copies such a draw has no probability left in double precision.
LARGEST_MEAN = 16
TERMS = 96


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Per source, how often its text is repeated on average to reach the target weights.

    ``weights`` need not sum to 1; a source without a weight gets none of the
    mixture. Without ``weights`` all sources weigh the same. The mixture is as
    large as the input. Columns: ``mixed_source, draws`` (how many Poisson draws)
    and ``chances``, the distribution function of one draw.
    """
    spark = docs.sparkSession
    sizes = docs.groupBy(F.col("source").alias("mixed_source")).agg(F.sum(F.length("text")).alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.lit(1.0))
    else:
        given = spark.createDataFrame([(k, float(v)) for k, v in weights.items()], "mixed_source string, weight double")
        weighted = sizes.join(F.broadcast(given), "mixed_source")
    whole = sizes.agg(F.sum("size")).first()[0] or 0
    shares = weighted.where("size > 0").agg(F.sum("weight")).first()[0] or 1.0
    step = "CASE WHEN size > 0 THEN weight / {} * {} / size ELSE 0D END".format(repr(float(shares)), repr(float(whole)))
    return (
        weighted.withColumn("rate", F.expr(step))
        .withColumn("draws", F.expr(f"greatest(1, CAST(ceil(rate / {LARGEST_MEAN}) AS INT))"))
        .withColumn("mean", F.expr("rate / draws"))
        .withColumn(
            "chances",
            F.expr(f"""
                aggregate(
                    sequence(1, {TERMS}),
                    named_struct('term', exp(-mean), 'sums', array(exp(-mean))),
                    (s, k) -> named_struct(
                        'term', s.term * mean / k,
                        'sums', concat(s.sums, array(element_at(s.sums, -1) + s.term * mean / k))
                    ),
                    s -> s.sums
                )"""),
        )
        .select("mixed_source", "draws", "chances")
    )


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, seed: int = SEED) -> DataFrame:
    """The mixture: every column of ``docs`` and ``copy``, 1 and up, in random order.

    A column of ``docs`` that is called ``copy`` is replaced. Repeated rows are drawn alike. A null source is a source of its own; a source
    whose texts are all empty or null has no text to weigh and is left out.
    """
    docs, names = set_aside(docs.drop("copy"), ("doc_id", "text", "source"))
    rates, _ = broadcast_if_small(repetition_rates(docs, weights))
    # The upper 53 bits of a hash, as a number from 0 to just under 1.
    chance = f"shiftrightunsigned(xxhash64({seed}, i, doc_id, text), 11) / 9007199254740992D"
    copies = f"aggregate(sequence(1, draws), 0, (n, i) -> n + size(filter(chances, c -> c <= {chance})))"
    columns = [docs[c] for c in docs.columns]
    return (
        docs.join(rates, docs["source"].eqNullSafe(rates["mixed_source"]))
        .select(*columns, F.expr(copies).alias("copies"))
        .where("copies > 0")
        .select(*columns, F.explode(F.expr("sequence(1, copies)")).alias("copy"))
        .withColumn("place", F.xxhash64(F.lit(seed + 1), "doc_id", "copy", "text"))
        .repartition("place")
        .sortWithinPartitions("place")
        .drop("place")
        .withColumnsRenamed(names)
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, mixed so that every source has the same share of the text."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
