"""Filter interaction audit: what each filter removes, alone, in any order and on average over all orders.

Every document is reduced to which filters it fails. How many documents each of the
2^n coalitions of filters removes is tabulated once; the counts after any step of
any order are differences between two coalitions.

A filter's Shapley value, its share of all removals averaged over the orders, comes
from a least-squares fit: additive shares that come as near as possible to the
removals of all coalitions, weighted by the Shapley kernel, under the constraint
that they add up to what all filters remove together. The fit is linear in the
tabulated counts, so it is solved once, in exact fractions, for whole-number
coefficients that apply to every part of the collection.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.operators.layout import write_and_reread
from epiflow.sources.tables import read_table

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
SYMBOLS = "[#$%&*|]"


def words_of(text: Column) -> Column:
    """Words between ASCII white space (0x20, 0x09 to 0x0D)."""
    for blank in "\t\n\v\f\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def text_filters() -> dict[str, Column]:
    """Failure conditions that depend on the text alone, by letter, over the columns ``text`` and ``words``.

    A: few words. B: few distinct words. C: many capitals A-Z. D: symbols of markup or code.
    """
    text, words = F.col("text"), F.col("words")
    return {
        "A": F.size(words) < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS_PERCENT * F.length(text),
        "D": text.rlike(SYMBOLS),
    }


def solve(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """Solve a regular system for several right-hand sides by elimination in fractions."""
    rows = [[*a, *b] for a, b in zip(matrix, right)]
    n = len(rows)
    for i in range(n):
        pivot = next(r for r in range(i, n) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[n:] for row in rows]


def shapley_coefficients(n: int) -> list[list[int]]:
    """For each of ``n`` filters the factors of all 2^n coalition counts that give n! times its Shapley value.

    Minimises the sum over coalitions S of k(S) * (v(S) - sum of shares in S)^2 with
    the kernel k(S) = (n - 1) / (C(n, s) * s * (n - s)), under the constraint that all
    shares add up to v(all). The normal equations with one multiplier are solved
    for every unit vector v at once. v(none) is 0.
    """
    everyone = 2**n - 1
    kernel = {s: Fraction(n - 1, comb(n, size) * size * (n - size)) for s in range(1, everyone) for size in [s.bit_count()]}
    normal = [[sum((k for s, k in kernel.items() if s >> i & s >> j & 1), Fraction(0)) for j in range(n)] + [Fraction(1)] for i in range(n)]
    normal.append([Fraction(1)] * n + [Fraction(0)])
    right = [[kernel.get(s, Fraction(0)) * (s >> i & 1) for s in range(2**n)] for i in range(n)]
    right.append([Fraction(s == everyone) for s in range(2**n)])
    shares = solve(normal, right)[:n] if n > 1 else [[Fraction(0), Fraction(1)]]
    return [[int(x * factorial(n)) for x in row] for row in shares]


def failure_patterns(docs: DataFrame, labels: DataFrame, part: str, filters: Mapping[str, Column]) -> DataFrame:
    """How many documents of each part fail which filters: ``part, pattern, docs, good, toxic``.

    Bit i of ``pattern`` is the i-th of ``filters``; the bit after them is set for
    a text that a smaller ``doc_id`` has, too. Copies agree in all other bits, so
    it is enough to count the rows of each text and find where its smallest id
    stands; a text with very many copies is combined in every task first.
    """
    copy_bit = 2 ** len(filters)
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    text = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    bits = [F.when(fails, 2**i).otherwise(0) for i, fails in enumerate(filters.values())]
    rows = text.withColumn("words", words_of(F.col("text"))).select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), sum(bits, F.lit(0)).alias("pattern")
    )
    rows = rows.join(known, "doc_id", "left").groupBy("doc_id", "part", "digest", "pattern").agg(
        F.count("*").alias("docs"),
        F.coalesce(F.sum(F.expr("int(quality = 1)")), F.lit(0)).alias("good"),
        F.coalesce(F.sum(F.expr("int(toxic = 1)")), F.lit(0)).alias("toxic"),
    )
    rows = write_and_reread(docs.sparkSession, rows, "patterns")
    counts = [F.sum(c).alias(c) for c in ("docs", "good", "toxic")]
    every = rows.groupBy("part", "pattern").agg(*counts)
    # A row without an id has no smaller id and is no smaller id.
    named = rows.where("doc_id IS NOT NULL")
    smallest = named.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    first = named.join(smallest, ["digest", "doc_id"], "left_semi").unionByName(rows.where("doc_id IS NULL"))
    first = first.groupBy("part", "pattern").agg(*counts)
    later = first.select("part", F.expr(f"pattern + {copy_bit}").alias("pattern"), *(F.expr(f"-{c}").alias(c) for c in ("docs", "good", "toxic")))
    moved = every.withColumn("pattern", F.expr(f"pattern + {copy_bit}"))
    return moved.unionByName(later).unionByName(first).groupBy("part", "pattern").agg(*counts)


def audit_orders(patterns: DataFrame, letters: str) -> DataFrame:
    """Every step of every order of the filters, for each part, from the table of failure patterns.

    ``letters`` names the filters, one letter each, in the order of the pattern's
    bits. Columns: ``part, filter_order, step, kept, removed, redundant,
    unique_fails, good_lost, toxic_lost, shapley`` (summed over all orders).
    """
    n, everyone = len(letters), 2 ** len(letters) - 1

    def removed_by(coalition: int, column: str) -> Column:
        return F.sum(F.when(F.col("pattern").bitwiseAND(coalition) != 0, F.col(column)).otherwise(0)).cast("long")

    tables = [F.array(*(removed_by(s, c) for s in range(2**n))).alias(f"{c}_by") for c in ("docs", "good", "toxic")]
    shares = [" + ".join(f"{k} * docs_by[{s}]" for s, k in enumerate(row) if k) for row in shapley_coefficients(n)]
    orders = ",".join("".join(order) for order in permutations(letters))
    bit = f"shiftleft(1, locate(substring(filter_order, {{}}, 1), '{letters}') - 1)"
    steps = (
        patterns.groupBy("part")
        .agg(F.sum("docs").cast("long").alias("total"), *tables)
        .withColumn("shares", F.expr(f"array({', '.join(shares)})"))
        .withColumn("filter_order", F.explode(F.split(F.lit(orders), ",")))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))
        .withColumn("own", F.expr(bit.format("step")))
        .withColumn("before", F.expr(f"aggregate(slice(sequence(1, {n}), 1, step - 1), 0, (all, s) -> all | {bit.format('s')})"))
    )
    gained = "({0}_by[before | own] - {0}_by[before])"
    return steps.selectExpr(
        "part",
        "filter_order",
        "step",
        "total - docs_by[before | own] AS kept",
        f"{gained.format('docs')} AS removed",
        f"docs_by[own] - {gained.format('docs')} AS redundant",
        f"docs_by[{everyone}] - docs_by[{everyone} ^ own] AS unique_fails",
        f"{gained.format('good')} AS good_lost",
        f"{gained.format('toxic')} AS toxic_lost",
        f"shares[locate(substring(filter_order, step, 1), '{letters}') - 1] AS shapley",
    )


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit five filters over all documents, for each source: short, repetitive, shouting, symbols, and copies (E)."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    filters = text_filters()
    return audit_orders(failure_patterns(docs, labels, "source", filters), "".join(filters) + "E")


AUDIT_FILTERS_SQL = r"""
WITH t AS (SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
                  list_filter(regexp_split_to_array(coalesce(text, ''), '[ \t\n\x0B\f\r]+'), lambda w: w <> '') AS w FROM documents),
f AS (SELECT doc_id, part,
             CASE WHEN len(w) < 200 THEN 1 ELSE 0 END
             + CASE WHEN 100 * len(list_distinct(w)) < 50 * len(w) THEN 2 ELSE 0 END
             + CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text) THEN 4 ELSE 0 END
             + CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 8 ELSE 0 END
             + CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 16 ELSE 0 END AS fails FROM t),
l AS (SELECT doc_id, max(quality) AS quality, max(toxic) AS toxic FROM labels GROUP BY 1),
c AS (SELECT part, fails, count(*) AS n, count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS toxic
      FROM f LEFT JOIN l USING (doc_id) GROUP BY 1, 2),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x, unnest([1, 2, 4, 8, 16]) AS b),
orders AS (SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, [a.b, b.b, c.b, d.b, e.b] AS bits
           FROM letters a, letters b, letters c, letters d, letters e WHERE a.b | b.b | c.b | d.b | e.b = 31),
steps AS (SELECT filter_order, step, bits[step] AS own, coalesce(list_sum(bits[1:step - 1]), 0)::INTEGER AS before
          FROM orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step)),
s AS (SELECT part, filter_order, step, own,
             coalesce(sum(n) FILTER (fails & (before | own) = 0), 0) AS kept,
             coalesce(sum(n) FILTER (fails & own <> 0 AND fails & before = 0), 0) AS removed,
             coalesce(sum(n) FILTER (fails & own <> 0 AND fails & before <> 0), 0) AS redundant,
             coalesce(sum(n) FILTER (fails = own), 0) AS unique_fails,
             coalesce(sum(good) FILTER (fails & own <> 0 AND fails & before = 0), 0) AS good_lost,
             coalesce(sum(toxic) FILTER (fails & own <> 0 AND fails & before = 0), 0) AS toxic_lost
      FROM c, steps GROUP BY 1, 2, 3, 4)
SELECT part, filter_order, step, kept::BIGINT AS kept, removed::BIGINT AS removed, redundant::BIGINT AS redundant,
       unique_fails::BIGINT AS unique_fails, good_lost::BIGINT AS good_lost, toxic_lost::BIGINT AS toxic_lost,
       sum(removed) OVER (PARTITION BY part, own)::BIGINT AS shapley
FROM s
"""
