"""Document fingerprints by one-permutation MinHash.

The hashes of a text's five-word shingles are dealt into bins once, and each bin
keeps its smallest. An empty bin copies a filled one, chosen by a hash of the two
bins' numbers: whichever bins are filled, each is as likely, and two texts with
the same bins filled choose alike. The lowest 8 bits of each bin are stored.
Unrelated bins agree on them in one case of 256, which the estimate of likeness
takes out again. Only DataFrame and SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from epiflow.sources.tables import read_table

# Bins, and the shift that leaves their number of a 64-bit hash.
BINS, BIN_SHIFT = 128, 57
LOW_BITS = 8
# Bins that an empty bin asks one by one before it compares all.
TRIES = 6
# Documents that are put in order together, and the most such groups.
GROUP_ROWS, MOST_GROUPS = 2000, 100_000
QUANTILES = 256
# Where a document stands among all; one without an id stands last.
PLACE = f"coalesce(CAST(doc_id AS BIGINT), {-(2**62)}L)"


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the array ``name``: the stored bits of each bin of column ``text``.

    Words lie between single blanks or line ends. A text with fewer than five
    words is one shingle; so is an empty one, and all empty texts get the same
    fingerprint. Words are hashed to pairs, pairs to fours and those to fives. The
    largest value of every bin is added to the hashes, so each bin is there after
    sorting, and one that holds nothing smaller is empty.
    """
    empty = 2**BIN_SHIFT - 1
    largest = ", ".join(f"{(b - BINS if b >= BINS // 2 else b) * 2**BIN_SHIFT + empty}L" for b in range(BINS))
    own = f"get(bins, CAST(pmod(xxhash64(b, {{}}), {BINS}) AS INT))"
    tries = ", ".join(f"IF({own.format(k)} & {empty} = {empty}, NULL, {own.format(k)})" for k in range(TRIES))
    return (
        df.withColumn("words", F.expr(f"transform(split(replace({text}, '\n', ' '), ' '), w -> xxhash64(w))"))
        .withColumn("pairs", F.expr("zip_with(words, slice(words, 2, size(words)), (a, b) -> xxhash64(a, b))"))
        .withColumn("fours", F.expr("zip_with(pairs, slice(pairs, 3, size(pairs)), (a, b) -> xxhash64(a, b))"))
        .withColumn("fives", F.expr("zip_with(fours, slice(words, 5, size(words)), (a, b) -> xxhash64(a, b))"))
        .withColumn("hashes", F.expr(f"sort_array(concat(slice(fives, 1, greatest(1, size(words) - 4)), array({largest})))"))
        .withColumn(
            "bins",
            F.expr(f"filter(hashes, (x, i) -> coalesce(shiftrightunsigned(x ^ get(hashes, i - 1), {BIN_SHIFT}) != 0, true))"),
        )
        .withColumn(
            name,
            F.expr(f"""transform(bins, (x, b) -> CAST({2**LOW_BITS - 1} & IF(x & {empty} != {empty}, x, coalesce({tries},
                array_min(transform(filter(
                    transform(bins, (y, c) -> named_struct('turn', xxhash64(b, c, 'last'), 'own', y)),
                    y -> y.own & {empty} != {empty}), y -> y)).own)) AS INT))"""),
        )
        .drop("words", "pairs", "fours", "fives", "hashes", "bins")
    )


def likeness(a: str, b: str) -> str:
    """Estimated Jaccard similarity of two fingerprints, from 0 to 1, corrected for chance agreement."""
    same = f"aggregate(zip_with({a}, {b}, (x, y) -> IF(x = y, 1, 0)), 0, (n, x) -> n + x) / {BINS}"
    chance = 1 / 2**LOW_BITS
    return f"greatest(0D, ({same} - {chance}D) / {1 - chance}D)"


def packed(fingerprint: str) -> str:
    """A fingerprint as text, two hexadecimal digits for each bin."""
    return f"array_join(transform({fingerprint}, x -> lpad(lower(hex(x)), 2, '0')), '')"


def id_groups(docs: DataFrame) -> tuple[str, DataFrame]:
    """Deal ids into groups that follow one another: an expression of ``place``, and where groups meet.

    Quantiles of the ids bound the coarse groups and equal steps divide each, so
    groups are of like size however the ids are spread. The table has the largest
    id of each group (``place``) and the group that comes before it in descending
    order (``guest``), at most ``MOST_GROUPS`` rows.
    """
    places = docs.select(F.expr(PLACE).alias("place"))
    fractions = ", ".join(f"{i / QUANTILES}D" for i in range(QUANTILES + 1))
    n, bounds = places.agg(F.count("*"), F.expr(f"approx_percentile(place, array({fractions}), 10000)")).first()
    bounds = sorted(set(bounds or [0]))
    steps = max(1, min(MOST_GROUPS, n // GROUP_ROWS) // max(1, len(bounds)))
    edges = f"array({', '.join(f'{b}L' for b in bounds)})" if min(bounds) > -(2**63) else "array(0L)"
    # Element q of ``edges`` is the last one not above the id; its steps run up to the next one.
    coarse = f"greatest(1, size(filter({edges}, b -> b <= place)))"
    start, width = f"element_at({edges}, {coarse})", f"(coalesce(try_element_at({edges}, {coarse} + 1), place + 1D) - element_at({edges}, {coarse}))"
    fine = f"least({steps - 1}, greatest(0, CAST(floor((CAST(place AS DOUBLE) - {start}) / {width} * {steps}) AS INT)))"
    group = f"{coarse} * {steps} + {fine}" if steps > 1 else coarse
    tops = places.select(F.expr(group).alias("own"), "place").groupBy("own").agg(F.max("place").alias("place"))
    upward = Window.orderBy("own")
    first = F.first("own").over(upward)
    return group, tops.select("place", F.coalesce(F.lead("own").over(upward), first).alias("guest"))


def with_next_text(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add columns of the next document in descending ``doc_id``; after the last comes the first.

    ``columns`` maps new names to columns of ``docs``. Each text is shuffled once,
    to the group of its id. The largest id of a group goes to the group above it
    as well, as the next document of that group's last. A null id counts as the
    smallest; rows with one id follow one another by text.
    """
    group, tops = id_groups(docs)
    df = docs.withColumn("place", F.expr(PLACE)).withColumn("own", F.expr(group))
    df = df.join(F.broadcast(tops), "place", "left")
    seats = """explode(concat(array(named_struct('seat', own, 'is_guest', false)),
        IF(guest IS NULL, array(), array(named_struct('seat', guest, 'is_guest', true)))))"""
    df = df.withColumn("seats", F.expr(seats)).select(*docs.columns, "place", "seats.seat", "seats.is_guest")
    down = Window.partitionBy("seat").orderBy(F.col("is_guest"), F.col("place").desc(), F.col("text"))
    df = df.select("*", *(F.lead(column).over(down).alias(new) for new, column in columns.items()))
    return df.where("NOT is_guest").drop("place", "seat", "is_guest")


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edit of it, and compare them and neighbouring documents.

    The edit replaces the second half of a text by the beginning of the next
    document, so its likeness shows how a fingerprint reacts to a half-changed
    text. A null text counts as empty.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    df = with_fingerprint(docs, "text", "own_bits")
    df = with_next_text(df, {"next_text": "text", "next_bits": "own_bits"}).withColumn("n_chars", F.length("text").cast("long"))
    half = "CAST(n_chars DIV 2 AS INT)"
    df = df.withColumn("edited", F.expr(f"concat(substring(text, 1, CAST(n_chars AS INT) - {half}), substring(next_text, 1, {half}))"))
    df = with_fingerprint(df, "edited", "edited_bits")
    return df.selectExpr(
        "doc_id",
        "n_chars",
        "sha2(edited, 256) AS edited_sha256",
        f"{packed('own_bits')} AS fingerprint",
        f"{packed('edited_bits')} AS edited_fingerprint",
        f"{likeness('own_bits', 'edited_bits')} AS near_edited",
        f"{likeness('own_bits', 'next_bits')} AS near_next",
    )
