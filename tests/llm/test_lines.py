"""Repeated runs of lines against a plain search, on made-up documents that repeat themselves in many ways."""

from __future__ import annotations

import random

from epiflow.llm.lines import delete_repeated_lines

LEAST = 12


def shortest_runs(lines):
    """The shortest runs of ``LEAST`` words from each line on, and up to each line, as (start, stop)."""
    sizes = [len(line.split()) for line in lines]
    places = [i for i, size in enumerate(sizes) if size]
    runs = set()
    for steps in (range(len(places)), range(len(places) - 1, -1, -1)):
        for first in steps:
            words = 0
            for last in range(first, len(places)) if steps.step > 0 else range(first, -1, -1):
                words += sizes[places[last]]
                if words >= LEAST:
                    runs.add(tuple(sorted((places[first], places[last]))))
                    break
    return sorted(runs)


def by_plain_search(texts):
    """What stays of each text: a later copy goes, but for the lines that it shares with the first one."""
    split = {i: t.split("\n") for i, t in texts.items()}
    first, gone = {}, {i: set() for i in texts}
    for i in sorted(split):
        for start, stop in shortest_runs(split[i]):
            run = tuple(line for line in split[i][start : stop + 1] if line.split())
            at, begin, end = first.setdefault(run, (i, start, stop))
            if (at, begin) != (i, start):
                gone[i].update(range(max(start, end + 1) if at == i else start, stop + 1))
    return {i: "\n".join(line for n, line in enumerate(lines) if n not in gone[i]) for i, lines in split.items()}


def edited(spark, texts, least=LEAST):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    return {r["doc_id"]: r["text"] for r in delete_repeated_lines(docs, least).collect()}


def test_equals_a_plain_search(spark):
    rng = random.Random(4)
    pool = ["a b c", "d e", "f g h i j", "k", "", "l m n o", "  "]
    texts = {}
    for i in range(60):
        cycle = [rng.choice(pool) for _ in range(rng.randint(1, 5))]
        own = [rng.choice(pool) for _ in range(rng.randint(0, 25))] + cycle * rng.randint(0, 8)
        texts[i] = "\n".join(own + [f"only {i}"])
    texts |= {60: "", 61: texts[3], 62: "\n".join(["same five words every line"] * 30)}
    assert edited(spark, texts) == by_plain_search(texts)


def test_one_copy_stays_of_a_passage_that_overlaps_itself(spark):
    line = "same five words every line"
    assert edited(spark, {1: "\n".join([line] * 30), 2: "\n".join([line] * 12)}, 50) == {1: "\n".join([line] * 10), 2: ""}
