"""Benchmark passages against a comparison of every phrase with every place."""

import random

import pytest

from dairycast.llm import benchmarks
from tests.llm.rows import documents, odd_texts, prose


def words(text):
    return "".join(c.lower() if c.isascii() and c.isalnum() or ord(c) > 127 else " " for c in text or "").split(" ")


def found_by_comparison(texts, items, length, slop):
    """Per text: number of words, words in phrases, and items that share one."""
    rows = []
    for text in texts:
        own = [w for w in words(text) if w]
        hit, shared = set(), set()
        for name, item in items:
            sought = [w for w in words(item) if w]
            size = min(length, len(sought))
            for at in range(len(sought) - size + 1) if size else []:
                phrase = sought[at : at + size]
                for start in range(-slop, len(own) + slop):
                    near = lambda i: own[max(start + i - slop, 0) : max(start + i + slop + 1, 0)]
                    if all(w in near(i) for i, w in enumerate(phrase)):
                        hit |= set(range(max(start, 0), min(start + size, len(own))))
                        shared.add(name)
        rows.append((len(own), len(hit), sorted(str(n) for n in shared if n is not None)))
    return rows


@pytest.mark.parametrize("slop", [0, 1])
def test_passages_equal_comparison(spark, slop):
    rng = random.Random(6)
    # Made-up texts of few words share many phrases.
    texts = [" ".join(rng.choices(["a", "B", "c,d"], k=rng.randrange(12))) for _ in range(60)]
    items = [(i, " ".join(rng.choices("abcd", k=rng.choice([0, 1, 4, 6])))) for i in range(8)] + [(None, "b b a c"), (3, None), (2, "d d d"), (2, "d d d")]
    docs = documents(spark, texts)
    index = benchmarks.build_index(docs.repartition(3))
    passages = benchmarks.find_passages(index, spark.createDataFrame(items, "item_id long, text string"), length=4, slop=slop)
    rows = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in benchmarks.contamination(index, passages).collect()}
    assert [rows[3 * i + 1] for i in range(len(texts))] == found_by_comparison(texts, items, 4, slop)
    if slop:
        assert {r["exact"] for r in passages.select("exact").collect()} == {True, False}


def test_odd_documents_and_repeated_rows(spark):
    texts = odd_texts()
    passage = " ".join(prose(2, 200).split()[50:65])
    docs = documents(spark, texts)
    index = benchmarks.build_index(docs.unionByName(docs.where("doc_id = 31")))
    items = spark.createDataFrame([("q", passage.upper()), ("r", "one"), ("s", "")], "item_id string, text string")
    rows = benchmarks.contamination(index, benchmarks.find_passages(index, items)).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[(row["doc_id"] - 1) // 3]
        assert (row["n_words"], row["n_hit"], row["items"]) == found_by_comparison([text], [("q", passage), ("r", "one")], 10, 0)[0]


def test_empty_tables(spark):
    docs, items = documents(spark, ["a b"]), spark.createDataFrame([], "item_id long, text string")
    index = benchmarks.build_index(docs)
    assert [tuple(r) for r in benchmarks.contamination(index, benchmarks.find_passages(index, items)).collect()] == [(1, 2, 0, [])]
    index = benchmarks.build_index(docs.where("false"))
    assert benchmarks.contamination(index, benchmarks.find_passages(index, docs.withColumnRenamed("doc_id", "item_id"))).count() == 0
