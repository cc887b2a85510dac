"""Runs of repeated words against a search by definition, on made-up texts."""

import random

import numpy as np

from dairycast.llm import repetition
from dairycast.llm.words import AT_SPACES, LETTERS, word_codes
from tests.llm.rows import documents, odd_texts


def is_lyndon(word):
    return all(word < word[k:] for k in range(1, len(word)))


def runs_by_definition(words, repeats=4, least=6):
    """Every stretch with its smallest period that cannot be widened."""
    found = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = lambda: any(words[start + d : start + length] == words[start : start + length - d] for d in range(1, period))
            if end > start and length >= max(least, repeats * period) and not smaller():
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def looping_words(rng):
    words = []
    while rng.random() < 0.8:
        piece = rng.choices("abcde"[: rng.randint(1, 5)], k=rng.randint(1, 5))
        words += piece * rng.choice([1, 1, 2, 3, 4, 5, 9]) + piece[: rng.randrange(len(piece))]
    return words


def test_lyndon_lengths():
    rng = random.Random(3)
    for _ in range(400):
        symbols = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randrange(12))]
        want = [max(n for n in range(1, len(symbols) - i + 1) if is_lyndon(symbols[i : i + n])) for i in range(len(symbols))]
        assert repetition.lyndon_lengths(symbols).tolist() == want


def test_runs_equal_their_definition(spark):
    rng = random.Random(4)
    words = [looping_words(rng) for _ in range(300)]
    texts = [" ".join(w) for w in words] + odd_texts()
    words += [(t or "").encode().split() for t in odd_texts()]
    docs = documents(spark, texts)
    found = {r["doc_id"]: r for r in repetition.collapse_runs(docs.unionByName(docs.limit(1))).withColumn("top", repetition.strongest("runs")).collect()}
    assert len(found) == len(texts)
    for i, own in enumerate(words):
        row = found[3 * i + 1]
        runs = runs_by_definition(own) if len(own) < 2000 else []
        assert [tuple(r) for r in row["runs"]] == runs
        repeated = {at for start, length, period in runs for at in range(start + period, start + length)}
        kept = [w if isinstance(w, bytes) else w.encode() for at, w in enumerate(own) if at not in repeated]
        assert bytes(row["collapsed"]) == b" ".join(kept)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert (row["top"] and tuple(row["top"])) == best


def test_no_documents(spark):
    assert repetition.collapse_runs(documents(spark, ["x"]).where("false")).count() == 0


def test_long_run_in_linear_space():
    (run,) = repetition.runs_of_texts([b"loop the loop " * 30000], 4, 6)
    assert run.tolist() == [[0, 90000, 3]]


def test_word_codes_tell_words_apart():
    texts = ["Ab ab-AB\tç日", "", "ab_ab \x00 x" * 20000]
    for table, parts in ((AT_SPACES, [t.encode().split() for t in texts]), (LETTERS, [["ab", "ab", "ab", "ç日"], [], (texts[2].replace("_", " ").replace("\x00", " ")).split()])):
        codes, first = word_codes([t.encode() for t in texts], table)
        assert np.diff(first).tolist() == [len(p) for p in parts]
        pairs = set(zip((w for p in parts for w in p), codes.tolist()))
        assert len(pairs) == len({w for w, _ in pairs}) == len({c for _, c in pairs})
