"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of signs.  A letter trigram is the product of
its letters' vectors, each rotated by its place; a text is the sum of its
trigrams, and a language the sum of its texts.  The language whose vector has
the largest cosine with a text's vector wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Signs in a vector.
DIMENSIONS = 512
#: Letters are told apart by so many codes; 0 is all that isn't a letter.
CODES = 64
#: Texts compared at once, and trigrams whose vectors are held at once.
BLOCK, GRAMS = 128, 4096
UNKNOWN = "und"


@lru_cache(1)
def _letter_codes() -> np.ndarray:
    """Code of each code point: a to z have their own, other letters share the rest by a hash."""
    codes = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            codes[point] = low - 96 if 97 <= low <= 122 else 27 + low * 2654435761 % 2**32 % (CODES - 27)
    return codes


@lru_cache(1)
def _letter_vectors() -> np.ndarray:
    """Vectors of all codes, rotated for each of the three places of a trigram."""
    signs = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (CODES, DIMENSIONS))
    return np.stack([np.roll(signs, turn, axis=1) for turn in (2, 1, 0)])


def trigrams(text: str) -> np.ndarray:
    """The text's letter trigrams as numbers; other characters part words like one space."""
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _letter_codes()[points]
    codes = codes[np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))].astype(np.int32)
    return (codes[:-2] * CODES + codes[1:-1]) * CODES + codes[2:] if codes.any() else codes[:0]


def bundle(grams: list[np.ndarray]) -> np.ndarray:
    """The vector of each list of trigrams."""
    row = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    flat = np.concatenate([*grams, np.zeros(0, np.int32)]).astype(np.int64)
    seen = np.zeros(CODES**3, bool)
    seen[flat] = True
    used = np.flatnonzero(seen)
    column = np.cumsum(seen) - 1
    counts = np.bincount(row * len(used) + column[flat], minlength=len(grams) * len(used)).reshape(len(grams), len(used))
    first, second, third = _letter_vectors()
    bundles = np.zeros((len(grams), DIMENSIONS), np.float32)
    for at in range(0, len(used), GRAMS):
        part = used[at : at + GRAMS]
        vectors = first[part // CODES**2] * second[part // CODES % CODES] * third[part % CODES]
        bundles += counts[:, at : at + GRAMS].astype(np.float32) @ vectors.astype(np.float32)
    return bundles


def learn(docs: DataFrame, text: str, lang: str) -> dict[str, np.ndarray]:
    """The vector of every language, from all rows with a text and a language.

    Each task sends one vector a language; they are summed by Spark, so the
    driver gets as many vectors as there are languages.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK).to_pydict()
                by_lang: dict[str, list] = {}
                for value, name in zip(part[text], part[lang], strict=True):
                    by_lang.setdefault(name, []).append(trigrams(value))
                vectors = bundle([np.concatenate(g) for g in by_lang.values()])
                for name, vector in zip(by_lang, vectors.astype(np.float64), strict=True):
                    total[name] = total.get(name, 0) + vector
        if total:
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array(np.repeat(list(total), DIMENSIONS)),
                "place": pa.array(np.tile(np.arange(DIMENSIONS, dtype=np.int32), len(total))),
                "value": pa.array(np.concatenate(list(total.values()))),
            })

    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(text, lang)
    summed = rows.mapInArrow(sums, "lang string, place int, value double").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    vectors: dict[str, np.ndarray] = {}
    for r in summed.collect():
        vectors.setdefault(r["lang"], np.zeros(DIMENSIONS))[r["place"]] = r["value"]
    return {name: vectors[name] for name in sorted(vectors) if vectors[name].any()}


def predict(text: Column, languages: dict[str, np.ndarray]) -> Column:
    """Struct of ``lang`` and ``score``, the cosine from 0 to 1.

    A text that is null or has no letter, and every text if no language was
    learned, is ``und`` with score 0.
    """
    names = np.array([*languages, UNKNOWN], dtype=object)
    profiles = np.array([v / np.linalg.norm(v) for v in languages.values()], np.float32).reshape(-1, DIMENSIONS)

    @F.pandas_udf("lang string, score double")
    def nearest(texts):
        found, scores = [], []
        for at in range(0, len(texts), BLOCK):
            grams = [trigrams(x or "") for x in texts.iloc[at : at + BLOCK]]
            vectors = bundle(grams)
            length = np.linalg.norm(vectors, axis=1)
            cosines = np.column_stack([vectors @ profiles.T / np.maximum(length, 1e-9)[:, None], np.full(len(grams), -2.0)])
            best = np.where(length > 0, cosines.argmax(axis=1), len(names) - 1)
            found.append(names[best])
            scores.append(np.clip(cosines[np.arange(len(grams)), best], 0, 1))
        return pd.DataFrame({"lang": np.concatenate([*found, names[:0]]), "score": np.concatenate([*scores, np.zeros(0)])})

    # Spark runs a deterministic function twice where a filter uses its result too.
    return nearest.asNondeterministic()(text)
