"""Sample a corpus so that its tokens follow target shares by source, language and topic.

Iterative proportional fitting rakes one weight per combination of the three
until all marginals fit; a document then stays with its combination's
probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dairycast.llm.common import small_table, written

#: Hashed word starts that describe a text's topic.
FEATURES = 256
#: Documents that the first centres of the topics come from, at most.
TOPIC_SAMPLE = 4000
#: Times that all documents are dealt to the centres, at most.
TOPIC_ROUNDS = 20
#: Letters of scripts that are written without spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]+"


def _features(texts: pd.Series) -> np.ndarray:
    """Unit vectors of how often words of each hashed beginning occur in the texts."""
    found = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in enumerate(texts):
        data = np.frombuffer((" " + (text or "").lower() + "   ").encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
        at = np.flatnonzero((data[:-4] <= 32) & (data[1:-3] > 32)) + 1
        start = data[at] | data[at + 1] << 8 | data[at + 2] << 16
        found[row] = np.bincount((start * np.uint32(2654435761)) >> 24, minlength=FEATURES)
    found = np.sqrt(found)
    return found / np.maximum(np.linalg.norm(found, axis=1), 1e-9)[:, None]


def fit_topics(docs: DataFrame, row_id: str, text: str, topics: int, sample: int = TOPIC_SAMPLE) -> np.ndarray:
    """Centres of ``topics`` groups of like texts, from all documents.

    The ``sample`` documents with the smallest id hashes give the first centres.
    Each round then sums the documents nearest to every centre in Spark, in
    whole numbers, so that the order of the sums doesn't matter.
    """
    known = docs.where(F.col(text).isNotNull())
    # About twice the sample lies below this hash, so only that many vectors, and no texts, are sorted.
    most = int(min(1.0, 2 * sample / max(known.count(), 1)) * (2**64 - 2**12)) - 2**63
    few = known.select(F.xxhash64(row_id).alias("place"), F.col(text).alias("text")).where(F.col("place") <= most)

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"place": frame["place"], "x": list(_features(frame["text"]))})

    rows = [r["x"] for r in few.mapInPandas(describe, "place long, x array<float>").orderBy("place", "x").limit(sample).collect()]
    if not rows:
        return np.zeros((1, FEATURES), np.float32)
    x = np.array(rows, np.float32)
    centres = x[:: max(1, len(x) // topics)][:topics]
    for _ in range(20):
        nearest = (x @ centres.T).argmax(axis=1)
        sums = np.stack([x[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-9)[:, None]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.rint(_features(batch.column(0).to_pandas()) * 65535).astype(np.uint16)
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in whole], pa.binary())], ["x"])

    vectors = written(docs.where(F.col(text).isNotNull()).select(text).mapInArrow(pack, "x binary"), "topic-vectors")
    before = None
    for _ in range(TOPIC_ROUNDS):
        sums = _nearest_sums(vectors, centres)
        if before is not None and (sums == before).all():
            break
        before = sums
        size = np.linalg.norm(sums.astype(np.float64), axis=1)[:, None]
        centres = np.where(size > 0, sums / np.maximum(size, 1), centres).astype(np.float32)
    return centres


def _nearest_sums(vectors: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Sum of the vectors that are nearest to each centre; the driver gets as many numbers as the centres have."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(centres.shape, np.int64)
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column("x").to_pylist()), np.uint16).reshape(-1, FEATURES)
            nearest = (x.astype(np.float32) @ centres.T).argmax(axis=1)
            for i in range(len(centres)):
                total[i] += x[nearest == i].sum(axis=0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    sums = np.zeros(centres.size, np.int64)
    for r in vectors.mapInArrow(add, "place long, value long").groupBy("place").agg(F.sum("value").alias("value")).collect():
        sums[r["place"]] = r["value"]
    return sums.reshape(centres.shape)


def topic(text: Column, centres: np.ndarray) -> Column:
    """Number of the nearest topic; texts without words, null ones too, have topic -1."""

    @F.pandas_udf("int")
    def nearest(texts):
        x = _features(texts)
        return pd.Series(np.where(x.any(axis=1), (x @ centres.T).argmax(axis=1), -1).astype(np.int32))

    return nearest(text)


def word_count(text: Column) -> Column:
    """Words parted by spaces; characters of scripts that write no spaces count as one each.  Null has none."""
    spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))
    unspaced = F.char_length(text) - F.char_length(F.regexp_replace(text, UNSPACED, ""))
    return F.coalesce(spaces + 1 + F.when(F.octet_length(text) > F.char_length(text), unspaced).otherwise(0), F.lit(0)).cast("long")


def tempered(tokens: np.ndarray, power: float) -> np.ndarray:
    """Shares in proportion to a power of the tokens; below 1 it lifts the rare."""
    lifted = tokens**power
    return lifted / lifted.sum()


def rake(tokens: np.ndarray, codes: Sequence[np.ndarray], targets: Sequence[np.ndarray], most: float = np.inf, rounds: int = 500) -> np.ndarray:
    """Weight of each cell so that the weighted tokens meet the target shares of every marginal.

    ``codes`` numbers each cell's category in each marginal.  No weight exceeds
    ``most``; a category that would need more gets all it can.
    """
    weight = np.ones(len(tokens))
    for _ in range(rounds):
        before = weight
        for code, target in zip(codes, targets, strict=True):
            have = np.bincount(code, weight * tokens, len(target))
            ratio = np.divide(target * tokens.sum(), have, out=np.ones(len(target)), where=have > 0)
            weight = np.minimum(weight * ratio[code], most)
        if np.allclose(weight, before, rtol=1e-9):
            break
    return weight


def mix(
    docs: DataFrame, row_id: str, tokens: str, by: Sequence[str],
    targets: Mapping[str, Mapping[str, float]] | None = None, power: float = 0.7, keep: float = 0.7,
) -> DataFrame:
    """Add ``weight``, ``probability`` and ``sampled`` so that the sampled tokens follow the target shares.

    ``targets`` names the shares of the values in a column of ``by``; values it
    leaves out get none.  Columns without targets get shares in proportion to
    their tokens to the ``power``.  About the share ``keep`` of all tokens is
    sampled: a probability is ``keep`` times the weight, and weights stop where
    it reaches 1, so no document is repeated.  A hash of ``row_id`` decides,
    and a rerun samples the same rows.  Null is a value like any other, named
    by the empty string in ``targets``.  The driver gets one row per
    combination of the ``by`` values, which should be columns of few values.
    An empty table stays empty; columns that have the names of added ones are
    replaced.
    """
    keys = {f"_by{i}": F.coalesce(F.col(c).cast("string"), F.lit("")) for i, c in enumerate(by)}
    keyed = docs.withColumns(keys).drop("weight", "probability", "sampled")
    cells = keyed.groupBy(*keys).agg(F.sum(F.greatest(F.col(tokens), F.lit(1))).alias("tokens")).toPandas()
    if len(cells):
        size = cells["tokens"].to_numpy(np.float64)
        codes, shares = [], []
        for key, column in zip(keys, by, strict=True):
            code, names = pd.factorize(cells[key], sort=True)
            wanted = (targets or {}).get(column)
            share = np.array([wanted.get(n, 0.0) for n in names]) if wanted else tempered(np.bincount(code, size), power)
            codes.append(code)
            shares.append(share / share.sum())
        cells["weight"] = rake(size, codes, shares, 1 / keep)
        cells["probability"] = keep * cells["weight"]
    rates = small_table(docs.sparkSession, cells.drop(columns="tokens").to_dict("records"), ", ".join(f"{k} string" for k in keys) + ", weight double, probability double")
    chance = F.pmod(F.xxhash64(row_id, F.lit("mix")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return keyed.join(F.broadcast(rates), list(keys)).drop(*keys).withColumn("sampled", chance < F.col("probability"))
