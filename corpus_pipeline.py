"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes a session, the documents kept so far and the folder of
tables, and returns the documents that it keeps; the last returns the places
of their tokens in training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dairycast.llm import language, packing, repeats, simhash
from dairycast.llm.common import join_small, written
from dairycast.llm.queries import VOCABULARY, with_mixture
from dairycast.sources.tables import load

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

#: Bytes from which a repeated passage is taken out, some forty words.
PASSAGE_BYTES = 240


def identify_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents in no language, those without a letter, and name the language where it is missing.

    If no document names its language there is nothing to learn from, and it stays null.
    """
    languages = language.learn(docs, "text", "lang")
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(COLUMNS)
    found = docs.withColumn("found", language.predict(F.col("text"), languages)["lang"]).where(F.col("found") != language.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "found")).select(COLUMNS)


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Give every text an id of its own, so that the stages can tell documents apart.

    Of rows with the same id and text one stays.  Where texts share an id, the
    one with the smallest hash keeps it; the others, and texts without an id,
    get their hash as id.
    """
    digest = F.xxhash64("text")
    shared = written(
        docs.groupBy("doc_id").agg(F.min(digest).alias("_first"), F.count("*").alias("_n")).where("_n > 1 or doc_id is null").drop("_n"), "shared-ids"
    )
    if shared.isEmpty():
        return docs
    marked = join_small(docs, shared, ["doc_id"]).withColumn("_unclear", F.col("doc_id").isNull() | F.col("_first").isNotNull())
    own = F.when(digest == F.col("_first"), F.col("doc_id")).otherwise(digest.bitwiseAND(F.lit((1 << 63) - 1)))
    others = [c for c in COLUMNS if c != "doc_id"]
    cleared = marked.where("_unclear").groupBy(own.alias("doc_id")).agg(F.max(F.struct(*others)).alias("_row")).select("doc_id", "_row.*")
    return marked.where("not _unclear").select(COLUMNS).union(cleared.select(COLUMNS))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, repeated rows included."""
    docs = with_own_ids(docs)
    groups = simhash.near_duplicates(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take out passages that occur elsewhere; documents of which nothing is left go."""
    kept = repeats.remove_repeats(docs, length=PASSAGE_BYTES, characters=True).select("doc_id", F.col("kept").cast("string").alias("text"))
    rest = docs.drop("text", "n_chars").join(kept, "doc_id").where("text <> ''")
    return rest.withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sample documents to balance sources, languages and topics."""
    return with_mixture(docs).where("sampled").select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the remaining documents' tokens into sequences of 4096."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written before the next."""
    docs = load(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
