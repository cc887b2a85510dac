"""The corpus operations applied to a folder of tables.

Each function takes a Spark session and the folder, reads whole tables, and
returns one row per document, page, vector or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dairycast.llm import benchmarks, embeddings, fingerprints, language, licenses, mixing, packing, repeats, sharding, simhash, warc
from dairycast.session import fresh_work_path
from dairycast.sources.tables import load

#: Vocabulary whose ids fill the training sequences, in the folder that TOKENIZER_DIR names.
VOCABULARY = "word_bpe_49k.json"


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices of every document, to keep texts whose terms don't allow training out."""
    return licenses.scan_licenses(load(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones; the rest measure accuracy."""
    docs = load(spark, base_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    languages = language.learn(docs.where(~F.col("held_out")), "text", "lang")
    found = docs.select("doc_id", "held_out", language.predict(F.col("text"), languages).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages as WARC, equal payloads once, and list what the archives hold for each page."""
    path = fresh_work_path(spark, "warc")
    warc.write_archives(load(spark, base_dir, "pages"), path, "page_id", "url", "html")
    responses = warc.read_archives(spark, path).where("record_type = 'response'")
    revisits = warc.read_archives(spark, path, payloads=False).where("record_type = 'revisit'")
    page = warc.record_number(F.col("record_id")).alias("page_id")
    return responses.select(
        page, F.octet_length("payload").cast("long").alias("payload_bytes"), warc.payload_digest(F.col("payload")).alias("payload_digest"),
        "record_type", F.lit(None).cast("long").alias("refers_to"),
    ).union(revisits.select(
        page, "payload_bytes", F.regexp_replace("payload_digest", "^sha1:", ""), "record_type", warc.record_number(F.col("refers_to")),
    ))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096."""
    return packing.pack(load(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by four bits or fewer."""
    found = simhash.near_duplicates(load(spark, base_dir, "documents"))
    return found.select("doc_id", simhash.as_hex(F.col("code")).alias("fingerprint"), "component_id")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampling probability of every document for a balance of sources, languages and topics."""
    return with_mixture(load(spark, base_dir, "documents")).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "weight", "probability", "sampled"
    )


def with_mixture(docs: DataFrame, topics: int = 8) -> DataFrame:
    """Add topic, word count and the mixture's columns to documents."""
    centres = mixing.fit_topics(docs, "doc_id", "text", topics)
    described = docs.withColumn("topic", mixing.topic(F.col("text"), centres)).withColumn("n_tokens", mixing.word_count(F.col("text")))
    return mixing.mix(described, "doc_id", "n_tokens", ["source", "lang", "topic"])


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document, shard sizes a row apart at most, equal texts together where they fit."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = load(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash")
    )
    return sharding.shard_rows(docs, F.col("text_hash"), "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once passages of 400 bytes that occur elsewhere are taken out."""
    return repeats.remove_repeats(load(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document, and how alike it is to an edited copy and to the next document."""
    found = fingerprints.fingerprint_edits(load(spark, base_dir, "documents"))
    mark = lambda name: fingerprints.as_text(F.col(name))
    return found.select(
        "doc_id", "n_chars", "edited_sha256",
        mark("marks").alias("fingerprint"), mark("edited_marks").alias("edited_fingerprint"),
        fingerprints.likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        fingerprints.likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
    )


def duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return embeddings.near_duplicates(load(spark, base_dir, "embeddings"))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that stand in a ten-word phrase of a benchmark item, and the items found."""
    index = benchmarks.build_index(load(spark, base_dir, "documents"))
    found = benchmarks.contamination(index, benchmarks.find_passages(index, load(spark, base_dir, "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
