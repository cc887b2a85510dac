"""The whole preparation of a small corpus, and the result columns of each corpus table."""

import os
import zlib

import pytest

import corpus_pipeline
from dairycast.llm import queries, repeats

from .rows import documents, odd_texts, prose


def test_stages_keep_clean_documents(spark):
    texts = odd_texts() + [prose(100 + i, 120) for i in range(20)]
    docs = documents(spark, texts)
    rows = {3 * i + 1: t for i, t in enumerate(texts)}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "").cache()
        assert docs.columns == corpus_pipeline.COLUMNS, name
    kept = {r.doc_id: r.text for r in docs.collect()}
    clean = range(3 * len(odd_texts()) + 1, 3 * len(texts), 3)
    assert all(kept[n] == rows[n] for n in clean)
    assert not any(kept.get(3 * i + 1) for i, t in enumerate(texts) if not any(c.isalpha() for c in t or ""))
    assert 25 in kept and 28 not in kept


def test_repeats_that_end_inside_a_character(spark):
    passage, rests = prose(7, 120), ["ж" + prose(8, 20), "д" + prose(9, 20)]
    heads = [prose(10, 20) + "ö", prose(11, 20) + "ж"]
    texts = [passage + r for r in rests] + [h + "¶" + prose(12, 120) for h in heads]
    docs = corpus_pipeline.drop_repeated_passages(spark, documents(spark, texts), "")
    assert [r.text for r in docs.orderBy("doc_id").collect()] == rests + heads
    assert repeats.cut_spans("aéb".encode(), [{"low": 2, "high": 4}], characters=True) == ("aé".encode(), 1)


def test_passages_of_fifty_words_go(spark):
    passages = [prose(60 + i, 51 + i) for i in range(6)]
    own = [prose(70 + i, 40) for i in range(12)]
    texts = [f"{own[i]} {passages[i % 6]} {prose(90 + i, 30)}" for i in range(12)]
    kept = corpus_pipeline.drop_repeated_passages(spark, documents(spark, texts), "").orderBy("doc_id").collect()
    for i, row in enumerate(kept):
        words = row.text.split()
        # The spaces around the passage repeat too, so the words beside it meet.
        assert len(words) == 69 and words[:39] == own[i].split()[:39] and words[-29:] == prose(90 + i, 30).split()[-29:]


def test_unlabelled_documents_stay(spark):
    docs = documents(spark, ["One two", "12 ?", None, "日本語"], lang=lambda i: None)
    kept = corpus_pipeline.identify_language(spark, docs, "").orderBy("doc_id").collect()
    assert [(r.text, r.lang) for r in kept] == [("One two", None), ("日本語", None)]


def test_repeated_rows_and_missing_ids(spark, sf_small):
    long, short = [prose(30 + i, 120) for i in range(4)], [prose(40 + i, 20) for i in range(2)]
    rows = [(5, long[0]), (5, long[0]), (6, short[0]), (6, short[0]), (7, long[1]), (7, long[2]), (None, long[3]), (None, short[1]), (None, short[1])]
    docs = spark.createDataFrame([(n, t, "en", "s", len(t)) for n, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf_small).cache()
        if name == "repeated-passage removal":
            kept = docs.collect()
            assert sorted(r.text for r in kept) == sorted(long + short)
            ids = {r.text: r.doc_id for r in kept}
            assert len(set(ids.values())) == 6 and None not in ids.values()
            assert (ids[long[0]], ids[short[0]]) == (5, 6) and 7 in (ids[long[1]], ids[long[2]])
    assert docs.groupBy("doc_id", "piece").count().where("count > 1").count() == 0 < docs.count()


def test_run_packs_what_is_left(spark, sf_small):
    packed = corpus_pipeline.run(spark, sf_small)
    assert packed.count() > 20
    assert packed.groupBy("doc_id", "piece").count().where("count > 1").count() == 0


def test_checksums_of_documents(spark, sf_small):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(os.path.join(sf_small, "documents.parquet")).collect()}
    held = {r.doc_id: r.held_out for r in queries.document_languages(spark, sf_small).collect()}
    assert held == {n: zlib.crc32(str(n).encode()) % 4 == 2 for n in texts}
    sizes = {r.doc_id: (r["size"], r.text_crc32) for r in queries.document_shards(spark, sf_small).collect()}
    assert sizes == {n: (len(t) + 1, zlib.crc32(t)) for n, t in texts.items()}


@pytest.mark.parametrize("table, key, columns", [
    (queries.document_languages, "doc_id", ["doc_id", "held_out", "lang_pred", "score"]),
    (queries.archived_pages, "page_id", ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]),
    (queries.document_shards, "doc_id", ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]),
    (queries.repeated_passages, "doc_id", ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"]),
    (queries.mixed_documents, "doc_id", ["doc_id", "source", "lang", "topic", "n_tokens", "weight", "probability", "sampled"]),
])
def test_one_row_per_input_row(spark, odd_dir, table, key, columns):
    found = table(spark, odd_dir)
    source = "pages" if key == "page_id" else "documents"
    assert found.columns == columns
    assert sorted(r[0] for r in found.select(key).collect()) == sorted(
        r[0] for r in spark.read.parquet(os.path.join(odd_dir, f"{source}.parquet")).select(key).collect()
    )
