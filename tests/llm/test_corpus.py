"""Each corpus operation against a plain computation of the same result."""

import hashlib
import math
import os
import re
import tracemalloc
import zlib
from base64 import b32encode
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dairycast.llm import embeddings, fingerprints, language, licenses, mixing, packing, repeats, sharding, simhash, warc
from dairycast.llm.buckets import whole_keys
from dairycast.llm.common import ranked, split_buckets
from dairycast.llm.components import connected_components
from dairycast.session import fresh_work_path

from .rows import SCHEMA, documents, odd_texts, prose


def components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_connected_components(spark):
    rng = np.random.default_rng(0)
    links = [tuple(map(int, x)) for x in rng.integers(0, 300, (200, 2))] + [(i, i + 1) for i in range(400, 440)] + [(900, i) for i in range(901, 960)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = components({x for link in links for x in link}, links)
    assert found == {n: c for n, c in want.items() if n != c}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_ranked_and_split_buckets(spark):
    df = spark.range(1000).withColumn("k", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 7))
    by_key = defaultdict(list)
    for r in ranked(df, ["k"], ["id"], "r").collect():
        by_key[r.k].append(r.r)
    assert all(sorted(v) == list(range(len(v))) for v in by_key.values())
    cells = defaultdict(list)
    for r in split_buckets(df, ["k"], "id", 100).collect():
        cells[r.k, r.cell].append((r.id, r.side))
    met = Counter(
        (a, b) for rows in cells.values() for a, i in rows for b, j in rows if a < b and (i != j or len({s for _, s in rows}) == 1)
    )
    keys = {r.id: r.k for r in df.collect()}
    assert set(met.values()) == {1}
    assert len(met) == sum(n * (n - 1) // 2 for n in Counter(keys.values()).values())


def test_licenses(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this program and associated documentation files"
    texts = odd_texts() + [
        "GNU General Public License", "x (GNU) general-public license; gnu general public license v", "gnu general public", "Apache License, Version 2.0 mit license",
        "CC BY-NC 4.0", "cc by cc by", notice, notice.replace("free of charge", "at a price"), "éapache license",
    ]
    phrases = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}
    found = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(upper))
        hits = [(at, label) for label, p in phrases.items() for at in range(len(words)) if words[at : at + len(p.split())] == p.split()]
        r = found[3 * i + 1]
        assert (r.n_words, r.n_base) == (len(words), len(hits)), text
        assert (r.first_word, r.last_word) == ((min(hits)[0], max(hits)[0]) if hits else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in hits}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""}
        assert 0 <= r.score <= 1
    by_text = {t: found[3 * i + 1] for i, t in enumerate(texts)}
    assert by_text["CC BY-NC 4.0"].labels == "cc-by,cc-by-nc"
    assert by_text[notice].labels == "mit-notice" and by_text[notice].score < 1
    assert by_text[notice.replace("free of charge", "at a price")].labels == ""


def test_languages_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).withColumn("held", F.col("doc_id") % 4 == 2)
    languages = language.learn(docs.where("not held"), "text", "lang")
    found = docs.where("held and n_chars >= 40").select("lang", language.predict(F.col("text"), languages).alias("p"))
    assert found.agg(F.avg((F.col("lang") == F.col("p.lang")).cast("int"))).first()[0] > 0.97


def test_languages_of_odd_texts(spark):
    docs = documents(spark, odd_texts())
    found = [r.p for r in docs.orderBy("doc_id").select(language.predict(F.col("text"), language.learn(docs, "text", "lang")).alias("p")).collect()]
    for text, p in zip(odd_texts(), found, strict=True):
        assert (p.lang == "und") == (not any(c.isalpha() for c in text or ""))
        assert 0 <= p.score <= 1
    assert language.learn(docs.limit(0), "text", "lang") == {}
    assert {r.p.lang for r in docs.select(language.predict(F.col("text"), {}).alias("p")).collect()} == {"und"}


@pytest.mark.parametrize("least", [0, 100])
def test_archives_round_trip(spark, least):
    texts = odd_texts() + ["<p>\r\n\r\nWARC/1.1\r\n</p>", "z" * 300, "z" * 300]
    docs = documents(spark, texts).withColumn("url", F.when(F.col("doc_id") % 2 == 0, F.lit("http://a.b/c d\r\nX: y")))
    path = fresh_work_path(spark, "warc")
    warc.write_archives(docs, path, "doc_id", "url", "text", least)
    found = {r.n: r for r in warc.read_archives(spark, path).withColumn("n", warc.record_number(F.col("record_id"))).collect()}
    pages = {3 * i + 1: (t or "").encode() for i, t in enumerate(texts)}
    assert found.keys() == pages.keys()
    for n, page in pages.items():
        last = max(m for m, other in pages.items() if other == page) if len(page) >= least else n
        r = found[n]
        assert r.record_type == ("response" if n == last else "revisit")
        assert r.payload_digest == "sha1:" + b32encode(hashlib.sha1(page).digest()).decode()
        assert r.payload_bytes == len(page)
        assert bytes(r.payload) == (page if n == last else b"")
        assert r.refers_to == (None if n == last else found[last].record_id)
    only = warc.read_archives(spark, path, payloads=False).where("record_type = 'revisit'")
    assert {r.payload for r in only.collect()} <= {None}
    assert only.count() == sum(r.record_type == "revisit" for r in found.values())


def test_remembered_words_give_the_tokenizers_ids(vocabulary, monkeypatch):
    texts = [t or "" for t in odd_texts()] + ["A.B. c..d!? É. ½, 3.5; don't. ... ., It's THE the The. '?", "日本語テキスト。" * 3000 + ".", "a1b2" * 9000 + ". x", "xy" * 200 + " " + "xy" * 200 + "."]
    plain = Tokenizer.from_file(vocabulary)
    for most in (packing.REMEMBERED_BYTES, 5000):
        monkeypatch.setattr(packing, "REMEMBERED_BYTES", most)
        words = packing.WordTokenizer(vocabulary)
        for text in texts * 2:
            assert np.frombuffer(words.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
            assert words.held == sum(packing.ENTRY_BYTES + 4 * len(w) + len(ids) for w, ids in words.known.items())
            assert max(map(len, words.known)) <= packing.LONGEST_WORD


def test_packing(spark, vocabulary):
    texts = odd_texts() + ["Don't <|endoftext|>  stop now é"]
    capacity = 128
    whole = Tokenizer.from_file(vocabulary)
    rows = packing.pack(documents(spark, texts), vocabulary, capacity=capacity, keep_ids=True).collect()
    by_doc, used = defaultdict(dict), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id][r.piece] = r
        used[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = [by_doc[3 * i + 1][p] for p in range(len(by_doc[3 * i + 1]))]
        assert len(pieces) == math.ceil(len(ids) / capacity)
        for p, r in enumerate(pieces):
            data = np.array(ids[p * capacity : (p + 1) * capacity], "<u4").tobytes()
            assert (r.start, r.length, r.ids_crc32, bytes(r.ids)) == (p * capacity, len(data) // 4, zlib.crc32(data), data)
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(used) <= math.ceil(sum(r.length for r in rows) / capacity) + 1
    assert packing.pack(documents(spark, texts).limit(0), vocabulary).count() == 0


def test_simhash_groups(spark):
    texts = odd_texts() + [prose(9, 400).replace("a", "a", 1) + f" w{i}" for i in range(40)] + [prose(2, 200)] * 3
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}

    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    codes = {3 * i + 1: fingerprint(t) for i, t in enumerate(texts)}
    want = components(codes, [(a, b) for a in codes for b in codes if a < b and (codes[a] ^ codes[b]).bit_count() <= 4])
    assert {n: r.code % 2**64 for n, r in found.items()} == codes
    assert {n: r.component_id for n, r in found.items()} == want


def test_trees_find_all_links():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 6, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 5))) % 2**64 for _ in range(900)], np.uint64)
    codes = np.unique(centres[rng.integers(0, 6, 900)] ^ flips)
    rng.shuffle(codes)
    root = np.repeat([0, 300], [300, len(codes) - 300])
    found = {(int(a), int(b)) for x, y in simhash.Trees(codes, root).links(4) for a, b in zip(x, y)}
    near = np.bitwise_count(codes[:, None] ^ codes) <= 4
    assert found == {(a, b) for a in range(len(codes)) for b in range(a) if near[a, b] and root[a] == root[b]}


def test_sharding(spark):
    texts = odd_texts() * 3 + ["same"] * 60
    docs = documents(spark, texts)
    rows = sharding.shard_rows(docs, F.col("text"), "doc_id", shards=16).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) and set(slots) == set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard_rows(docs.limit(0), F.col("text"), "doc_id").count() == 0


def test_growing_the_ring_moves_few_rows():
    rng = np.random.default_rng(1)
    counts = dict(Counter(rng.integers(0, sharding.RING, 50_000).tolist()))

    def owners(shards):
        return {(r["place"], i): r["shard"] for r in sharding.fill_ring(counts, shards, 64) for i in range(r["start"], r["stop"])}

    before, after = owners(16), owners(17)
    assert sum(before[k] != after[k] for k in before) < 0.35 * len(before)


def test_whole_keys_never_parts_a_key():
    keys = [1, 1, 1, 2, 3, 3, 3, 3, 3, 3, 4, 5, 5, 6]
    for size in range(1, len(keys) + 1):
        batches = pa.Table.from_pydict({"k": keys}).to_batches(max_chunksize=size)
        parts = [t["k"].to_pylist() for t in whole_keys(iter([batches[0].slice(0, 0), *batches]), "k")]
        assert sum(parts, []) == keys
        assert not any(set(a) & set(b) for a, b in zip(parts, parts[1:]))


def removed_bytes(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = np.zeros(len(t) + 1, np.int8)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = 1
        yield bytes(b for b, g in zip(t, gone) if not g), int((np.diff(gone, prepend=0) > 0).sum())


@pytest.mark.parametrize("length", [16, 400])
def test_repeated_passages(spark, length):
    passage = prose(7, 120)
    texts = [t if t is None or len(t) < 10_000 else t[:3000] for t in odd_texts()]
    texts += [prose(20 + i, 60) + passage[i:] + prose(40 + i, 10 * i) for i in range(8)] + [passage[:401], passage[:399], "é" * 250, "é" * 201]
    found = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, texts), length=length).collect()}
    for i, (kept, spans) in enumerate(removed_bytes([(t or "").encode() for t in texts], length)):
        r = found[3 * i + 1]
        assert (bytes(r.kept), r.n_spans, r.n_bytes) == (kept, spans, len((texts[i] or "").encode())), i


def test_passages_that_repeat_within_themselves(spark):
    texts = ["a" * 450, prose(1, 60)[:149].ljust(150) * 4, prose(5, 200), prose(6, 80) + "-" * 401 + prose(8, 80), "b" * 400]
    found = repeats.remove_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(bytes(r.kept), r.n_spans) for r in found] == list(removed_bytes([t.encode() for t in texts], 400))
    assert [r.n_bytes - len(r.kept) for r in found] == [450, 600, 0, 401, 0]


def test_common_footer_is_shared_out(spark, monkeypatch):
    footer, most, merge = prose(9, 100)[:390], 1 << 15, repeats.mark_repeats

    def bounded(batches, length):
        held = list(batches)
        sizes = Counter()
        for batch in held:
            for key, context in zip(batch["key"].to_pylist(), batch["context"].to_pylist(), strict=True):
                sizes[key] += len(context)
        assert max(sizes.values(), default=0) <= most
        return merge(iter(held), length)

    monkeypatch.setattr(repeats, "MERGE_BYTES", most)
    monkeypatch.setattr(repeats, "mark_repeats", bounded)
    texts = [prose(100 + i, 60) + footer + prose(300 + i, 3) for i in range(150)]
    texts += [prose(500 + i, 20) + texts[i][-500:] + prose(600 + i, 50) for i in range(20)] + [texts[0], "a" * 450]
    found = repeats.remove_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(bytes(r.kept), r.n_spans) for r in found] == list(removed_bytes([t.encode() for t in texts], 400))


def test_common_footer_costs_no_further_pass_over_the_texts(spark, monkeypatch):
    footer = prose(9, 100)[:390]
    texts = [prose(100 + i, 60) + footer + prose(300 + i % 9, 3) for i in range(60)] + [prose(2, 200), prose(2, 190)]
    reads = []
    for most in (repeats.MERGE_BYTES, 1 << 13):
        monkeypatch.setattr(repeats, "MERGE_BYTES", most)
        read = spark.sparkContext.accumulator(0)
        count = F.udf(lambda text: read.add(1) or text).asNondeterministic()
        found = repeats.remove_repeats(documents(spark, texts).withColumn("text", count("text"))).orderBy("doc_id").collect()
        assert [(bytes(r.kept), r.n_spans) for r in found] == list(removed_bytes([t.encode() for t in texts], 400))
        reads.append(read.value)
    assert reads[0] == reads[1] > 0


def test_marking_repeats_needs_little_memory():
    rng = np.random.default_rng(3)
    n, size = 3000, 700
    context = [rng.bytes(size) for _ in range(n - 1)]
    table = pa.table({
        "key": np.arange(n) // 2, "whole": np.arange(n), "copies": np.ones(n, np.int64), "n": np.full(n, size - 399, np.int32),
        "context": pa.array([*context, context[-1][1:] + b"x"], pa.binary()),
    })
    tracemalloc.start()
    marks = [row for batch in repeats.mark_repeats(iter(table.to_batches()), 400) for row in batch.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert marks == [{"key": n // 2 - 1, "whole": n - 2, "low": 1, "high": 301}, {"key": n // 2 - 1, "whole": n - 1, "low": 0, "high": 300}]
    assert peak < 60 << 20


def test_fingerprints_of_edits(spark):
    texts = odd_texts() + [prose(50 + i, 150) for i in range(40)]
    found = {r.doc_id: r for r in fingerprints.fingerprint_edits(documents(spark, texts)).withColumns({
        "edit": fingerprints.likeness(F.col("marks"), F.col("edited_marks")), "next": fingerprints.likeness(F.col("marks"), F.col("next_marks")),
    }).collect()}
    gaps = []
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        n = len(text) // 4
        r, edited = found[3 * i + 1], text[: len(text) - n] + following[:n]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.next_marks == found[3 * ((i + 1) % len(texts)) + 1].marks
        a, b = Counter(text.lower().split()), Counter(edited.lower().split())
        if a.total() > 100:
            gaps.append(r.edit - (a & b).total() / (a | b).total())
    assert abs(np.mean(gaps)) < 0.03 and np.std(gaps) < 0.08
    assert found[25].marks == found[28].marks and found[25].next == 1
    one = fingerprints.fingerprint_edits(documents(spark, ["only text"])).first()
    assert one.edited_sha256 == hashlib.sha256(b"only teon").hexdigest()
    assert fingerprints.fingerprint_edits(documents(spark, []).limit(0)).count() == 0


def test_fingerprints_of_texts_without_spaces(spark):
    rng = np.random.default_rng(4)
    texts = ["".join(map(chr, rng.integers(0x4E00, 0x9000, 600))) for _ in range(12)] + ["x" * 50, "日" * 3]
    found = fingerprints.fingerprint_edits(documents(spark, texts)).orderBy("doc_id").select(
        fingerprints.likeness(F.col("marks"), F.col("edited_marks")).alias("edit"), fingerprints.likeness(F.col("marks"), F.col("next_marks")).alias("next"),
    ).collect()
    # Three quarters of the sequences stay, one quarter goes and one comes: 0.6 in all.
    assert abs(np.mean([r.edit for r in found[:12]]) - 0.6) < 0.06
    assert max(r.next for r in found[:12]) < 0.1


@pytest.mark.parametrize("rows", [1, 10**6, 10**8, 10**10])
def test_close_vectors_meet_at_any_size(rows):
    tables, planes = embeddings.hash_layout(rows, 0.9)
    assert rows / 2**planes <= embeddings.BUCKET_ROWS
    rng = np.random.default_rng(6)
    x, y = rng.standard_normal((2, 500, 32))
    x /= np.linalg.norm(x, axis=1)[:, None]
    y -= (x * y).sum(axis=1)[:, None] * x
    y = 0.9 * x + math.sqrt(1 - 0.81) * y / np.linalg.norm(y, axis=1)[:, None]
    met = (embeddings.plane_keys(x, tables, planes) == embeddings.plane_keys(y, tables, planes)).any(axis=1)
    assert met.mean() > 0.98


def test_duplicate_embeddings(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((10, 32))
    rows = [(centres[i % 10] + 0.25 * rng.standard_normal(32)).astype(np.float32).tolist() for i in range(150)]
    rows += [rows[0]] * 5 + [[2 * x for x in rows[0]]]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [1.0] * 31, [1.0, 2.0]]
    df = spark.createDataFrame([(i + 5, v, "x") for i, v in enumerate(rows + odd)], "vec_id long, embedding array<float>, key string")
    found = {r.vec_id: r for r in embeddings.near_duplicates(df).collect()}
    x = np.array(rows, np.float64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.9
    links = [(a + 5, b + 5) for a in range(len(x)) for b in range(a) if near[a, b]]
    want = components(found, links)
    assert sum(r.n_links for r in found.values()) >= 0.98 * 2 * len(links)
    assert all(found[i + 5].n_links <= near[i].sum() - 1 for i in range(len(x)))
    assert {n: r.component_id for n, r in found.items()} == want
    assert all(found[len(rows) + 5 + i].n_links == 0 and found[len(rows) + 5 + i].kept for i in range(len(odd)))


def test_raking_meets_all_marginals():
    rng = np.random.default_rng(3)
    codes = [rng.integers(0, n, 60) for n in (4, 3, 2)]
    tokens = rng.integers(1, 1000, 60).astype(float)
    targets = [np.full(n, 1 / n) for n in (4, 3, 2)]
    weight = mixing.rake(tokens, codes, targets)
    for code, target in zip(codes, targets, strict=True):
        assert np.allclose(np.bincount(code, weight * tokens) / tokens.sum(), target, atol=1e-6)


def test_mixture_follows_targets(spark):
    docs = spark.range(20000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 7, "big").when(F.col("id") % 10 < 9, "small").alias("source"),
        F.when(F.col("id") % 3 == 0, "de").otherwise("en").alias("lang"), F.lit(10).alias("n"), F.lit("x").alias("weight"),
    )
    targets = {"source": {"big": 0.5, "small": 0.3, "": 0.2}}
    found = mixing.mix(docs, "doc_id", "n", ["source", "lang"], targets, keep=0.5)
    kept = {r.source: r["count"] for r in found.where("sampled").groupBy("source").count().collect()}
    total = sum(kept.values())
    assert found.count() == 20000 and abs(total - 10000) < 300
    assert abs(kept["big"] / total - 0.5) < 0.02 and abs(kept[None] / total - 0.2) < 0.02
    assert mixing.mix(docs.limit(0), "doc_id", "n", ["source"]).count() == 0


def test_weights_equal_plain_fitting(spark):
    rows = [(i, "ab"[i % 3 == 0], "xyz"[i % 5 % 3], 1 + i % 7) for i in range(200)]
    found = {r.id: r for r in mixing.mix(spark.createDataFrame(rows, "id long, s string, l string, n long"), "id", "n", ["s", "l"], keep=0.4).collect()}
    total, weight = sum(r[3] for r in rows), {r[0]: 1.0 for r in rows}
    tokens = {k: Counter() for k in (1, 2)}
    for r in rows:
        for k in tokens:
            tokens[k][r[k]] += r[3]
    for _ in range(300):
        for k, sizes in tokens.items():
            lifted = {v: n**0.7 for v, n in sizes.items()}
            have = Counter()
            for r in rows:
                have[r[k]] += weight[r[0]] * r[3]
            weight = {r[0]: min(weight[r[0]] * lifted[r[k]] / sum(lifted.values()) * total / have[r[k]], 2.5) for r in rows}
    assert all(math.isclose(found[i].weight, w, rel_tol=1e-6) and math.isclose(found[i].probability, 0.4 * w, rel_tol=1e-6) for i, w in weight.items())


def test_word_count_of_scripts_without_spaces(spark):
    texts = [None, "", "one two", "日本語 テキスト", "é è", "ab 中文字"]
    found = documents(spark, texts).orderBy("doc_id").select(mixing.word_count(F.col("text")).alias("n")).collect()
    assert [r.n for r in found] == [0, 1, 2, 9, 2, 5]


def test_topics_of_odd_texts(spark):
    docs = documents(spark, odd_texts())
    centres = mixing.fit_topics(docs, "doc_id", "text", 3)
    found = [r.t for r in docs.orderBy("doc_id").select(mixing.topic(F.col("text"), centres).alias("t")).collect()]
    assert found[:3] == [-1, -1, -1] and max(found) < 3
    assert mixing.fit_topics(spark.createDataFrame([], SCHEMA), "doc_id", "text", 3).shape[0] == 1


def test_topics_come_from_all_documents(spark):
    texts = [prose(i, 80) for i in range(60)]
    centres = mixing.fit_topics(documents(spark, texts), "doc_id", "text", 3, sample=6)
    x = mixing._features(pd.Series(texts))
    nearest = (x @ centres.T).argmax(axis=1)
    sums = np.stack([x[nearest == i].sum(axis=0) for i in range(3)])
    assert np.allclose(centres, sums / np.linalg.norm(sums, axis=1)[:, None], atol=1e-3)
