"""Find passages of test sets in a corpus, so that models aren't trained on their own examination.

1. The corpus gets a positional index: for every shard of documents, the
   places of each word.  It is written once and serves any test set.
2. Every phrase of a test item is looked up word by word in each shard, from
   the word that is rarest there: places, shifted by the word's place in the
   phrase, must meet.  With ``slop``, each word may stand that many places off.

A shard holds whole documents, so a search never moves text or index; test
items are sent to the shards in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dairycast.llm.common import join_small, written
from dairycast.llm.words import LETTERS, word_codes

#: Text in one shard of the index, and text of test items sent to all shards at once.
SHARD_BYTES, BLOCK_BYTES = 1 << 20, 1 << 23
#: Places compared at once.
COMPARED = 1 << 18


def one_list(values: np.ndarray) -> pa.ListArray:
    """A column of a single row that holds all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def build_index(docs: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the positional index of ``docs``, a row for each shard.

    ``ids`` are the shard's documents, repeated and null ones included, and
    ``first`` tells which of the shard's words each begins with.  ``words`` are
    its distinct words in ascending order of their numbers, and the places of
    word i are ``places[bounds[i]]`` to before ``bounds[i + 1]``.
    """
    kind = docs.schema[row_id].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            codes, first = word_codes(texts, LETTERS)
            places = np.argsort(codes, kind="stable").astype(np.int32)
            bounds = np.flatnonzero(np.diff(codes[places], prepend=~codes[places[:1]], append=~codes[places[-1:]]))
            shard = (TaskContext.get().partitionId() << 32) + made
            return pa.RecordBatch.from_arrays([
                pa.array([shard]), pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), pa.concat_arrays(ids)), one_list(first.astype(np.int32)),
                one_list(codes[places[bounds[:-1]]].view(np.int64)), one_list(bounds.astype(np.int32)), one_list(places),
            ], ["shard", "ids", "first", "words", "bounds", "places"])

        ids, texts, held, made = [], [], 0, 0
        for batch in batches:
            for i, value in enumerate(batch.column(1).cast(pa.binary())):
                ids.append(batch.column(0).slice(i, 1))
                texts.append(value.as_py() or b"")
                held += len(texts[-1])
                if held >= SHARD_BYTES:
                    yield flush()
                    ids, texts, held, made = [], [], 0, made + 1
        if texts:
            yield flush()

    shape = f"shard long, ids array<{kind}>, first array<int>, words array<long>, bounds array<int>, places array<int>"
    return written(docs.select(row_id, text).mapInArrow(index, shape), "word-index")


def phrases(texts: list[str], length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """All phrases of ``length`` words with the number of their text, and by their length the texts that are shorter."""
    codes, first = word_codes([t.encode() for t in texts], LETTERS)
    found = defaultdict(list)
    for i, (a, b) in enumerate(zip(first, first[1:])):
        if b > a:
            windows = np.lib.stride_tricks.sliding_window_view(codes[a:b], min(length, b - a))
            found[windows.shape[1]].append((windows, np.full(len(windows), i)))
    return [tuple(map(np.concatenate, zip(*parts))) for parts in found.values()]


class Shard:
    """One row of the index, ready to be searched."""

    def __init__(self, row: dict[str, np.ndarray]):
        self.first, self.words, self.bounds, self.places = row["first"], row["words"].view(np.uint64), row["bounds"], row["places"]
        self.sizes = np.diff(self.bounds)
        #: Words' places in one ascending row, told apart by the word.
        self.postings = (np.repeat(np.arange(len(self.words)), self.sizes) << 32) | self.places

    def find(self, windows: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of the phrases that occur, the documents they occur in and the places where they start."""
        found = [np.zeros((3, 0), np.int64)]
        if len(self.words):
            word = np.minimum(np.searchsorted(self.words, windows), len(self.words) - 1)
            here = np.flatnonzero((self.words[word] == windows).all(1))
            # Rarest words first.
            order = np.argsort(self.sizes[word[here]], axis=1, kind="stable")
            word = np.take_along_axis(word[here], order, 1)
            work = np.cumsum(self.sizes[word[:, 0]] * (2 * slop + 1)) // COMPARED
            for part in np.split(np.arange(len(here)), np.flatnonzero(np.diff(work)) + 1):
                which, doc, start = self.meet(word[part], order[part], slop)
                found.append(np.stack([here[part][which], doc, start]))
        return tuple(np.concatenate(found, axis=1))

    def meet(self, word: np.ndarray, offset: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Intersect the places of each row's words, less their offsets, word by word."""
        n = self.sizes[word[:, 0]]
        which = np.repeat(np.arange(len(word)), n)
        place = self.places[np.arange(len(which)) + (self.bounds[word[:, 0]] - np.cumsum(n) + n)[which]].astype(np.int64)
        doc = np.searchsorted(self.first, place, side="right") - 1
        which, doc, start = (np.repeat(x, 2 * slop + 1) for x in (which, doc, place - offset[which, 0]))
        start += np.tile(np.arange(-slop, slop + 1), len(place))
        for k in range(1, word.shape[1]):
            ideal = start + offset[which, k]
            low, high = np.maximum(ideal - slop, self.first[doc]), np.minimum(ideal + slop, self.first[doc + 1] - 1)
            base = word[which, k] << 32
            at = np.minimum(np.searchsorted(self.postings, base | np.maximum(low, 0)), len(self.postings) - 1)
            near = (low <= high) & (self.postings[at] >= base | np.maximum(low, 0)) & (self.postings[at] <= base | np.maximum(high, 0))
            which, doc, start = which[near], doc[near], start[near]
        return which, doc, start


def joined(low: np.ndarray, high: np.ndarray) -> list[dict[str, int]]:
    """The spans [low, high) with those that overlap or touch made one."""
    order = np.argsort(low, kind="stable")
    low, reach = low[order], np.maximum.accumulate(high[order])
    cut = np.flatnonzero(low[1:] > reach[:-1]) + 1
    return [{"low": a, "high": b} for a, b in zip(low[[0, *cut]].tolist(), reach[[*(cut - 1), -1]].tolist())]


def find_passages(index: DataFrame, items: DataFrame, item_id: str = "item_id", text: str = "text", length: int = 10, slop: int = 0) -> DataFrame:
    """Return (``shard``, ``number``, ``item``, ``exact``, ``spans``) for each document and item that share a phrase.

    ``number`` is the document's place in its shard and ``item`` the item's id as
    text.  ``spans`` are the words [low, high) of the document that phrases of
    ``length`` words cover; a shorter item is one phrase, one without words
    none.  A phrase occurs where each of its words stands at most ``slop``
    places from its own place in it; ``exact`` tells whether one occurs word for
    word.  Repeated items count once, and those without an id are told apart
    from others by null.
    """
    items = items.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text")).where(F.length("text") > 0).distinct()
    size = items.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES)
    found = None
    for block in range(max(blocks, 1)):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(max(blocks, 1))) == block).collect()
        part = search(index, [r["item"] for r in rows], phrases([r["text"] for r in rows], length), slop)
        found = part if found is None else found.union(part)
    return found


def search(index: DataFrame, names: list[str | None], sought: list[tuple[np.ndarray, np.ndarray]], slop: int) -> DataFrame:
    """The spans of :func:`find_passages` for one block of phrases."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = []
                shard = Shard({c: batch.column(c).slice(i, 1).flatten().to_numpy() for c in ("first", "words", "bounds", "places")})
                hits = [np.zeros((5, 0), np.int64)]
                for windows, item in sought:
                    for allowed in {0, slop}:
                        which, doc, start = shard.find(windows, allowed)
                        hits.append(np.stack([item[which], doc, start, start + windows.shape[1], np.full(len(which), allowed == 0)]))
                item, doc, low, high, exact = np.concatenate(hits, axis=1)
                # With slop, a phrase may begin before its document or end behind it.
                low, high = np.maximum(low, shard.first[doc]) - shard.first[doc], np.minimum(high, shard.first[doc + 1]) - shard.first[doc]
                order = np.lexsort([item, doc])
                cuts = np.flatnonzero((np.diff(doc[order]) != 0) | (np.diff(item[order]) != 0)) + 1
                for part in np.split(order, cuts) if len(order) else []:
                    rows.append((batch.column("shard")[i].as_py(), int(doc[part[0]]), names[item[part[0]]], bool(exact[part].any()), joined(low[part], high[part])))
                if rows:
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))])]
                    yield pa.RecordBatch.from_arrays(columns, ["shard", "number", "item", "exact", "spans"])

    return index.select("shard", "first", "words", "bounds", "places").mapInArrow(
        look, "shard long, number int, item string, exact boolean, spans array<struct<low: long, high: long>>"
    )


def contamination(index: DataFrame, passages: DataFrame, row_id: str = "doc_id") -> DataFrame:
    """Return (``row_id``, ``n_words``, ``n_hit``, ``items``) for every row of the indexed documents.

    ``n_hit`` counts the words in any of the :func:`find_passages`, ``items``
    lists their items' ids, sorted as text.  A row without passages has no items.
    """
    sizes = F.transform("ids", lambda doc, i: F.struct(doc.alias("id"), (F.get("first", i + 1) - F.get("first", i)).cast("long").alias("n_words")))
    docs = index.select("shard", F.posexplode(sizes).alias("number", "doc")).select("shard", "number", F.col("doc.id").alias(row_id), "doc.n_words")
    # A fold over spans by start: how far they reach so far, and how many words they cover.
    cover = lambda seen, span: F.struct(
        F.greatest(seen["reach"], span["high"]).alias("reach"),
        (seen["n"] + F.greatest(F.lit(0), span["high"] - F.greatest(seen["reach"], span["low"]))).alias("n"),
    )
    covered = F.reduce(F.sort_array("spans"), F.expr("struct(0L AS reach, 0L AS n)"), cover, lambda seen: seen["n"])
    hit = written(passages.groupBy("shard", "number").agg(
        F.flatten(F.collect_list("spans")).alias("spans"), F.sort_array(F.collect_set("item")).alias("items")
    ).select("shard", "number", covered.alias("n_hit"), "items"), "hit-documents")
    return join_small(docs, hit, ["shard", "number"]).select(
        row_id, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )
