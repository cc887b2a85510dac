"""Remove long passages that occur more than once in a corpus, byte by byte.

Suffixes are compared over an alphabet of wide symbols, each the hash of the
next quarter of ``length`` bytes, so four symbols tell whether ``length`` bytes
are equal.

1. Every start of a ``length``-byte string gets a key from the string's own
   content: the smallest hash of its wide symbols.  Neighbouring starts with
   one key form a context.  A key met once cannot belong to a repeat, unless
   a string occurs twice within its context.
2. The distinct contexts of the other keys are gathered by key.  Shards of them
   are indexed by their Burrows-Wheeler transforms, and the transforms are
   merged by refining their interleaving symbol by symbol.  The blocks that
   are still together after four rounds are the repeated intervals.
   A key with more context than one merge should hold is shared out by the
   hashes of the whole strings instead, which are counted in parts.  Both kinds
   get their bytes from one join, so the texts are shuffled for it only once.
3. The marked starts go back to every occurrence of the context, and each
   document drops the bytes that they cover.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dairycast.llm.buckets import whole_keys
from dairycast.llm.common import join_small, written

#: Symbols that make up a repeated string.
DEPTH = 4
#: Text hashed at once, most context bytes of one key in a merge, and context bytes from which a merge takes no more
#: keys and a shard no more contexts.  A merge needs some 150 times its context bytes of memory.
HASH_BYTES, MERGE_BYTES, INDEX_BYTES, SHARD_BYTES = 1 << 17, 1 << 19, 1 << 18, 1 << 16
#: Documents cut at once.
CUT_ROWS = 500
BASE = 0x9E3779B97F4A7C15


def gram_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n``-byte string in ``data``, put together from those of 1, 2, 4 ... bytes."""
    step, size, done, found = data.astype(np.uint64) + np.uint64(1), 1, 0, None
    while size <= n:
        power = np.uint64(pow(BASE, size, 1 << 64))
        if n & size:
            if found is None:
                found = step
            else:
                tail = step[done:]
                found = found[: len(tail)] * power + tail[: len(found)]
            done += size
        step = step[:-size] * power + step[size:]
        size *= 2
    found = found[: max(len(data) - n + 1, 0)]
    found = (found ^ (found >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(29))


def window_minima(values: np.ndarray, n: int) -> np.ndarray:
    """Smallest of every ``n`` neighbours."""
    size = 1
    while size * 2 <= n:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (n - size)], values[n - size :])


def contexts(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Contexts of the texts: text number, first start, number of starts, key, hash of all bytes covered, whether a string repeats in it."""
    width = length // DEPTH
    reach = length - width + 1
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    hashes = gram_hashes(np.frombuffer(b"".join(texts), np.uint8), width)
    keys = window_minima(hashes, reach)
    doc = np.repeat(np.arange(len(texts)), np.maximum(sizes - length + 1, 0))
    first = (ends - sizes)[doc]
    at = np.arange(len(doc)) - np.searchsorted(doc, doc) + first
    keys = keys[at]
    new = np.ones(len(at), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])
    begins = np.flatnonzero(new)
    n = np.diff(np.append(begins, len(at)))
    parts = -(-n // reach)
    inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begins, n = np.repeat(begins, parts) + inner * reach, np.minimum(np.repeat(n, parts) - inner * reach, reach)
    start = at[begins]
    last = start + n - 1 + length - width
    whole = n.astype(np.uint64)
    for i in range(2 * DEPTH):
        whole = whole * np.uint64(BASE) + hashes[np.minimum(start + i * width, last)]
    low = np.flatnonzero(hashes <= keys.max(initial=0))
    low = low[np.argsort(hashes[low], kind="stable")]
    same = hashes[low[1:]] == hashes[low[:-1]]
    one, following = low[:-1][same], low[1:][same]
    order = np.argsort(one)
    nearest = np.append(np.minimum.accumulate(following[order][::-1])[::-1], len(hashes))
    again = nearest[np.searchsorted(one[order], start)] <= last
    for i in np.flatnonzero(again):
        symbols = (hashes[at : at + n[i]] for at in range(start[i], start[i] + length - width + 1, width))
        strings = np.zeros(n[i], np.uint64)
        for symbol in symbols:
            strings = strings * np.uint64(BASE) + symbol
        again[i] = len(np.unique(strings)) < n[i]
    return doc[begins], start - first[begins], n, keys[begins], whole, again


def all_contexts(docs: DataFrame, length: int) -> DataFrame:
    """The contexts of ``docs(id, text)`` whose texts hold at least ``length`` bytes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            doc, start, n, key, whole, again = contexts(texts, length)
            return pa.RecordBatch.from_arrays([
                pa.array(np.array(ids, np.int64)[doc]), pa.array(start.astype(np.int64)), pa.array(n.astype(np.int32)),
                pa.array(key.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(again),
            ], ["id", "start", "n", "key", "whole", "again"])

        ids, texts, held = [], [], 0
        for batch in batches:
            for row, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                ids.append(row)
                texts.append(text.as_buffer().to_pybytes())
                held += len(texts[-1])
                if held >= HASH_BYTES:
                    yield flush()
                    ids, texts, held = [], [], 0
        if texts:
            yield flush()

    long = docs.where(F.col("id").isNotNull() & (F.octet_length("text") >= length))
    return long.mapInArrow(find, "id long, start long, n int, key long, whole long, again boolean")


class Shard:
    """The Burrows-Wheeler transform of some contexts, read in steps of one wide symbol.

    A context of ``size`` bytes has ``size + 1`` suffixes, the last ``width`` of
    which are too short for a symbol and count as empty.
    """

    def __init__(self, symbols: np.ndarray, before: np.ndarray, after: np.ndarray, depth: int):
        empty = symbols == 0
        after = np.where(empty, np.argmax(empty), after)
        rank = symbols
        # Ranks by one symbol give those by two, these by four, and so on.
        for _ in range((depth - 1).bit_length()):
            rank = np.unique((rank << 32) | rank[after], return_inverse=True)[1]
            after = after[after]
        order = np.sort((rank << 32) | np.arange(len(rank)))
        #: Suffixes in sorted order.
        self.order = order & 0xFFFFFFFF
        #: The symbol before each suffix in that order; 0 if it has none.
        self.transform = np.where(before[self.order] >= 0, symbols[before[self.order]], 0)
        self.empty = int(empty.sum())


def merge(shards: list[Shard], rounds: int) -> np.ndarray:
    """Interleave the shards' transforms; return the block of each suffix, shard by shard in sorted order.

    The interleaving starts as one shard after the other.  A round reads the
    transforms in its order and deals the entries out by symbol, which sorts
    all suffixes by one more symbol.  Suffixes in one block agree in the first
    ``rounds`` symbols.
    """
    sizes = [len(s.order) for s in shards]
    transforms = np.concatenate([s.transform for s in shards])
    empty = np.repeat(np.arange(len(shards), dtype=np.uint16), [s.empty for s in shards])
    source = np.repeat(np.arange(len(shards), dtype=np.uint16), sizes)
    block = np.zeros(len(source), np.int64)
    for _ in range(rounds):
        symbol = np.empty_like(transforms)
        symbol[np.argsort(source, kind="stable")] = transforms
        dealt = np.sort((symbol << 32) | np.arange(len(symbol)))[np.count_nonzero(symbol == 0) :]
        place, symbol = dealt & 0xFFFFFFFF, dealt >> 32
        old = block[place]
        new = np.ones(len(place), np.int64)
        new[1:] = (symbol[1:] != symbol[:-1]) | (old[1:] != old[:-1])
        source = np.concatenate([empty, source[place]])
        block = np.concatenate([np.zeros(len(empty), np.int64), np.cumsum(new)])
    return block[np.argsort(source, kind="stable")]


def repeated_starts(data: np.ndarray, sizes: np.ndarray, starts: np.ndarray, copies: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes of the contexts in ``data`` begin a string of ``length`` bytes that begins elsewhere too.

    Only a context's first ``starts`` suffixes count, each ``copies`` times.
    The result has ``sizes + 1`` entries for each context.
    """
    width = length // DEPTH
    rows = sizes + 1
    first = np.cumsum(rows) - rows
    context = np.repeat(np.arange(len(sizes)), rows)
    inner = np.arange(rows.sum()) - first[context]
    real = inner <= sizes[context] - width
    hashes = gram_hashes(data, width)[(np.arange(len(context)) - context)[real]]
    symbols = np.zeros(len(context), np.int64)
    symbols[real] = np.unique(hashes, return_inverse=True)[1] + 1
    cuts = np.flatnonzero(np.diff(first // SHARD_BYTES)) + 1
    bounds = [0, *first[cuts], len(context)]
    shards = []
    for a, b in zip(bounds, bounds[1:]):
        at = np.arange(b - a)
        before = np.where(inner[a:b] >= width, at - width, -1)
        after = np.where(real[a:b], at + width, 0)
        shards.append(Shard(symbols[a:b], before, after, int(sizes.max()) // width))
    block = np.empty(len(context), np.int64)
    block[np.concatenate([a + s.order for a, s in zip(bounds, shards)])] = merge(shards, DEPTH)
    counts = inner < starts[context]
    met = np.bincount(block[counts], copies[context[counts]])
    found = np.zeros(len(context), bool)
    found[counts] = met[block[counts]] > 1
    return found


def mark_repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs [low, high) of repeated starts in each distinct context of the partition, which is sorted by key."""
    for table in whole_keys(batches, "key"):
        yield from mark_table(table, length)


def mark_table(table: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """The repeated starts of a table that holds all contexts of its keys."""
    key, size = table["key"].to_numpy(), table["n"].to_numpy().astype(np.int64) + length - 1
    ends = np.flatnonzero(np.append(key[1:] != key[:-1], True)) + 1
    cuts = ends[np.flatnonzero(np.diff(np.cumsum(size)[ends - 1] // INDEX_BYTES, append=-1))]
    for a, b in zip([0, *cuts], cuts):
        part = table.slice(a, b - a).combine_chunks()
        data = np.frombuffer(b"".join(part["context"].to_pylist()), np.uint8)
        found = repeated_starts(data, size[a:b], size[a:b] - length + 1, part["copies"].to_numpy(), length)
        edge = np.diff(np.concatenate([[0], found.view(np.int8), [0]]))
        low, high = np.flatnonzero(edge > 0), np.flatnonzero(edge < 0)
        first = np.cumsum(size[a:b] + 1) - size[a:b] - 1
        context = np.searchsorted(first, low, side="right") - 1
        yield pa.RecordBatch.from_arrays([
            part["key"].combine_chunks().take(pa.array(context)), part["whole"].combine_chunks().take(pa.array(context)),
            pa.array(low - first[context]), pa.array(high - first[context]),
        ], ["key", "whole", "low", "high"])


def with_bytes(distinct: DataFrame, rows: DataFrame, length: int) -> DataFrame:
    """Distinct contexts with their bytes, read from the text that each was found in."""
    wanted = distinct.groupBy("at.id").agg(F.collect_list(F.struct("at.start", "at.n", "key", "whole", "copies", "large")).alias("wanted"))
    return (
        rows.join(wanted, "id").select("text", F.inline("wanted"))
        .select("key", "whole", "copies", "large", "n", F.expr(f"substring(text, int(start) + 1, n + {length - 1})").alias("context"))
        .where(F.octet_length("context") == F.col("n") + length - 1)
    )


def string_hashes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """One row for each start in the contexts, with the hash of its ``length`` bytes."""
    for batch in batches:
        for part in (batch.slice(at, HASH_BYTES // length) for at in range(0, batch.num_rows, HASH_BYTES // length)):
            n = part.column("n").to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(n)), n)
            inner = np.arange(len(row)) - (np.cumsum(n) - n)[row]
            hashes = gram_hashes(np.frombuffer(b"".join(part.column("context").to_pylist()), np.uint8), length)
            yield pa.RecordBatch.from_arrays([
                *(part.column(c).take(pa.array(row)) for c in ("key", "whole")), pa.array(inner), pa.array(inner + 1),
                part.column("copies").take(pa.array(row)), pa.array(hashes[np.arange(len(row)) + row * (length - 1)].view(np.int64)),
            ], ["key", "whole", "low", "high", "copies", "string"])


def small_keys(batches: Iterator[pa.RecordBatch], rest: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches up to the first context of a large key; what follows it in its batch goes to ``rest``."""
    for batch in batches:
        n = batch.num_rows - batch.column("large").true_count
        yield batch.slice(0, n)
        if n < batch.num_rows:
            rest.append(batch.slice(n))
            return


def mark_large(starts: DataFrame) -> DataFrame:
    """Runs [low, high) of repeated starts in contexts whose keys are too large for one task."""
    repeated = written(starts.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string"), "repeated-strings")
    at = F.sort_array(F.collect_list("low")).alias("at")
    marked = join_small(starts, repeated, ["string"], "left_semi").groupBy("key", "whole").agg(at)
    low = F.filter("at", lambda x, i: (i == 0) | (F.get("at", i - 1) != x - 1))
    high = F.filter("at", lambda x, i: (i == F.size("at") - 1) | (F.get("at", i + 1) != x + 1))
    return marked.select("key", "whole", F.inline(F.zip_with(low, high, lambda a, b: F.struct(a.alias("low"), (b + 1).alias("high")))))


def cut_spans(text: bytes, spans: list[dict], characters: bool = False) -> tuple[bytes, int]:
    """The text without the spans, which may overlap, and the number of separate pieces taken out.

    With ``characters``, a UTF-8 character that a piece covers only in part stays whole.
    """
    pieces: list[list[int]] = []
    for low, high in sorted((s["low"], s["high"]) for s in spans):
        if pieces and low <= pieces[-1][1]:
            pieces[-1][1] = max(pieces[-1][1], high)
        else:
            pieces.append([low, high])
    if characters:
        inside = lambda at: at < len(text) and text[at] & 0xC0 == 0x80
        for piece in pieces:
            while piece[0] < piece[1] and inside(piece[0]):
                piece[0] += 1
            while piece[0] < piece[1] and inside(piece[1]):
                piece[1] -= 1
        pieces = [p for p in pieces if p[0] < p[1]]
    ends = [0, *(high for _, high in pieces)]
    return b"".join(text[a:b] for a, b in zip(ends, [*(low for low, _ in pieces), len(text)], strict=True)), len(pieces)


def remove_repeats(docs: DataFrame, row_id: str = "doc_id", text: str = "text", length: int = 400, characters: bool = False) -> DataFrame:
    """Return (``row_id``, ``n_bytes``, ``kept``, ``n_spans``) for every row.

    ``kept`` is the UTF-8 text, as bytes, without each byte covered by a string
    of ``length`` bytes that also starts anywhere else, in the same document
    or another; ``n_spans`` counts the separate pieces removed.  A repeat may
    begin or end inside a character; with ``characters``, such a character
    stays, so that ``kept`` is valid text.  A null text
    is empty, texts shorter than ``length`` stay whole, and an empty table
    gives an empty result.  A row without ``row_id`` stays whole.  ``length``
    must be a multiple of four and ``row_id`` a unique integer.
    """
    rows = docs.select(F.col(row_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    found = written(all_contexts(rows, length), "contexts")
    # Written first, so that the join reads plain shuffles, of which Spark can split a hot key.
    often = written(found.groupBy("key").agg(F.count("*").alias("n"), F.max("again").alias("again")).where("n > 1 or again").select("key"), "shared-keys")
    found = written(join_small(found.drop("again"), often, ["key"], "left_semi"), "shared-contexts")
    distinct = written(found.groupBy("key", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("id", "start", "n")).alias("at")), "distinct-contexts")
    sizes = distinct.groupBy("key").agg(F.sum(F.col("at.n") + length - 1).alias("size"))
    large = written(sizes.where(F.col("size") > MERGE_BYTES).select("key", F.lit(True).alias("large")), "large-keys")
    distinct = join_small(distinct, large, ["key"]).withColumn("large", F.coalesce("large", F.lit(False)))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for runs in mark_repeats(small_keys(batches, rest), length):
            none = pa.nulls(runs.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays([*runs.columns, none, none], [*runs.schema.names, "copies", "string"])
        yield from string_hashes(chain(rest, batches), length)

    # A large key's contexts are dealt out one by one, and come after the small keys.
    dealt = with_bytes(distinct, rows, length).repartition("key", F.when(F.col("large"), F.col("whole"))).sortWithinPartitions("large", "key")
    marked = written(dealt.mapInArrow(mark, "key long, whole long, low long, high long, copies long, string long"), "marks")
    marks = marked.where("string is null").select("key", "whole", "low", "high")
    if not large.isEmpty():
        marks = marks.union(mark_large(marked.where("string is not null")))
    spans = found.join(marks, ["key", "whole"]).groupBy("id").agg(
        F.collect_list(F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high") + length - 1).alias("high"))).alias("spans")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, CUT_ROWS) for whole in batches for at in range(0, whole.num_rows, CUT_ROWS)):
            kept, n = [], []
            texts = batch.column("text")
            for value, removed in zip(texts, batch.column("spans"), strict=True):
                rest = cut_spans(value.as_py(), removed.as_py(), characters) if removed.is_valid else (value.as_py(), 0)
                kept.append(rest[0])
                n.append(rest[1])
            sizes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sizes, pa.array(kept, pa.binary()), pa.array(n, pa.int64())], ["id", "n_bytes", "kept", "n_spans"])

    return rows.join(spans, "id", "left").mapInArrow(cut, "id long, n_bytes long, kept binary, n_spans long").withColumnRenamed("id", row_id)
