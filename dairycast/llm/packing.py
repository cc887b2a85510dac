"""Pack tokenized documents into training sequences, planned on a histogram of lengths."""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dairycast.llm.common import ranked, written

#: Memory that a worker spends on words and their tokens before it starts afresh, and on each one besides its characters.
REMEMBERED_BYTES, ENTRY_BYTES = 160 << 20, 200
#: Characters of the longest word that is remembered.
LONGEST_WORD = 64
#: Marks that end a word without belonging to it.
CLOSING = (".", ",", ";", ":", "!", "?")


class WordTokenizer:
    """Tokenizes texts by remembering the tokens of each space-separated word.

    The tokenizer must never join text across a space or line end, nor a letter
    or digit with a closing mark behind it, which holds for vocabularies that
    drop white space and part words from punctuation.  Where it keeps words of
    ASCII letters whole, but for their case, these go straight to its model.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.held = 0
        self.direct = self.tokenizer.encode("Plain wORds", add_special_tokens=False).ids == [t.id for w in ("plain", "words") for t in self.tokenizer.model.tokenize(w)]

    def look_up(self, words: set[str]) -> None:
        """Tokenize words that aren't known, each without its closing mark where that makes it a known one."""
        ends = {w: w[:-1] for w in words if w.endswith(CLOSING) and w[-2:-1].isalnum()}
        stems = [w for w in {*(ends.get(w, w) for w in words), *(w[-1] for w in ends)} if w not in self.known]
        plain = {w for w in stems if w.isascii() and w.isalpha()} if self.direct else set()
        for word in plain:
            self.remember(word, array("I", [t.id for t in self.tokenizer.model.tokenize(word.lower())]).tobytes())
        others = [w for w in stems if w not in plain]
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.remember(word, array("I", found.ids).tobytes())
        for word, stem in ends.items():
            self.remember(word, self.known[stem] + self.known[word[-1]])

    def remember(self, word: str, ids: bytes) -> None:
        self.known[word] = ids
        self.held += ENTRY_BYTES + 4 * len(word) + len(ids)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit numbers."""
        words = text.replace("\n", " ").split(" ")
        if new := set(words).difference(self.known):
            if self.held > REMEMBERED_BYTES:
                self.known, self.held, new = {}, 0, set(words)
            self.look_up(new)
        ids = b"".join(map(self.known.__getitem__, words))
        for word in new:
            if len(word) > LONGEST_WORD:
                for known in {word, word[:-1]} & self.known.keys():
                    self.held -= ENTRY_BYTES + 4 * len(known) + len(self.known.pop(known))
        return ids


@lru_cache(1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer, kept from task to task; Spark's tasks are its parallelism."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, row_id: str, text: str, tokenizer: str, capacity: int, end: int, keep_ids: bool) -> DataFrame:
    """Cut each document's tokens, closed by the ``end`` id, into pieces of at most ``capacity``."""
    names = [row_id, "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.binary()] * keep_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for batch in batches:
            rows = []
            for doc, value in zip(batch.column(0), batch.column(1), strict=True):
                ids = encoder.encode(value.as_py() or "") + end.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc.as_py(), piece, at // 4, len(part) // 4, crc32(part), *[part] * keep_ids))
            columns = zip(*rows, strict=True) if rows else [()] * len(names)
            types = [batch.schema.field(0).type, *kinds]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    kind = docs.schema[row_id].dataType.simpleString()
    shape = f"{row_id} {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select(row_id, text).mapInArrow(cut, shape)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Plan sequences for ``counts`` pieces of each length, longest first.

    Each piece goes to the open sequence with the least free space that holds
    it.  Sequences filled alike are handled as one group, so the work depends
    on the number of lengths and not of pieces.  Returns runs (length, first
    rank, end rank, first sequence, offset): rank ``first + i`` of that length
    goes to sequence ``sequence + i``.
    """
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)
    spaces: list[int] = []
    runs, opened = [], 0

    def add(space: int, sequence: int, n: int) -> None:
        if not groups[space]:
            insort(spaces, space)
        groups[space].append((sequence, n))

    for length in sorted(counts, reverse=True):
        rank, stop = 0, counts[length]
        while rank < stop:
            at = bisect_left(spaces, length)
            if at == len(spaces):
                n = -(-(stop - rank) // (capacity // length))
                add(capacity, opened, n)
                opened += n
                continue
            space = spaces[at]
            sequence, n = groups[space].pop()
            if not groups[space]:
                spaces.pop(at)
            taken = min(n, stop - rank)
            runs.append((length, rank, rank + taken, sequence, capacity - space))
            rank += taken
            if n > taken:
                add(space, sequence + taken, n - taken)
            if space > length:
                add(space - length, sequence, taken)
    return runs


def pack(docs: DataFrame, tokenizer: str, row_id: str = "doc_id", text: str = "text", capacity: int = 4096, end: int = 1, keep_ids: bool = False) -> DataFrame:
    """Pack documents into as few sequences of ``capacity`` tokens as best-fit finds.

    Only documents longer than a sequence are cut.  Returns a row per piece:
    ``row_id``, ``piece``, ``start`` in its document, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset`` there, and ``ids`` if wanted.  The driver
    sees one count per length, at most ``capacity`` of them; pieces then take
    their places by rank within their length.  A null or empty text is the
    ``end`` id alone; no documents give no rows; ``row_id`` must be unique.
    """
    pieces = written(token_pieces(docs, row_id, text, tokenizer, capacity, end, keep_ids), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = docs.sparkSession.createDataFrame(best_fit(counts, capacity), "length long, first long, stop long, sequence long, offset long")
    places = plan.groupBy("length").agg(F.collect_list(F.struct("first", "stop", "sequence", "offset")).alias("_runs"))
    run = F.filter("_runs", lambda r: (r["first"] <= F.col("_rank")) & (F.col("_rank") < r["stop"]))[0]
    return (
        ranked(pieces, ["length"], [row_id, "piece"], "_rank")
        .join(F.broadcast(places), "length")
        .withColumn("_run", run)
        .select(
            row_id, "piece", "start", "length", "ids_crc32",
            (F.col("_run.sequence") + F.col("_rank") - F.col("_run.first")).alias("sequence_id"),
            F.col("_run.offset").alias("offset"),
            *["ids"] * keep_ids,
        )
    )
