"""Find stretches of a text that repeat themselves at once, as looping generators write them.

A run is a longest stretch of words with one period: words that far apart are
equal.  Every run holds a Lyndon root, a period-long piece that is smaller
than each of its own tails, under the order of the words or the reverse one.

1. Suffixes are grouped by their longest Lyndon prefix: the first phase of
   a linear suffix sorter, from the highest group down.  Sorting within the
   groups would be its second phase and is not needed.
2. Each such piece whose next copy follows is extended both ways, as far as
   the words agree at its distance.

A run of four periods holds each of its words four times, so texts are first
cut at words that are too rare; in most texts nothing is left to search.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dairycast.llm.words import AT_SPACES, word_codes

#: Text whose words are searched together.
TEXT_BYTES = 1 << 18
RUN = "struct<start: long, length: long, period: long>"


def lyndon_lengths(symbols: Sequence[int]) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place of ``symbols``.

    Groups are handled from the highest down.  Each suffix of a group looks for
    the nearest suffix before it that is still to be handled.  That one's prefix
    grows by the group's, as often as it is looked at, and it moves to a new
    group right above its old one.
    """
    # Places count from 1, so that 0 means none.
    group = [0, *symbols]
    members: dict[int, list[int]] = defaultdict(list)
    for place, symbol in enumerate(symbols, 1):
        members[symbol].append(place)
    order = sorted(members)
    below = dict(zip(order, [None, *order]))
    above = dict(zip([None, *order], order))
    size = dict.fromkeys(order, 1)
    fresh = order[-1] + 1 if order else 0
    waiting = list(range(len(group)))
    lengths = np.zeros(len(group), np.int64)
    at = order[-1] if order else None
    while at is not None:
        places = [i for i in members.pop(at) if group[i] == at]
        lengths[places] = size[at]
        for i in places:
            waiting[i] = i - 1
        looked_at: Counter[int] = Counter()
        for i in places:
            before = waiting[i]
            while waiting[before] != before:
                waiting[before] = before = waiting[waiting[before]]
            waiting[i] = before
            if before:
                looked_at[before] += 1
        moves = defaultdict(list)
        for place, times in looked_at.items():
            moves[-times, group[place]].append(place)
        for times, old in sorted(moves):
            members[fresh] = moves[times, old]
            for place in moves[times, old]:
                group[place] = fresh
            size[fresh] = size[old] - times * size[at]
            upper = above[old]
            below[fresh], above[fresh], below[upper], above[old] = old, upper, fresh, fresh
            fresh += 1
        at = below[at]
    return lengths[1:]


def substring_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4 ... symbols, a number for the string of that length at each place, equal for equal strings."""
    ranks = [symbols]
    while (step := 1 << len(ranks)) <= len(symbols):
        last = ranks[-1]
        pairs = last[: len(last) - step // 2] * (last.max() + 1) + last[step // 2 :]
        ranks.append(np.unique(pairs, return_inverse=True)[1])
    return ranks


def agreement(ranks: list[np.ndarray], low: np.ndarray, high: np.ndarray, back: bool) -> np.ndarray:
    """How many symbols agree from ``low`` and ``high`` on, or before them."""
    reach = np.zeros(len(low), np.int64)
    for k in reversed(range(len(ranks))):
        one, other = (low - reach - (1 << k), high - reach - (1 << k)) if back else (low + reach, high + reach)
        same = (one >= 0) & (other < len(ranks[k]))
        same[same] = ranks[k][one[same]] == ranks[k][other[same]]
        reach[same] += 1 << k
    return reach


def find_runs(symbols: np.ndarray, repeats: int, least: int) -> np.ndarray:
    """Rows (start, length, period) of the runs in ``symbols``, sorted; ``repeats`` must be three or more."""
    found, ranks = [], None
    for ordered in (symbols, symbols.max(initial=0) - symbols):
        period = lyndon_lengths(ordered.tolist())
        start = np.flatnonzero(np.arange(len(symbols)) + 2 * period <= len(symbols))
        period = period[start]
        # The first root in a run has a copy right behind it.
        again = (symbols[start] == symbols[start + period]) & (symbols[start + period - 1] == symbols[start + 2 * period - 1])
        start, period = start[again], period[again]
        if not len(start):
            continue
        ranks = ranks or substring_ranks(symbols)
        before = agreement(ranks, start, start + period, True)
        length = before + period + agreement(ranks, start, start + period, False)
        long = length >= np.maximum(least, repeats * period)
        found.append(np.stack([start - before, length, period], 1)[long])
    return np.unique(np.concatenate([np.zeros((0, 3), np.int64), *found])[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def crowded_places(codes: np.ndarray, first: np.ndarray, repeats: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose words are frequent enough around them to lie in a run, and the stretch that each is in.

    Stretches are cut at every word met less than ``repeats`` times in them,
    again and again until none is.
    """
    word = np.unique(codes, return_inverse=True)[1]
    place = np.arange(len(codes))
    stretch = np.repeat(np.arange(len(first) - 1), np.diff(first))
    while len(place):
        _, which, times = np.unique(stretch * len(codes) + word[place], return_inverse=True, return_counts=True)
        keep = (times[which] >= repeats) & (np.bincount(stretch)[stretch] >= least)
        if keep.all():
            break
        place, stretch = place[keep], stretch[keep]
        cut = np.ones(len(place), bool)
        cut[1:] = (np.diff(place) > 1) | (np.diff(stretch) > 0)
        stretch = np.cumsum(cut) - 1
    return place, stretch


def runs_of_texts(texts: list[bytes], repeats: int, least: int) -> list[np.ndarray]:
    """The runs of each text, as rows (start, length, period) in words."""
    codes, first = word_codes(texts, AT_SPACES)
    place, stretch = crowded_places(codes, first, repeats, least)
    found = np.zeros((0, 3), np.int64)
    if len(place):
        # Stretches are searched as one sequence, each closed by a symbol of its own.
        ends = np.append(np.flatnonzero(np.diff(stretch)), len(place) - 1) + 1
        word = np.unique(codes[place], return_inverse=True)[1]
        symbols = np.insert(word, ends, word.max() + 1 + np.arange(len(ends)))
        found = find_runs(symbols, repeats, least)
        found[:, 0] = np.insert(place, ends, -1)[found[:, 0]]
    text = np.searchsorted(first, found[:, 0], side="right") - 1
    found[:, 0] -= first[text]
    return np.split(found, np.searchsorted(text, np.arange(1, len(texts)))) if texts else []


def without_repeats(text: bytes, runs: np.ndarray) -> bytes:
    """The words of ``text``, parted by single spaces, with only the first period of each run."""
    words = text.split()
    if len(runs):
        kept = np.ones(len(words), bool)
        for start, length, period in runs.tolist():
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, row_id: str = "doc_id", text: str = "text", repeats: int = 4, least: int = 6) -> DataFrame:
    """Return (``row_id``, ``runs``, ``collapsed``) for every row.

    Words are parted by white space and count from 0.  ``runs`` lists every run
    of at least ``repeats`` (three or more) periods and ``least`` words, by start
    and period.  ``collapsed`` holds the words, parted by single spaces, without
    those that any run repeats.  A null text has no words; repeated rows give
    repeated results, and an empty table an empty one.  Texts are searched
    where they lie, so nothing is shuffled.
    """
    kind = docs.schema[row_id].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            group = np.cumsum([len(t) for t in texts]) // TEXT_BYTES
            for at, stop in zip(*(e.tolist() for e in (np.flatnonzero(np.diff(group, prepend=-1)), np.flatnonzero(np.diff(group, append=-1)) + 1))):
                part = texts[at:stop]
                runs = runs_of_texts(part, repeats, least)
                rows = np.concatenate(runs)
                offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
                values = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)], fields=list(run))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, stop - at), pa.ListArray.from_arrays(offsets, values),
                    pa.array([without_repeats(t, r) for t, r in zip(part, runs, strict=True)], pa.binary()),
                ], [row_id, "runs", "collapsed"])

    return docs.select(row_id, text).mapInArrow(search, f"`{row_id}` {kind}, runs array<{RUN}>, collapsed binary")


def strongest(runs: Column) -> Column:
    """The run with the most periods, parts of one included; of equals the one that comes first."""
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    return F.reduce(runs, F.lit(None).cast(RUN), lambda best, run: F.when(more(best, run), run).otherwise(best))
