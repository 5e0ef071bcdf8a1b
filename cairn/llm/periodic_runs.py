"""Runs of periodically repeated words, found by enumerating maximal pairs.

A maximal pair is a repeated stretch of words whose two places are preceded by
different words and followed by different words.  If the places are closer
together than a third of the stretch's length, the pair covers a run of exponent
four or more from end to end, and nothing has to be extended afterwards.  Pairs
come from the tree of LCP intervals of the sorted suffixes, taken bottom-up: each
interval keeps its places in lists by the word to their left, and when intervals
join, places are paired across different lists only.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.words import joined_words, mix, span_hashes, word_spans

LEAST_LENGTH = 6
LEAST_EXPONENT = 4
# The shortest repeated stretch in a run: one word less than the shortest run.
_LEAST_SHARED = LEAST_LENGTH - 1
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RUN_TYPE = "struct<start: long, length: long, period: long>"


def _runless(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Marks the words that no run can contain.

    A word of a run occurs at least four times in it.  So a word that is rarer in
    its text ends any run, and the stretches between such words count as texts of
    their own, until nothing changes much.
    """
    out, part = np.zeros(len(words), dtype=bool), text.astype(np.uint64)
    left = np.arange(len(words))
    while len(left):
        keys = words[left] ^ mix(part[left] + np.uint64(1))
        order = np.argsort(keys)
        keys = keys[order]
        edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
        rare = np.zeros(len(left), dtype=bool)
        rare[order] = np.repeat(np.diff(edges) < LEAST_EXPONENT, np.diff(edges))
        out[left[rare]] = True
        if rare.sum() * 20 < len(left):
            break
        part = np.cumsum(out, dtype=np.uint64) + text.astype(np.uint64)
        left = left[~rare]
    return out


class _Suffixes:
    """The suffixes of a sequence of symbols in an order that keeps equal beginnings together.

    ``levels[k]`` ranks each place by its next 2^k symbols; equal ranks mean equal
    symbols.  A symbol that occurs once ends every shared beginning.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.order = np.argsort(symbols, kind="stable")
        rank = np.empty(n + 1, dtype=np.int64)
        rank[self.order] = self._ranks(symbols[self.order], np.arange(n))
        rank[n] = -1
        self.levels, width = [rank], 1
        tied = self._tied(rank, np.arange(n))
        while len(tied):
            places = self.order[tied]
            second = rank[np.minimum(places + width, n)]
            # Tied places stay within their stretch of the order.
            moved = np.lexsort((second, rank[places]))
            places, second = places[moved], second[moved]
            self.order[tied] = places
            first = rank[places]
            new = np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
            rank = rank.copy()
            rank[places] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
            self.levels.append(rank)
            tied, width = self._tied(rank, tied), 2 * width

    @staticmethod
    def _ranks(values: np.ndarray, at: np.ndarray) -> np.ndarray:
        new = np.concatenate([[True], values[1:] != values[:-1]])
        return at[np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))]

    def _tied(self, rank: np.ndarray, among: np.ndarray) -> np.ndarray:
        own = rank[self.order[among]]
        same = np.concatenate([[False], own[1:] == own[:-1], [False]])
        return among[same[1:] | same[:-1]]

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and ``b`` have in common."""
        length, n = np.zeros(len(a), dtype=np.int64), len(self.order)
        for k in range(len(self.levels) - 1, -1, -1):
            x, y = np.minimum(a + length, n), np.minimum(b + length, n)
            length += np.where((self.levels[k][x] == self.levels[k][y]) & (x != y), 1 << k, 0)
        return length


class _Places:
    """The places of an interval in ascending order, all together and by the word to their left."""

    def __init__(self, place: int, left: int):
        self.all = [place]
        self.by_left = {left: [place]}

    def join(self, other: _Places, left: np.ndarray, shared: int, found: list[tuple[int, int, int]]) -> _Places:
        """Take over the places of ``other``, which share ``shared`` words with these, and note the maximal pairs."""
        large, small = (self, other) if len(self.all) >= len(other.all) else (other, self)
        reach = shared // (LEAST_EXPONENT - 1)
        for place in small.all:
            own = left[place]
            begin, end = bisect_left(large.all, place - reach), bisect_right(large.all, place + reach)
            if end - begin <= len(large.by_left):
                near = [q for q in large.all[begin:end] if left[q] != own]
            else:
                near = [q for word, places in large.by_left.items() if word != own
                        for q in places[bisect_left(places, place - reach):bisect_right(places, place + reach)]]
            for q in near:
                period = abs(q - place)
                if period + shared >= LEAST_LENGTH:
                    found.append((min(q, place), min(q, place) + period + shared, period))
        for place in small.all:
            insort(large.all, place)
            insort(large.by_left.setdefault(left[place], []), place)
        return large


def _maximal_pairs(places: list[int], shared: list[int], left: dict[int, int]) -> list[tuple[int, int, int]]:
    """Start, end and distance of the close maximal pairs among suffixes given in order.

    ``shared[i]`` is what the suffixes at ``places[i]`` and ``places[i + 1]`` have in common.
    """
    found: list[tuple[int, int, int]] = []
    open_intervals: list[tuple[int, _Places]] = []
    for place, length in zip(places, [*shared, 0]):
        current = _Places(place, left[place])
        while open_intervals and open_intervals[-1][0] >= length:
            depth, earlier = open_intervals.pop()
            current = earlier.join(current, left, depth, found)
        open_intervals.append((length, current))
    return found


def find_runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and periods of all runs, in the order of starts, then periods.

    ``words`` holds a hash for each word and ``text`` the number of its text, in
    ascending order.  A run stays within a text.
    """
    nothing = np.empty(0, dtype=np.int64)
    ends_run = _runless(words, text)
    # Words that can be in a run, with one symbol of its own where a stretch of them ends.
    usable = np.flatnonzero(~ends_run)
    if len(usable) < LEAST_LENGTH:
        return nothing, nothing, nothing
    cut = np.concatenate([[True], (usable[1:] != usable[:-1] + 1) | (text[usable[1:]] != text[usable[:-1]])])
    at = np.arange(len(usable)) + np.cumsum(cut)
    symbols = np.empty(at[-1] + 2, dtype=np.int64)
    _, numbers = np.unique(words[usable], return_inverse=True)
    # Words of different stretches are different symbols, as pairs across them mean nothing.
    stretch = np.cumsum(cut)
    keys = mix(numbers.astype(np.uint64) + (stretch.astype(np.uint64) << np.uint64(32)))
    _, symbols[at] = np.unique(keys, return_inverse=True)
    single = np.ones(len(symbols), dtype=bool)
    single[at] = False
    symbols[single] = len(symbols) + np.arange(single.sum())
    origin = np.zeros(len(symbols), dtype=np.int64)
    origin[at] = usable

    suffixes = _Suffixes(symbols)
    order = suffixes.order
    level = suffixes.levels[min(2, len(suffixes.levels) - 1)]
    close = np.flatnonzero(level[order[1:]] == level[order[:-1]])
    lengths = suffixes.shared(order[close], order[close + 1])
    close, lengths = close[lengths >= _LEAST_SHARED], lengths[lengths >= _LEAST_SHARED]
    found: list[tuple[int, int, int]] = []
    firsts = np.flatnonzero(np.concatenate([[True], close[1:] != close[:-1] + 1])) if len(close) else nothing
    for a, z in zip(firsts, [*firsts[1:], len(close)]):
        places = order[close[a]:close[z - 1] + 2]
        if np.diff(np.sort(places)).min() * (LEAST_EXPONENT - 1) <= lengths[a:z].max():
            own = places.tolist()
            found += _maximal_pairs(own, lengths[a:z].tolist(), dict(zip(own, symbols[places - 1].tolist())))
    if not found:
        return nothing, nothing, nothing
    starts, ends, periods = np.array(sorted(found), dtype=np.int64).T
    # The same stretch also shows at multiples of its period, which come behind it.
    first = np.concatenate([[True], (starts[1:] != starts[:-1]) | (ends[1:] != ends[:-1])])
    starts, ends, periods = starts[first], ends[first], periods[first]
    begins = origin[starts]
    order = np.lexsort((periods, begins))
    return begins[order], (begins + ends - starts)[order], periods[order]


def _best(runs: list[tuple[int, int, int]]) -> tuple[int, int, int]:
    """The run with the greatest length / period, compared exactly; the first one on ties."""
    best = runs[0]
    for run in runs[1:]:
        if run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


def periodic_runs(documents: DataFrame) -> DataFrame:
    """The runs of repeated words in each document, and its text without the repetitions.

    A run is a longest possible stretch of consecutive words with smallest period
    q, at least six words and four periods long; words differ if any character
    does.  ``runs`` lists start, length and period by start, then period.
    ``best`` is the run with the greatest length / period, the first on ties, or
    null.  ``collapsed`` has the words left when each run keeps its first q words,
    joined by one space.  A null text counts as empty.  One row for each row of
    ``documents``: ``doc_id`` and these columns.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, cuts, word_starts, word_stops in word_spans(batch.column("text")):
                edges = np.searchsorted(word_starts, cuts)
                text = np.repeat(np.arange(last - first), np.diff(edges))
                starts, ends, periods = find_runs(mix(span_hashes(data, word_starts, word_stops, exact=True)), text)
                dropped = np.zeros(len(word_starts) + 1, dtype=np.int64)
                np.add.at(dropped, starts + periods, 1)
                np.add.at(dropped, ends, -1)
                kept = np.cumsum(dropped[:-1]) == 0
                of_text = np.searchsorted(starts, edges)
                runs = [[(s, n, p) for s, n, p in zip((starts[a:z] - edge).tolist(), (ends[a:z] - starts[a:z]).tolist(), periods[a:z].tolist())]
                        for a, z, edge in zip(of_text[:-1], of_text[1:], edges[:-1])]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, last - first),
                    pa.array([[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs], pa.list_(_RUN)),
                    pa.array([dict(zip(("start", "length", "period"), _best(own))) if own else None for own in runs], _RUN),
                    pa.array(joined_words(data, cuts, word_starts, word_stops, kept), pa.binary()).cast(pa.string()),
                ], ["doc_id", "runs", "best", "collapsed"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        search, f"doc_id {id_type}, runs array<{_RUN_TYPE}>, best {_RUN_TYPE}, collapsed string")


def run_digests(documents: DataFrame) -> DataFrame:
    """One narrow row for each document: its number of runs, the best one, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return periodic_runs(documents).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
