"""Runs of words that repeat with a period, found as maximal pairs.

A stretch with smallest period ``p`` and length ``n`` is a context of ``n - p``
words that occurs at its start and again ``p`` words later, with different
words before and after both. Such maximal pairs are read off the intervals of
the suffix array, bottom up. So a run comes out with its full extent, and
neighbouring words need not be tried.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_WORDS = 1 << 20
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def recurring(ids: np.ndarray, length: int) -> bool:
    """Whether some stretch of ``length`` words may occur twice; false means never."""
    if len(ids) <= length:
        return False
    sums = np.zeros(len(ids) + 1, np.uint64)
    scrambled = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    np.cumsum(scrambled ^ (scrambled >> np.uint64(29)), out=sums[1:])
    windows = np.sort(sums[length:] - sums[:-length])
    return bool((windows[1:] == windows[:-1]).any())


def suffix_order(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``ids`` in order, and how many words each shares with the one before it.

    Prefixes are ranked by doubling their length until all differ. The ranks
    of every length are kept, so shared lengths come from comparing them,
    longest first.
    """
    n, width = len(ids), 1
    ranks = [np.unique(ids, return_inverse=True)[1]]
    while True:
        rest = np.zeros(n, np.int64)
        rest[:-width] = ranks[-1][width:] + 1
        keys = ranks[-1] * (n + 1) + rest
        order = np.argsort(keys, kind="stable")
        new = np.concatenate(([0], np.cumsum(np.diff(keys[order]) != 0)))
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            break
        ranks.append(rank)
        width *= 2
    shared = np.zeros(n, np.int64)
    one, other = order[1:].copy(), order[:-1].copy()
    for level in range(len(ranks) - 1, -1, -1):
        both = np.flatnonzero(np.maximum(one, other) < n)
        equal = both[ranks[level][one[both]] == ranks[level][other[both]]]
        for places in (one, other):
            places[equal] += 1 << level
        shared[1 + equal] += 1 << level
    return order, shared


def maximal_pairs(order: list[int], shared: list[int], before: list[int], least: int, periods: int
                  ) -> Iterator[tuple[int, int, int]]:
    """``(start, distance, shared words)`` of maximal pairs whose distance makes them runs.

    Intervals are closed deepest first. Each keeps its suffixes by place, and
    ``before`` gives the class of each, the word to its left. When two
    intervals join, the smaller one's suffixes are set beside their neighbours
    in the larger: at such a distance, those between would imply a shorter period.
    Neighbours of one class go on to the left and are no maximal pair.
    """
    def joined(one: list[int], other: list[int], depth: int) -> list[int]:
        large, small = (one, other) if len(one) >= len(other) else (other, one)
        reach, places = depth // (periods - 1), []
        for place in small:
            at = bisect_left(large, place)
            places.append(at)
            if at and place - large[at - 1] <= reach and before[place] != before[large[at - 1]]:
                found.append((large[at - 1], place - large[at - 1], depth))
            if at < len(large) and large[at] - place <= reach and before[place] != before[large[at]]:
                found.append((place, large[at] - place, depth))
        if len(small) == 1:
            large.insert(places[0], small[0])
        else:
            large += small
            large.sort()
        return large

    found: list[tuple[int, int, int]] = []
    open_intervals: list[tuple[int, list[int]]] = []
    for suffix, depth in zip(order, shared[1:] + [0] * bool(order), strict=True):
        held = [suffix]
        while open_intervals and open_intervals[-1][0] > depth:
            deeper, places = open_intervals.pop()
            held = joined(places, held, deeper)
        if depth >= least:
            if open_intervals and open_intervals[-1][0] == depth:
                held = joined(open_intervals.pop()[1], held, depth)
            open_intervals.append((depth, held))
        yield from found
        found.clear()


def runs_of(texts: list[np.ndarray], min_words: int, min_periods: int) -> list[list[tuple[int, int, int]]]:
    """The runs ``(start, length, period)`` of each text, given as arrays of word numbers.

    Each word number is at least 0. All texts share one suffix array, parted
    by numbers that occur once.
    """
    least = -(-min_words * (min_periods - 1) // min_periods)
    parts, starts, size = [np.array([-1])], [], 1
    for number, ids in enumerate(texts):
        starts.append(size)
        parts += [ids, np.array([-2 - number])]
        size += len(ids) + 1
    ids = np.concatenate(parts)
    order, shared = suffix_order(ids)
    close = np.flatnonzero((shared >= least) | np.append(shared[1:] >= least, False))
    before = np.concatenate(([0], ids[:-1])).tolist()
    periods: dict[tuple[int, int], int] = {}
    for start, distance, depth in maximal_pairs(
            order[close].tolist(), shared[close].tolist(), before, least, min_periods):
        if depth + distance >= min_words:
            key = start, depth + distance
            periods[key] = min(distance, periods.get(key, distance))
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if periods:
        found = sorted((start, length, period) for (start, length), period in periods.items())
        owners = np.searchsorted(starts, [f[0] for f in found], side="right") - 1
        for owner, (start, length, period) in zip(owners.tolist(), found, strict=True):
            out[owner].append((start - starts[owner], length, period))
    for runs in out:
        runs.sort(key=lambda run: (run[0], run[2]))
    return out


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run contains after its first period, joined by spaces."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return b" ".join(words)


def find_runs(docs: DataFrame, min_words: int = 24, min_periods: int = 3) -> DataFrame:
    """Find every periodic run of words in the rows of ``docs(doc_id, text, ...)``.

    Returns one row per row of ``docs``: ``doc_id``, ``runs`` (``start`` and
    ``length`` in words and the smallest ``period``, by start, then period) and
    ``text`` (each run cut to its first period, words joined by one space). A
    run has ``min_words`` words and ``min_periods`` periods at least, and no
    neighbouring word continues it. Words are parted by ASCII white space and
    compared exactly.

    Only texts in which a long enough stretch recurs get a suffix array, many short
    ones together. Null and empty texts have no runs and give an empty text. Rows
    are judged one by one, so repeated ids do not matter. An empty table gives an
    empty result, and further columns are ignored.
    """
    least = -(-min_words * (min_periods - 1) // min_periods)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[bytes] = []
            runs: list[list[tuple[int, int, int]]] = [[] for _ in range(batch.num_rows)]
            waiting: list[tuple[int, np.ndarray, list[bytes]]] = []

            def settle() -> None:
                found = runs_of([ids for _, ids, _ in waiting], min_words, min_periods)
                for (row, _, words), own in zip(waiting, found, strict=True):
                    runs[row], texts[row] = own, collapsed(words, own)
                waiting.clear()

            held = 0
            for row, text in enumerate(batch.column(1).cast(pa.binary())):
                words = (text.as_py() or b"").split()
                texts.append(b"" if len(words) >= min_words else b" ".join(words))
                if len(words) < min_words:
                    continue
                numbers: dict[bytes, int] = {}
                ids = np.array([numbers.setdefault(w, len(numbers)) for w in words])
                if not recurring(ids, least):
                    texts[row] = b" ".join(words)
                    continue
                waiting.append((row, ids, words))
                held += len(words)
                if held >= BATCH_WORDS:
                    settle()
                    held = 0
            if waiting:
                settle()
            listed = [[{"start": s, "length": n, "period": p} for s, n, p in own] for own in runs]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(listed, RUNS), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string")


def run_digests(found: DataFrame) -> DataFrame:
    """What :func:`find_runs` found, in numbers: one row per document.

    ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` of the
    run with most periods (ties: the first by start, then period; null without runs); and
    hex digests of all runs, one ``start,length,period`` a line, and of the text.
    """
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"]))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
