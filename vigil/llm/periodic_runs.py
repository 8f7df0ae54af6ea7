"""Stretches of a text in which a group of words repeats over and over."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vigil.llm.tables import text_or_empty
from vigil.session import ship_package

#: Fewest words of a run.
SHORTEST = 12


def sorted_suffixes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in order, and how many words each shares with the one before (first: 0).

    Stretches of 1, 2, 4, ... words are ranked until no two are equal; the same ranks then give the
    common words.
    """
    ids: dict[bytes, int] = {}
    rank = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    n, size, levels, distinct = len(words), 1, [], len(ids)
    while distinct < n:
        levels.append(np.append(rank, -1))
        after = np.zeros(n, np.int64)
        after[: n - size] = rank[size:] + 1
        values, rank = np.unique(rank * (n + 1) + after, return_inverse=True)
        distinct, size = len(values), 2 * size
    order = np.argsort(rank)
    a, b = order[:-1].copy(), order[1:].copy()
    for k in reversed(range(len(levels))):
        same = (levels[k][a] == levels[k][b]).astype(np.int64) << k
        a += same
        b += same
    return order, np.concatenate([np.zeros(min(n, 1), np.int64), b - order[1:]])


def partners(at: list[int], i: int, left: list[int], depth: int) -> Iterator[int]:
    """Positions of ``at`` at most ``depth`` from i whose left word is of another class than that of i.

    Stretches equal over ``depth`` words that overlap by half or more follow each other at equal
    distances, all with the same left word but the first.  Such a row of one class is passed in one step.
    """
    k, end = bisect_left(at, i - depth), bisect_right(at, i + depth)
    while k < end:
        if left[at[k]] != left[i]:
            yield at[k]
        elif k + 1 < end and left[at[k + 1]] == left[i] and 2 * (step := at[k + 1] - at[k]) <= depth:
            k += bisect_right(range(k + 1, end), at[k] - k * step, key=lambda x: at[x] - x * step) - 1
        k += 1


def maximal_pairs(order: np.ndarray, common: np.ndarray, left: list[int], least: int) -> list[tuple[int, int, int]]:
    """(i, j, length) of equal stretches of ``least`` words or more, at most their length apart, that neither side extends.

    Intervals of suffixes with a common start form a tree, walked from the leaves up.  Positions from
    different children differ in the next word, those of different classes in the word before.
    """
    pairs = []

    def joined(small: list[int], large: list[int], depth: int) -> list[int]:
        if len(small) > len(large):
            small, large = large, small
        pairs.extend((min(i, j), max(i, j), depth) for i in small for j in partners(large, i, left, depth))
        if 8 * len(small) > len(large):
            return sorted(large + small)
        for i in small:
            insort(large, i)
        return large

    used = np.flatnonzero((common >= least) | np.append(common[1:] >= least, False))
    parents: list[tuple[int, list[int]]] = []
    last: list[int] = []
    for depth, position in [*zip(common[used].tolist(), order[used].tolist()), (0, -1)]:
        while parents and parents[-1][0] >= max(depth, least):
            length, at = parents.pop()
            last = joined(last, at, length)
            if length == depth:
                break
        if depth >= least:
            parents.append((depth, last))
        last = [position]
    return pairs


def runs(words: list[bytes], shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start, then period.

    Words i to j + length of a maximal pair repeat with period j - i, and no neighbour goes on with
    it.  Of several periods of the same words the smallest counts.
    """
    order, common = sorted_suffixes(words)
    least = -(-shortest // 2)
    if not len(words) or common.max() < least:
        return []
    ids: dict[bytes, int] = {}
    left = [-1] + [ids.setdefault(w, len(ids)) for w in words[:-1]]
    found: dict[tuple[int, int], int] = {}
    for i, j, length in maximal_pairs(order, common, left, least):
        if j + length - i >= shortest:
            found[i, j + length] = min(j - i, found.get((i, j + length), j - i))
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapsed(words: list[bytes], found: list[tuple[int, int, int]]) -> bytes:
    """The words without those that a run repeats, joined by spaces."""
    kept = np.ones(len(words), bool)
    for start, length, period in found:
        kept[start + period : start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept)] if found else words)


def find_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Find the runs of every text, and the text with each run cut to its first period.

    A run is a stretch of at least ``shortest`` words in which words at a fixed distance, the period, are
    equal, that covers two periods or more and that no neighbouring word extends.  Words are separated
    by ASCII white space.  Each text is read whole, in memory in proportion to its length.  A null or
    empty text has no runs and collapses to ''; repeated rows stay.  Columns: doc_id, n_words, runs
    (array of start, length, period), collapsed.  Other columns of ``docs`` are left out.
    """
    ship_package(docs.sparkSession)

    spans = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, all_runs, short = [], [], []
            for text in batch["text"]:
                words = text.as_py().encode("utf-8").split()
                found = runs(words, shortest)
                counts.append(len(words))
                all_runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                short.append(collapsed(words, found).decode("utf-8"))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(all_runs, spans), pa.array(short, pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    columns = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(of, columns)
