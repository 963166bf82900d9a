"""Periodic runs in texts: the same few words over and over, as loops in crawled or generated text.

A run is a stretch of words that repeats with a period, at least ``times`` times, and that no
neighbouring word continues. All runs of a text are found by a suffix automaton. Its suffix links form
a tree in which the path from a word's state to the root holds all strings that end at this word.
Appending a word accesses its path as in a link-cut tree: the path splits into segments that share the
place where they last ended, and all of it gets the new place. If a segment has strings at least as
long as the distance between the two places, the text repeats itself there, and the repetition is
extended to a run. The automaton is complete before the first access, so its tree does not change and
the segments lie in stacks on heavy paths, which do what splay trees do for trees that change.

Few texts repeat themselves. Three words in a row that last came up long ago cannot be inside a run of a
short period, so sorting all three-word windows shows the few stretches that the automaton has to read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts are searched together until they have this many bytes.
SLICE_BYTES = 2_000_000

Run = tuple[int, int, int]


def _suffix_tree(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's links, the longest string of each state and the state of each prefix."""
    link, length, moves, last, prefixes = [-1], [0], [{}], 0, []
    for n, word in enumerate(words, 1):
        state, p = len(link), last
        link.append(0)
        length.append(n)
        moves.append({})
        while p >= 0 and word not in moves[p]:
            moves[p][word] = state
            p = link[p]
        if p >= 0:
            q = moves[p][word]
            if length[q] > length[p] + 1:
                copy = len(link)
                link.append(link[q])
                length.append(length[p] + 1)
                moves.append(moves[q].copy())
                link[q] = copy
                while p >= 0 and moves[p].get(word) == q:
                    moves[p][word] = copy
                    p = link[p]
                q = copy
            link[state] = q
        last = state
        prefixes.append(state)
    return link, length, prefixes


def _heavy_paths(link: list[int], length: list[int]) -> list[int]:
    """The top state of each state's heavy path."""
    order = np.argsort(length, kind="stable")[1:].tolist()
    size, heavy, head = [1] * len(link), [0] * len(link), list(range(len(link)))
    for state in reversed(order):
        up = link[state]
        size[up] += size[state]
        if not heavy[up] or size[state] > size[heavy[up]]:
            heavy[up] = state
    for state in order:
        if link[state] and heavy[link[state]] == state:
            head[state] = head[link[state]]
    return head


def runs_of(words: list[int], times: int = 4, shortest: int = 6) -> list[Run]:
    """``(start, length, period)`` of all runs of at least ``times`` (two or more) periods and
    ``shortest`` words, ordered by start and period; the period is the smallest one."""
    link, length, prefixes = _suffix_tree(words)
    head = _heavy_paths(link, length)
    # By heavy path: (longest string, place where it last ended), the shortest strings last.
    segments: dict[int, list[tuple[int, int]]] = defaultdict(list)
    searched: dict[int, int] = {}
    found: dict[tuple[int, int], int] = {}

    def extend(end: int, period: int) -> None:
        """Record the run around the square that ends at ``end``, unless one of this period reaches there."""
        if searched.get(period, -1) >= end:
            return
        first, stop = end - 2 * period + 1, end + 1
        while first and words[first - 1] == words[first - 1 + period]:
            first -= 1
        while stop < len(words) and words[stop] == words[stop - period]:
            stop += 1
        searched[period] = stop - 1
        if stop - first >= max(shortest, times * period):
            found[first, stop - first] = min(period, found.get((first, stop - first), period))

    for place, state in enumerate(prefixes):
        while state:
            stack, longest = segments[head[state]], length[state]
            while stack and stack[-1][0] <= longest:
                reach, before = stack.pop()
                if place - before <= reach:
                    extend(place, place - before)
            if stack and place - stack[-1][1] <= longest:
                extend(place, place - stack[-1][1])
            stack.append((longest, place))
            state = link[head[state]]
    return sorted(((start, n, period) for (start, n), period in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_stretches(words: np.ndarray, times: int = 4, shortest: int = 6) -> list[tuple[int, int]]:
    """Disjoint stretches ``(first, stop)`` of a sequence of word numbers that hold all runs whole.

    In a run, each three-word window but the first ones came up one period earlier, so a run of
    period ``p`` shows as a series of windows that were last seen at most ``p`` words ago."""
    if len(words) < shortest:
        return []
    w = words.astype(np.uint64)
    mixed = (w[2:] * np.uint64(0x9E3779B97F4A7C15) + w[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + w[:-2]) * np.uint64(0xD6E8FEB86659FD93)
    # Sorted by hash, then place; a clash of hashes only adds stretches.
    bits = np.uint64(int(len(words)).bit_length())
    keys = np.sort((mixed >> bits << bits) | np.arange(len(mixed), dtype=np.uint64))
    place, same = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), (keys[1:] >> bits) == (keys[:-1] >> bits)
    since = np.full(len(mixed), len(words))
    since[place[1:][same]] = (place[1:] - place[:-1])[same]
    inside, period = np.zeros(len(words) + 1, np.int64), 1
    while times * (period // 2 + 1) <= len(words):
        # All periods up to this one and above half of it.
        least = period // 2 + 1
        near = np.flatnonzero(np.diff(np.concatenate(([0], since <= period, [0]))))
        first, stop = near[::2], near[1::2]
        enough = stop - first >= max(shortest, times * least) - least - 2
        np.add.at(inside, np.maximum(first[enough] - period, 0), 1)
        np.add.at(inside, np.minimum(stop[enough] + 2, len(words)), -1)
        period *= 2
    edges = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(inside) > 0))))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _search(texts: list[bytes], times: int, shortest: int) -> Iterator[tuple[list[Run], bytes]]:
    """The runs of each text, and the text with only the first period of each run."""
    numbers: dict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    # Splits at the ASCII spaces 9 to 13 and 32 alone.
    split = [t.split() for t in texts]
    ids = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in split]
    # A number of its own behind each text keeps runs from crossing into the next.
    joined = np.concatenate([x for i, words in enumerate(ids) for x in (words, [len(numbers) + i])])
    starts = np.cumsum([0, *(len(words) + 1 for words in split)])
    runs: dict[int, list[Run]] = defaultdict(list)
    for first, stop in repetitive_stretches(joined, times, shortest):
        for start, length, period in runs_of(joined[first:stop].tolist(), times, shortest):
            text = int(np.searchsorted(starts, first + start, "right")) - 1
            runs[text].append((first + start - int(starts[text]), length, period))
    for i, words in enumerate(split):
        kept = np.ones(len(words), bool)
        for start, length, period in runs[i]:
            kept[start + period : start + length] = False
        yield runs[i], b" ".join(words if kept.all() else [words[k] for k in np.flatnonzero(kept)])


def collapse_runs(docs: DataFrame, times: int = 4, shortest: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, runs, collapsed)`` of every row: the text's runs as ``(start, length, period)`` in
    words, ordered by start and period, and its words without the repetitions, joined by single spaces.

    Words are runs of characters other than space and the control characters 9 to 13. Null texts count as
    empty. Repeated rows and null ids stay as they are; extra columns are ignored.
    """
    kept = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def close(ids: list, texts: list[bytes]) -> pa.RecordBatch:
        runs, collapsed = zip(*_search(texts, times, shortest))
        named = [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs]
        return pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(named, run_type), pa.array([c.decode() for c in collapsed], pa.string())],
                                          ["doc_id", "runs", "collapsed"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonlocal id_type
        for b in batches:
            id_type = b.column(0).type
            ids, texts, size = [], [], 0
            for doc_id, text in zip(b.column(0), b.column(1)):
                ids.append(doc_id.as_py())
                texts.append(text.as_py())
                size += len(texts[-1])
                if size > SLICE_BYTES:
                    yield close(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield close(ids, texts)

    id_type = None
    return kept.mapInArrow(search, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, "
                                   "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row the number of runs, the run with most repetitions (the first of equal ones) with its
    exponent in thousandths, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs)
    # In order of start and period, only a greater ratio of length to period replaces the best run.
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    best = F.aggregate("runs", none, lambda a, r: F.when(a.isNull() | (r["length"] * a["period"] > a["length"] * r["period"]), r).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "best.start", "best.length", "best.period", F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
