"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in few bits.

A fingerprint is the bitwise majority of the hashes of all word shingles of a text, so texts that
share most shingles get close fingerprints. Close pairs are found without comparing all pairs: cut
64 bits into ``distance + 3`` blocks and two fingerprints within the distance agree on at least
three whole blocks, so it is enough to compare fingerprints inside buckets of equal blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgauge.config import cut_lineage
from streamgauge.llm.components import connected_components

ALL_BITS = (1 << 64) - 1
#: For each byte value, its eight bits, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_ROWS = np.arange(8) * 256


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a whole text: lower-case A-Z, cut into words at ASCII white space, hash every
    shingle of ``shingle_words`` words (repeats included; a shorter text is one shingle) with XXH64
    (seed 42) and set each bit that is set in over half of the hashes. 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    after = np.cumsum([len(w) + 1 for w in words])
    n = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate(([0], after[: n - 1])).tolist()
    ends = (after[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends)], dtype="<u8")
    bytes_seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_ROWS).ravel(), minlength=2048)
    ones = (bytes_seen.reshape(8, 256) @ _BITS).ravel()
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fp)`` of every row; ``fp`` is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fp = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in b.column(1)), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fp.view(np.int64))], ["doc_id", "fp"])

    kept = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string"))
    return kept.mapInArrow(run, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, fp long")


def block_masks(fixed: int, distance: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``distance`` that agree on the bits of
    ``fixed`` agree on at least one: ``fixed`` with three whole blocks of the other bits."""
    free = [i for i in range(64) if not fixed >> i & 1]
    n = min(distance + 3, len(free))
    blocks = [sum(1 << int(i) for i in part) for part in np.array_split(free, n)]
    return [fixed | sum(chosen) for chosen in combinations(blocks, n - distance)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _bucket_links(fps: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of one bucket as all its close pairs would."""
    label, links = np.arange(len(fps)), []
    for i in range(1, len(fps)):
        near = np.flatnonzero(np.bitwise_count(fps[:i] ^ fps[i]) <= distance)
        if len(near):
            found, first = np.unique(label[near], return_index=True)
            links += [(i, int(near[k])) for k in first]
            label[i] = found[0]
            if len(found) > 1:
                label[: i + 1][np.isin(label[: i + 1], found)] = found[0]
    return links


def _compare_buckets(distance: int, limit: int):
    """Over rows ``(mask, block, fp)`` sorted by bucket: links inside each bucket. A bucket of over
    ``limit`` fingerprints is passed on, in finer buckets, as rows with a mask."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key, finer = [], None, None  # the bucket being read; its finer masks once it is too large

        def split(fps: np.ndarray) -> list[tuple]:
            return [(_signed(m), int(f), None) for m in finer for f in fps]

        def close() -> list[tuple]:
            if finer is not None or not held:
                return []
            fps = np.concatenate(held)
            return [(None, int(fps[i]), int(fps[j])) for i, j in _bucket_links(fps, distance)] if len(fps) > 1 else []

        def out(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["mask", "fp", "other"])

        for b in batches:
            mask, block, fp = (b.column(i).to_numpy() for i in range(3))
            if not len(fp):
                continue
            edges = np.flatnonzero((mask[1:] != mask[:-1]) | (block[1:] != block[:-1])) + 1
            rows: list[tuple] = []
            starts = np.concatenate(([0], edges))
            ends = np.concatenate((edges, [len(fp)]))
            # A bucket of one row inside the batch has nothing to compare.
            busy = (ends - starts > 1) | (starts == 0) | (ends == len(fp))
            for s, e in zip(starts[busy].tolist(), ends[busy].tolist()):
                if key != (mask[s], block[s]):
                    rows += close()
                    held, key, finer = [], (mask[s], block[s]), None
                part = fp[s:e]
                if finer is None and sum(map(len, held)) + len(part) > limit:
                    finer = block_masks(int(mask[s]) & ALL_BITS, distance)
                    for h in held:
                        rows += split(h)
                    held = []
                if finer is None:
                    held.append(part)
                else:
                    for k in range(0, len(part), limit):
                        yield out(split(part[k : k + limit]))
            yield out(rows)
        yield out(close())

    return run


def fingerprint_links(fps: DataFrame, distance: int = 4, bucket_limit: int = 4096) -> DataFrame:
    """``(a, b)``: links between distinct fingerprints ``fp`` that connect exactly those that a
    chain of pairs within ``distance`` bits connects.

    Only such connecting links are returned, not all close pairs, so a large group of near copies
    costs rows in proportion to its size. Buckets of over ``bucket_limit`` fingerprints are cut
    again by blocks of their remaining bits, as often as needed; after at most three cuts so few
    bits are left that no bucket can be larger. No pair is lost on the way.
    """
    if bucket_limit < 1 << distance:
        raise ValueError("bucket_limit must be at least 2 ** distance")
    schema = "mask long, fp long, other long"
    masks = F.explode(F.array(*[F.lit(_signed(m)) for m in block_masks(0, distance)]))
    rows, links = fps.select("fp", masks.alias("mask")), None
    while True:
        buckets = (rows.select("mask", F.col("fp").bitwiseAND(F.col("mask")).alias("block"), "fp")
                   .repartition("mask", "block").sortWithinPartitions("mask", "block"))
        found = cut_lineage(buckets.mapInArrow(_compare_buckets(distance, bucket_limit), schema))
        new = found.where("mask is null").select(F.col("fp").alias("a"), F.col("other").alias("b"))
        links = new if links is None else links.unionByName(new)
        rows = found.where("mask is not null").select("fp", "mask")
        if rows.isEmpty():
            return links


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, distance: int = 4,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest document id that is reachable over fingerprints within ``distance`` bits.

    Null texts and texts without words have fingerprint zero and are linked like any other. Rows
    with a null id are returned and grouped, but never name a group unless all of its ids are null.
    Repeated rows stay. Extra columns are ignored.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words, id_col, text_col))
    groups = prints.groupBy("fp").agg(F.min("doc_id").alias("least_id"))
    roots = connected_components(fingerprint_links(groups.select("fp"), distance))
    # Fingerprints without links are their own root.
    groups = cut_lineage(groups.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
                         .withColumn("root", F.coalesce("root", "fp")))
    least = groups.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return (prints.join(groups.join(least, "root").select("fp", "component_id"), "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))
