"""Alignment of two tokenizations of the same texts, and how often their ids meet.

Both tokenizations of a text are lists of byte offsets at which tokens end. The shorter list drives:
for each of its ends, a galloping search (steps that double, then halving) finds the rank in the longer
list. Ends that both lists hold cut the tokens into groups; the difference of neighbouring ranks gives
the tokens of the longer list that a token of the shorter one overlaps, its links.

How often two ids are linked is a count over all texts, too large to send to every task. So documents
are dealt into blocks of bounded size. A block asks for the counts of its own id pairs only, each once.

Neither kind of vocabulary has a token that goes on over a space behind a word, so texts are aligned
piece by piece between such spaces, and pieces seen before are remembered.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamgauge.llm.segments import LETTERS
from streamgauge.sources.files import write_table

#: A block is closed once its documents have this many pieces.
BLOCK_PIECES = 500_000
#: Once so many pieces are remembered, all are forgotten before the next block.
REMEMBERED = 500_000
#: How byte-level vocabularies of the tokenizers library cut texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def gallop(short: list[int], long: list[int]) -> list[int]:
    """For each number of a rising list, how many numbers of another rising list are smaller."""
    ranks, rank, last = [], 0, len(long) - 1
    for end in short:
        step = 1
        while rank + step < last and long[rank + step] < end:
            rank += step
            step *= 2
        rank = bisect_left(long, end, rank, min(rank + step, last) + 1)
        ranks.append(rank)
    return ranks


def align(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups and links of two rising lists of token ends over the same bytes, one row each. A group is
    given by how many tokens of each list lie before its end; links are all pairs of places of tokens
    that share a byte, in order of ``a`` or, if it is longer, of ``b``."""
    if len(a) > len(b):
        groups, links = align(b, a)
        return groups[:, ::-1], links[:, ::-1]
    if not len(a):
        return np.zeros((0, 2), np.int64), np.zeros((0, 2), np.int64)
    ranks = np.array(gallop(a.tolist(), b.tolist()))
    common = b[ranks] == a
    first = np.concatenate(([0], (ranks + common)[:-1]))
    size = ranks - first + 1
    i = np.repeat(np.arange(len(a)), size)
    j = np.arange(len(i)) + np.repeat(first - np.cumsum(size) + size, size)
    return np.stack((np.flatnonzero(common), ranks[common]), axis=1) + 1, np.stack((i, j), axis=1)


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of neighbouring values, of so many each."""
    total, ends = np.concatenate(([0], np.cumsum(values))), np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


class Aligner:
    """Aligns a byte-level vocabulary of the tokenizers library (a) with a model of the sentencepiece
    library (b). The latter puts a space before each text; so does this class for both. Names of special
    tokens in texts are plain text. Pieces are known by number; ``numbers`` holds their tokens on
    each side, groups and links, ``groups`` the groups as text and ``links`` pairs of ids."""

    def __init__(self, tokenizer_file: str, model_file: str) -> None:
        self.a, self.b = Tokenizer.from_file(tokenizer_file), sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.a.encode_special_tokens = True
        # Byte-level vocabularies spell visible Latin-1 characters as themselves, other bytes from U+0100 on.
        hidden = [b for b in range(256) if b == 32 or not chr(b).isprintable()]
        spelling = {chr(b): b for b in range(256) if b not in hidden} | {chr(256 + i): b for i, b in enumerate(hidden)}
        model = json.loads(self.a.to_str())["model"]
        self.a_bytes = {i: bytes(map(spelling.__getitem__, name)) for name, i in model["vocab"].items() if spelling.keys() >= set(name)}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{tokenizer_file}: ids are not in order of merges")
        self.fast = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks={name: i for i, name in self.a_bytes.items()}, special_tokens={})
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes((int(n[3:5], 16),)) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError(f"{model_file}: pieces go on behind a word")
        self.a_sizes = np.array([len(self.a_bytes.get(i, b"")) for i in range(max(self.a_bytes) + 1)])
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.numbers, self.links = np.zeros((0, 4), np.int64), np.zeros(0, np.int64)

    def encode_a(self, text: str) -> list[int]:
        # The faster library's tables of letters may be of another Unicode version, which matters for rare scripts only.
        return self.fast.encode_ordinary(text) if _COMMON(text) else self.a.encode(text, add_special_tokens=False).ids

    def spells(self, a: Iterable[int], b: Iterable[int], text: str) -> bool:
        """Whether the tokens of both sides have the bytes of a text."""
        return b"".join([self.a_bytes[i] for i in a]) == text.encode() == b"".join([self.b_bytes[i] for i in b])

    def pieces(self, texts: list[str]) -> list[np.ndarray]:
        """The numbers of each text's pieces."""
        cut = [_CUT.split(f" {t}") if t else [] for t in texts]
        self.learn(list(set().union(*cut).difference(self.known)))
        return [np.fromiter(map(self.known.__getitem__, c), np.int64, len(c)) for c in cut]

    def learn(self, new: list[str]) -> None:
        """Align pieces. One whose tokens on a side do not spell it, as when the model normalises a
        character, gets no tokens."""
        a, b = [self.encode_a(p) for p in new], self.b.encode([p[1:] for p in new], num_threads=1)
        if not self.spells(chain(*a), chain(*b), "".join(new)):
            for i, p in enumerate(new):
                if not self.spells(a[i], b[i], p):
                    a[i], b[i] = [], []
        sizes = np.array([list(map(len, a)), list(map(len, b))], np.int64).reshape(2, -1)
        a_ids, b_ids = (np.fromiter(chain(*ids), np.int64, n) for ids, n in zip((a, b), sizes.sum(axis=1)))
        # Both sides end with each piece, so all pieces are aligned as one long text.
        groups, links = align(np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids]))
        piece = np.repeat(np.arange(len(new)), sizes[0])
        n_groups, n_links = (np.bincount(piece[x], minlength=len(new)) for x in (groups[:, 0] - 1, links[:, 0]))
        # Each id with the mark behind it: | behind the a ids of a group, ; behind its b ids.
        a_names, b_names = (np.array([f"{i}," for i in ids.tolist()], object) for ids in (a_ids, b_ids))
        for names, ends, mark in ((a_names, groups[:, 0] - 1, "|"), (b_names, groups[:, 1] - 1, ";")):
            names[ends] = [name[:-1] + mark for name in names[ends].tolist()]
        place = np.diff(groups, axis=0, prepend=[[0, 0]]).ravel()
        side = np.repeat(np.arange(len(place)) % 2, place).astype(bool)
        names = np.empty(len(side), object)
        names[~side], names[side] = a_names, b_names
        names, ends = names.tolist(), np.cumsum(sizes.sum(axis=0)).tolist()
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.groups += ["".join(names[i:k])[:-1] for i, k in zip([0, *ends], ends)]
        self.numbers = np.concatenate((self.numbers, np.stack((*sizes, n_groups, n_links), axis=1)))
        # Links of a piece are neighbours, whichever side they are ordered by.
        self.links = np.concatenate((self.links, a_ids[links[:, 0]] << 32 | b_ids[links[:, 1]]))


#: Before a single space between other characters, where no token of either side goes on.
_CUT = re.compile(r"(?<=\S)(?= \S)")
_COMMON = re.compile(rf"[\n -~{LETTERS}]*").fullmatch


@lru_cache(maxsize=1)
def aligner(tokenizer_file: str, model_file: str) -> Aligner:
    """The aligner of two files, loaded once in each Python process."""
    return Aligner(tokenizer_file, model_file)


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def pack(numbers: np.ndarray) -> bytes:
    """Numbers below 2^32, compressed by byte planes, as most are small."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<u4").view("u1").reshape(-1, 4).T).tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), "u1").reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _block_type(id_type: pa.DataType) -> pa.Schema:
    """Rows of documents (place in the block, id, counts, groups as text) and one row for their pieces:
    the pieces of each document, the links of each piece and, for each pair of ids, how many links join it."""
    numbers = pa.list_(pa.int64())
    return pa.schema([("block", pa.string()), ("place", pa.int32()), ("doc_id", id_type), *((c, pa.int64()) for c in _COUNTS), ("groups", pa.string()),
                      ("pairs", numbers), ("times", numbers), *((c, pa.binary()) for c in _PACKED)])


#: Pieces of each document: how many, and which; links of each piece: how many, and the place of their pair.
_PACKED = ["used", "pieces", "linked", "links"]


def _block_rows(found: Aligner, block: str, ids: list[pa.Array], texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    kind = _block_type(ids[0].type)

    def rows(n: int, **columns: pa.Array | list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * n), f.type) for f in kind], schema=kind)

    used, pieces = np.array(list(map(len, texts))), np.concatenate(texts)
    whole = sums(found.numbers[pieces, 0] == 0, used) == 0
    pieces, used = pieces[np.repeat(whole, used)], np.where(whole, used, 0)
    ends, ids = np.cumsum(used), pa.concat_arrays(ids)
    for i in range(0, len(used), 1024):
        some = slice(i, i + 1024)
        first, n = int(ends[i] - used[i]), used[some]
        counts, names = found.numbers[pieces[first : first + n.sum()]], [found.groups[k] for k in pieces[first : first + n.sum()].tolist()]
        cuts = (ends[some] - first).tolist()
        yield rows(len(n), block=[block] * len(n), place=range(i, i + len(n)), doc_id=ids[some], groups=[";".join(names[j:k]) for j, k in zip([0, *cuts], cuts)],
                   **{c: sums(counts[:, k], n) for k, c in enumerate(_COUNTS)})
    known, pieces = np.unique(pieces, return_inverse=True)
    linked = found.numbers[known, 3]
    first = np.cumsum(found.numbers[:, 3])[known] - linked
    links = found.links[np.arange(linked.sum()) + np.repeat(first - np.cumsum(linked) + linked, linked)]
    pairs, links = np.unique(links, return_inverse=True)
    times = np.bincount(links, np.repeat(np.bincount(pieces, minlength=len(known)), linked), len(pairs)).astype(np.int64)
    yield rows(1, block=[block], pairs=[pairs], times=[times], **{c: [pack(x)] for c, x in zip(_PACKED, (used, pieces, linked, links))})


def _finish(rows: pa.Table) -> pa.Table:
    """The documents of a block with the counts of their links."""
    docs, known, counts = (rows.filter(pc.is_valid(rows[c])) for c in ("place", "links", "at"))
    docs, order = docs.sort_by("place"), np.argsort(counts["at"].to_numpy())
    used, pieces, linked, links = (unpack(known[c][0].as_py()) for c in _PACKED)
    found = [pa.array(sums(sums(counts[c].to_numpy()[order][links], linked)[pieces], used), pa.int64()) for c in ("best", "total")]
    return pa.table([docs["doc_id"], *(docs[c] for c in _COUNTS), *found, docs["groups"]], ["doc_id", *_COUNTS, "n_best", "count_sum", "groups"])


def align_tokenizations(docs: DataFrame, tokenizer_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                        groups: Column | None = None, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Per row ``doc_id``, its tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum``
    and ``groups``. A link's count is the number of links in all rows that join the same two ids.
    ``count_sum`` adds up the counts of the row's links; ``n_best`` is how many of them have the highest
    count that their b id has with any partner. ``groups`` is text, ``a1,a2|b1;a3|b2,b3``: the ids of
    both sides in order. It is several times as long as the row's text and is stored until all counts are
    known; an expression of it, such as a digest, can be given as ``groups`` to be kept instead.

    Null and empty texts have no tokens, nor have texts that the tokens of a side do not spell exactly.
    Repeated rows and null ids stay as they are; extra columns are ignored.
    """
    kept = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        found, part, blocks = aligner(tokenizer_file, model_file), TaskContext.get().partitionId(), 0
        ids, texts, size = [], [], 0
        for some in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            new = found.pieces(some.column(1).to_pylist())
            ids.append(some.column(0))
            texts += new
            size += sum(map(len, new))
            if size > block_pieces:
                yield from _block_rows(found, f"{part}-{blocks}", ids, texts)
                ids, texts, size, blocks = [], [], 0, blocks + 1
                if len(found.known) > REMEMBERED:
                    found.forget()
        if ids:
            yield from _block_rows(found, f"{part}-{blocks}", ids, texts)

    kind = kept.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    rows = kept.mapInArrow(run, f"block string, place int, doc_id {kind}, {counts}, groups string, pairs array<long>, times array<long>, "
                                f"{' binary, '.join(_PACKED)} binary")
    rows = write_table(rows if groups is None else rows.withColumn("groups", groups.cast("string")), name="token-blocks")
    links = rows.where("pairs is not null")
    totals = write_table(links.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy(F.col("pairs").alias("pair"))
                         .agg(F.sum("times").alias("total")), name="token-pairs")
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF)
    # One row for each id of the smaller vocabulary, whatever the texts are.
    highest = F.broadcast(totals.groupBy(b_id.alias("b")).agg(F.max("total").alias("highest")))
    judged = totals.join(highest, b_id == F.col("b")).select("pair", "total", (F.col("total") == F.col("highest")).cast("long").alias("best"))
    wanted = links.select("block", F.posexplode("pairs").alias("at", "pair")).join(judged, "pair").drop("pair")
    return (rows.drop("pairs", "times").unionByName(wanted, allowMissingColumns=True).groupBy("block")
            .applyInArrow(_finish, f"doc_id {kind}, {counts}, n_best long, count_sum long, groups string"))
