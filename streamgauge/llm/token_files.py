"""Token ids of documents in binary files that give any token without decoding a block.

A file holds directly addressable codes. Each id is cut into chunks of 8 bits. Level 0 has the
lowest chunk of every id and a bitmap that tells whether the id goes on; level 1 has the next chunk
of those that do, with its own bitmap, and so on. A rank directory (ones before each block of 512
bits) turns a position on one level into the position on the next, so reading id ``i`` touches one
chunk, one block of bits and one directory entry per level.

Layout, little-endian: ``b"DACS0001"``; the number of levels (u8); for each level the number of
chunks (u8 length 8), then its chunks (u1 each), its bitmap (lowest bit first, padded to whole
blocks) and its directory (u8 length 8 for each block, and one for the total).
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from streamgauge.config import shared_work_dir
from streamgauge.llm.segments import LETTERS, MARKS, SegmentEncoder

MAGIC = b"DACS0001"
BLOCK = 512
#: A file is closed once it holds so many ids; a document is never cut.
FILE_IDS = 8_000_000


def pack(ids: np.ndarray) -> bytes:
    """The bytes of a file that holds ``ids``."""
    levels, rest = [], ids.astype("<u4")
    while len(rest) or not levels:
        more = rest > 0xFF
        bits = np.zeros(-(-len(rest) // BLOCK) * BLOCK, bool)
        bits[: len(rest)] = more
        rank = np.concatenate(([0], np.cumsum(bits.reshape(-1, BLOCK).sum(axis=1)))).astype("<u8")
        levels.append(b"".join((np.array([len(rest)], "<u8").tobytes(), (rest & 0xFF).astype("u1").tobytes(),
                                np.packbits(bits, bitorder="little").tobytes(), rank.tobytes())))
        rest = rest[more] >> 8
    return b"".join((MAGIC, np.array([len(levels)], "<u8").tobytes(), *levels))


class TokenFile:
    """Random access to the ids of one file; only the parts that are asked for are read."""

    def __init__(self, path: str) -> None:
        system, path = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(path)
        if self.file.read_at(8, 0) != MAGIC:
            raise ValueError(f"{path} is not a token file")
        self.levels, at = [], 16
        for _ in range(self._numbers(8, 1)[0]):
            n = int(self._numbers(at, 1)[0])
            chunks, bits = at + 8, at + 8 + n
            rank = bits + -(-n // BLOCK) * BLOCK // 8
            self.levels.append((n, chunks, bits, rank))
            at = rank + 8 * (-(-n // BLOCK) + 1)

    def __len__(self) -> int:
        return self.levels[0][0]

    def _numbers(self, at: int, n: int) -> np.ndarray:
        return np.frombuffer(self.file.read_at(8 * n, at), "<u8")

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` (excluded)."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"{start}:{stop} of {len(self)}")
        ids, where = np.zeros(stop - start, "<u4"), np.arange(stop - start)
        for level, (_, chunks, bits, rank) in enumerate(self.levels):
            if not len(where):
                break
            ids[where] |= np.frombuffer(self.file.read_at(stop - start, chunks + start), "u1").astype("<u4") << 8 * level
            first = start // BLOCK
            found = np.frombuffer(self.file.read_at(-(-stop // BLOCK) * 64 - first * 64, bits + first * 64), "u1")
            found = np.unpackbits(found, bitorder="little")
            before, more = found[: start - first * BLOCK], found[start - first * BLOCK : stop - first * BLOCK]
            start = int(self._numbers(rank + 8 * first, 1)[0]) + int(before.sum())
            where = where[more.astype(bool)]
            stop = start + len(where)
        return ids

    def __getitem__(self, i: int) -> int:
        return int(self.read(i, i + 1)[0])


def put(folder: str, name: str, content: bytes) -> None:
    """Write a file whole or not at all: a task that is run again replaces it by the same bytes."""
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    part = f"{root}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        out.write(content)
    system.move(part, f"{root}/{name}")


#: Cuts of a text that byte-level vocabularies never join over: behind a word that a space or a mark
#: follows, and before a space between other characters.
_SEGMENTS = re.compile(rf" ?[{LETTERS}]+(?=[ {MARKS}])|.+?(?<=\S)(?= \S)|.+", re.DOTALL)
_WORD = re.compile(rf" ?[{LETTERS}]+")
#: Byte-level vocabularies spell visible Latin-1 characters as themselves, other bytes from U+0100 on.
_HIDDEN = [b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173]
_SPELLING = {b: 256 + i for i, b in enumerate(_HIDDEN)}


@lru_cache(maxsize=2)
def byte_encoder(tokenizer_file: str) -> SegmentEncoder:
    """Encoder for a byte-level vocabulary of the tokenizers library. Plain words go straight to the
    library's merges. A text that names one of the file's added tokens, such as an end marker, is left
    to the library as a whole, which gives the token's own id."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    if tokenizer.normalizer is not None or not isinstance(tokenizer.pre_tokenizer, ByteLevel) or tokenizer.pre_tokenizer.add_prefix_space:
        raise ValueError(f"{tokenizer_file} is not a plain byte-level vocabulary")
    merges, added = tokenizer.model, [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def names_added(text: str) -> bool:
        return any(t in text for t in added)

    def split(text: str) -> list[str]:
        return [text] if names_added(text) else _SEGMENTS.findall(text)

    def encode(segment: str) -> list[int]:
        if _WORD.fullmatch(segment) and not names_added(segment):
            return [t.id for t in merges.tokenize(segment.encode().decode("latin-1").translate(_SPELLING))]
        return tokenizer.encode(segment, add_special_tokens=False).ids

    return SegmentEncoder(split, lambda segments: map(encode, segments))


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str | None = None, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text", file_ids: int = FILE_IDS) -> tuple[str, DataFrame]:
    """Encode every text, end each document with ``end_id`` and write the ids in ascending order of
    document id. Returns the folder of the ``.dac`` files and their index ``(doc_id, file, first,
    n_tokens, start)``: where a document lies in its file, and among all ids (``start``).

    ``folder`` is a new folder that all executors can write to; it defaults to one under
    ``spark.checkpoint.dir``. Null texts count as empty (only the end id). Null ids come first;
    rows with equal ids are ordered by their text. Extra columns are ignored.
    """
    spark = docs.sparkSession
    folder = folder or shared_work_dir(spark, "token-files")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, end = byte_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        part, n_files, size = TaskContext.get().partitionId(), 0, 0
        held: list[bytes] = []
        rows: list[tuple] = []

        def close() -> pa.RecordBatch:
            nonlocal held, rows, size, n_files
            name = f"{part:06d}-{n_files:06d}.dac"
            put(f"{folder}/ids", name, pack(np.frombuffer(b"".join(held), "<u4")))
            ids, firsts, counts = zip(*rows)
            out = pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array([name] * len(rows)), pa.array(firsts, pa.int64()),
                                              pa.array(counts, pa.int64())], ["doc_id", "file", "first", "n_tokens"])
            held, rows, size, n_files = [], [], 0, n_files + 1
            return out

        for b in batches:
            id_type = b.column(0).type
            for doc_id, text in zip(b.column(0), b.column(1)):
                ids = encode(text.as_py() or "") + end
                if size and size + len(ids) // 4 > file_ids:
                    yield close()
                held.append(ids)
                rows.append((doc_id.as_py(), size, len(ids) // 4))
                size += len(ids) // 4
        if rows:
            yield close()

    kept = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = kept.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.col("text").asc_nulls_first())
    kind = kept.schema["doc_id"].dataType.simpleString()
    ordered.mapInArrow(run, f"doc_id {kind}, file string, first long, n_tokens long").write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    # One row per file: names sort as their ids do.
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    index = index.join(files.select("file", before.alias("before")), "file")
    return f"{folder}/ids", index.select("doc_id", "file", "first", "n_tokens", (F.col("before") + F.col("first")).alias("start"))


def read_documents(folder: str, index: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of the documents of an index, read from their files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for b in batches:
            ids = []
            for f, first, n in zip(b.column(3).to_pylist(), b.column(4).to_pylist(), b.column(2).to_pylist()):
                if f != name:
                    name, file = f, TokenFile(f"{folder}/{f}")
                ids.append(file.read(first, first + n).tobytes())
            yield pa.RecordBatch.from_arrays([*b.columns[:3], pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    rows = (index.select("doc_id", "start", "n_tokens", "file", "first")
            .repartition("file").sortWithinPartitions("file", "first"))
    return rows.mapInArrow(run, f"doc_id {index.schema['doc_id'].dataType.simpleString()}, start long, n_tokens long, ids binary")


def stored_checksums(folder: str, index: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of the ids that the files hold, to verify a copy."""
    return read_documents(folder, index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
