"""SentencePiece encoding and decoding for vocabularies of merges (model type BPE).

A text starts as single characters. An agenda holds every pair of adjacent symbols whose
concatenation is a piece, ordered by the piece's score and then from left to right; the best pair is
merged and its new neighbours join the agenda, until it is empty. Pieces that go on after the end of a
word would forbid it, but vocabularies have none, so words are encoded one by one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgauge.llm.segments import LETTERS, MARKS, SegmentEncoder

SPACE = "▁"


class PieceCodec:
    """Encoder and decoder of one model file; the library only reads the file and normalises text."""

    def __init__(self, model_file: str) -> None:
        self.model = m = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(m.get_piece_size())
        self.bytes = {i: int(m.id_to_piece(i)[3:5], 16) for i in ids if m.is_byte(i)}
        self.text = ["" if m.is_control(i) else m.id_to_piece(i).replace(SPACE, " ") for i in ids]
        self.text[m.unk_id()] = " ⁇ "
        plain = [i for i in ids if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i))]
        self.ids = {m.id_to_piece(i): i for i in plain}
        self.rank = {m.id_to_piece(i): -m.get_score(i) for i in plain}
        if any(re.search(f"[^{SPACE}]{SPACE}|[{LETTERS}][{MARKS}]", p) for p in self.ids):
            raise ValueError(f"{model_file}: pieces cross the end of a word")
        self.byte_ids = {b: i for i, b in self.bytes.items()}
        self.starts = m.encode("", add_bos=True), m.encode("", add_eos=True)
        words = re.compile(f"{SPACE}*[{LETTERS}]+(?=[{MARKS}])|{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.words = SegmentEncoder(words.findall, lambda found: map(self.merge, found))

    def merge(self, word: str) -> list[int]:
        """Ids of one word by the agenda of adjacent pairs."""
        symbols: list[str] = list(word)
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        rank = self.rank.get
        agenda = [(r, i, p) for i in range(len(word) - 1) if (r := rank(p := word[i : i + 2])) is not None]
        heapify(agenda)
        while agenda:
            _, i, piece = heappop(agenda)
            j = after[i]
            # A pair is void once one of its symbols has been merged.
            if not symbols[i] or j >= len(symbols) or symbols[i] + symbols[j] != piece:
                continue
            symbols[i], symbols[j], after[i] = piece, "", after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(symbols) and (r := rank(p := symbols[a] + symbols[b])) is not None:
                    heappush(agenda, (r, a, p))
        ids: list[int] = []
        for s in filter(None, symbols):
            if s in self.ids:
                ids.append(self.ids[s])
            elif self.byte_ids:
                ids += [self.byte_ids[b] for b in s.encode()]
            elif ids[-1:] != [self.model.unk_id()]:  # the library joins neighbouring unknown characters
                ids.append(self.model.unk_id())
        return ids

    def encode(self, text: str) -> np.ndarray:
        """All ids of a text, with begin and end ids."""
        begin, end = self.starts
        return np.concatenate((begin, np.frombuffer(self.words(self.model.normalize(text)), "<u4"), end)).astype("<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; the space that encoding puts before the first word is dropped."""
        ids = ids.tolist()
        if self.bytes.keys().isdisjoint(ids):
            return "".join(map(self.text.__getitem__, ids)).removeprefix(" ")
        raw = b"".join(bytes((self.bytes[i],)) if i in self.bytes else self.text[i].encode() for i in ids)
        return raw.decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    """The codec of a model file, loaded once in each Python process."""
    return PieceCodec(model_file)


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids, decoded)`` of every row: the ids with begin and end ids, and the text that
    they decode to. A null text counts as empty. Rows are kept as they are, repeated ones and those
    with a null id included; extra columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model_file)
        for batch in batches:
            for b in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                ids = [pieces.encode(t.as_py() or "") for t in b.column(1)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.concatenate(ids).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                     pa.array(map(pieces.decode, ids), pa.string())], ["doc_id", "ids", "decoded"])

    kept = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string"))
    return kept.mapInArrow(run, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256`` (of the decoded text in UTF-8) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, ends = b.column(1).flatten().to_numpy().astype("<u4"), np.cumsum(b.column(2).to_numpy())
            hashes = [hashlib.sha256(x.tobytes()).hexdigest() for x in np.split(ids, ends[:-1])] if b.num_rows else []
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(2), pa.array(hashes, pa.string()), b.column(3)],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    encoded = encode_documents(docs, model_file, id_col, text_col).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256"))
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def library_differences(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(doc_id, text)`` that the sentencepiece library encodes or decodes otherwise; none are
    expected. For checking a new model or library version on real texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model_file)
        for b in batches:
            own = [pieces.encode(t.as_py() or "") for t in b.column(1)]
            theirs = pieces.model.encode([t.as_py() or "" for t in b.column(1)], add_bos=True, add_eos=True, num_threads=1)
            differs = [a.tolist() != t or pieces.decode(a) != pieces.model.decode(t) for a, t in zip(own, theirs)]
            yield b.filter(pa.array(differs, pa.bool_()))

    kept = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return kept.mapInArrow(run, kept.schema)
