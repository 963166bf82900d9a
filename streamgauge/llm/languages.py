"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram's vector binds those of its letters, each
rotated by its place, by multiplication; a text's vector bundles its n-grams by addition; a language's
prototype bundles the texts known to be in it. Vectors of different n-grams are nearly orthogonal, so
the cosine of a text with a prototype measures the n-grams that they share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgauge.llm.samples import bounded_sample_each

UNDETERMINED = "und"
SIZE = 1024
NGRAM = 3
_BLOCK = 4096


class TextVectors:
    """Vectors of texts. Words are runs of letters in lower case, set apart by one blank symbol."""

    def __init__(self, size: int = SIZE, n: int = NGRAM) -> None:
        self.size, self.n = size, n
        #: How many different n-grams the last text had.
        self.distinct = 0
        self.rows: dict[int, int] = {}
        # For each place in an n-gram, the letters' vectors rotated by it.
        self.letters = np.zeros((n, 0, size), np.int8)
        self.is_letter = np.array([chr(c).isalpha() for c in range(0x110000)])

    def _row(self, code: int) -> int:
        if code not in self.rows:
            k = self.rows[code] = len(self.rows)
            if k == self.letters.shape[1]:
                self.letters = np.concatenate((self.letters, np.zeros((self.n, k + 64, self.size), np.int8)), axis=1)
            vector = np.random.default_rng((code, self.size)).integers(0, 2, self.size, np.int8) * 2 - 1
            for place in range(self.n):
                self.letters[place, k] = np.roll(vector, place)
        return self.rows[code]

    def __call__(self, text: str | None) -> np.ndarray | None:
        """The vector of a whole text; None if it has no letter."""
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4").astype(np.int64)
        codes = np.concatenate(([0], np.where(self.is_letter[codes], codes, 0), [0]))
        codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
        self.distinct = 0
        if len(codes) < self.n:
            return None
        if len(self.rows) > 20_000:  # many scripts in one process: start over, vectors stay the same
            self.rows, self.letters = {}, self.letters[:, :0]
        seen, places = np.unique(codes, return_inverse=True)
        rows = np.array([self._row(c) for c in seen.tolist()])
        keys = np.zeros(len(codes) - self.n + 1, np.int64)
        for k in range(self.n):
            keys = keys * len(seen) + places[k : len(codes) - self.n + 1 + k]
        grams, counts = np.unique(keys, return_counts=True)
        self.distinct = len(grams)
        total = np.zeros(self.size, np.float32)
        for at in range(0, len(grams), _BLOCK):
            left, bound = grams[at : at + _BLOCK], np.int8(1)
            for place in range(self.n):
                left, symbol = np.divmod(left, len(seen))
                bound = bound * self.letters[place, rows[symbol]]
            total += counts[at : at + _BLOCK].astype(np.float32) @ bound.astype(np.float32)
        return total


@dataclass(frozen=True)
class LanguageModel:
    """Unit-length prototypes, one row for each language."""

    languages: list[str]
    prototypes: np.ndarray
    n: int = NGRAM

    def predict(self, vector: np.ndarray | None) -> tuple[str, float]:
        """The language with the greatest cosine (the first in the alphabet on a tie) and that
        cosine, at least 0; ``und`` and 0 without a vector or without prototypes."""
        if vector is None or not self.languages or not (length := float(np.linalg.norm(vector))):
            return UNDETERMINED, 0.0
        cosines = self.prototypes @ vector / length
        best = int(np.argmax(cosines))
        return self.languages[best], min(1.0, max(0.0, float(cosines[best])))


def train(docs: DataFrame, learn: Column | None = None, at_most: int = 50_000, size: int = SIZE, n: int = NGRAM,
          id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Prototypes of the languages in ``lang_col``, from the rows that meet ``learn``: about
    ``at_most`` of each language, so a rare one is learned from all it has in a table of any size. Texts count by unit-length vectors, so a long one weighs no more than a short one.
    Rows with a null language or a text without letters teach nothing."""
    known = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                        F.col(lang_col).alias("lang"), (F.lit(True) if learn is None else learn).alias("learn"))
    known = bounded_sample_each(known.where("learn and lang is not null"), "lang", ["doc_id", "text"], at_most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, sums = TextVectors(size, n), {}
        for b in batches:
            for text, lang in zip(b.column(0), b.column(1).to_pylist()):
                if (v := vectors(text.as_py())) is not None and v.any():
                    sums[lang] = sums.get(lang, 0) + v / np.linalg.norm(v)
        for lang, v in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * size), pa.array(range(size), pa.int32()),
                                              pa.array(v, pa.float64())], ["lang", "place", "value"])

    parts = known.select("text", "lang").mapInArrow(run, "lang string, place int, value double")
    rows = parts.groupBy("lang", "place").agg(F.sum("value").alias("value")).collect()  # languages x size
    languages = sorted({r.lang for r in rows})
    table = np.zeros((len(languages), size), np.float32)
    for r in rows:
        table[languages.index(r.lang), r.place] = r.value
    return LanguageModel(languages, table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-12), n)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score, n_ngrams)`` of every row from its whole text; ``score`` is the cosine.
    It is small in any language for a text with few different n-grams, which ``n_ngrams`` counts.

    A null text, and one without a letter, gives ``und`` and 0. Repeated rows and null ids stay;
    extra columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = TextVectors(model.prototypes.shape[1], model.n)
        for b in batches:
            found = [(*model.predict(vectors(t.as_py())), vectors.distinct) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                                              pa.array([f[2] for f in found], pa.int64())], ["doc_id", "lang_pred", "score", "n_ngrams"])

    kept = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string"))
    return kept.mapInArrow(run, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, n_ngrams long")


def held_out(id_col: str = "doc_id") -> Column:
    """Rows that training leaves out, to measure accuracy: a fixed quarter by document id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))
