"""Benchmark decontamination: documents that contain a benchmark item, in full or slightly edited.

Edit distance is hard to search by, Hamming distance is easy. A random walk turns one into the other: it
repeats each word of a sequence a random number of times, decided by a random bit for every step and word,
so after an insertion or deletion two walks soon fall into step again and mostly emit equal words. Windows
of a document whose walks agree with an item's at a few sampled steps are candidates. Walks and samples are
repeated until edited copies of the items themselves are found with the wanted recall. Long items are
searched for by short parts of them, as walks over many edits rarely stay in step. Candidates are then
verified by the exact edit distance of the whole item in words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from streamgauge.sources.files import write_table

SAMPLED = 3
MIN_WORDS = 5
#: So many items are loaded at once.
BLOCK_ITEMS = 5_000
#: Items of so many words are searched for by parts of ``PART`` words. With at least eight parts, some have
#: no more than their share of the edits.
LONG = 512
PART = 64
#: Letters of scripts without spaces between words: Thai to Tibetan, Burmese, Khmer, kana and Han.
_UNSPACED = "\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_ANY_UNSPACED = re.compile(f"[{_UNSPACED}]")
_WORDS, _MIXED_WORDS = re.compile(r"\w+"), re.compile(rf"[^\W{_UNSPACED}]+|(?=\w)[{_UNSPACED}]")


def words(text: str | None) -> list[str]:
    """Runs of letters, digits and underscores in lower case; in scripts without spaces between words,
    single letters."""
    text = (text or "").lower()
    return (_MIXED_WORDS if _ANY_UNSPACED.search(text) else _WORDS).findall(text)


def allowed(n: int, similarity: float) -> int:
    """Most edits of ``n`` words that leave the given similarity."""
    return int(n * (1 - similarity) + 1e-9)


class Vocabulary(dict):
    """Numbers of the benchmark's words from 1; 0 for any other."""

    def __missing__(self, word: str) -> int:
        return 0


def _moves(seed: np.uint64, word: np.ndarray) -> np.ndarray:
    """Whether a walk leaves each word at a step: a random bit of the step's seed and the word. Walks
    always leave words that the benchmark does not have."""
    return ((word.view(np.uint64) ^ seed) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(63)).view(np.int64) | (word == 0)


def _sequence_hashes(x: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of the ``n`` words from each place on."""
    out = np.zeros(max(len(x) - n + 1, 0), np.uint64)
    for i in range(n):
        out = (out + x[i : i + len(out)].astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
    return out


@dataclass
class _Walks:
    """Repeated walks and samples for the parts of one length class (n to 2 n - 1 words)."""

    steps: int
    parts: list[int]
    repeats: list[tuple[np.ndarray, ...]] = field(default_factory=list)

    def keys(self, x: np.ndarray, starts: np.ndarray, seeds: np.ndarray, sampled: np.ndarray,
             firsts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Starts, and the sampled words of the walks over ``x`` from there as one number (-1 if a word
        is unknown). With ``firsts``, walks end at the first sample if no item has that word there."""
        at, key, known = starts.copy(), np.zeros(len(starts), np.int64), np.ones(len(starts), bool)
        for step in range(int(sampled[-1]) + 1):
            word = x[at]
            if step in sampled:
                if firsts is not None and step == sampled[0]:
                    go = np.flatnonzero(firsts[word])
                    at, key, known, starts, word = at[go], key[go], known[go], starts[go], word[go]
                key = key << 20 | word
                known &= word > 0
            at += _moves(seeds[step], word)
        return starts, np.where(known, key, -1)


@dataclass
class ItemIndex:
    """Benchmark items, ready to be searched for in documents."""

    ids: list
    similarity: float
    vocabulary: Vocabulary
    texts: list[np.ndarray]
    classes: list[_Walks]
    sets: list[frozenset[int]]
    #: Item and first word of each part that is searched for, and its words; a short item is one part.
    places: list[tuple[int, int]]
    parts: list[np.ndarray]

    @classmethod
    def build(cls, items: list[tuple], similarity: float, recall: float) -> ItemIndex:
        vocabulary = Vocabulary()
        found = [(i, np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in ws], np.int64))
                 for i, t in items if (ws := words(t))]
        places = [(k, at) for k, (_, t) in enumerate(found) if len(t) >= MIN_WORDS
                  for at in ((*range(0, len(t) - PART, PART), len(t) - PART) if len(t) >= LONG else (0,))]
        parts = [found[k][1][at : at + PART] if len(found[k][1]) >= LONG else found[k][1] for k, at in places]
        index = cls([i for i, _ in found], similarity, vocabulary, [t for _, t in found], [],
                    [frozenset(t.tolist()) for _, t in found], places, parts)
        by_class: dict[int, list[int]] = defaultdict(list)
        for k, t in enumerate(parts):
            by_class[len(t).bit_length()].append(k)
        rng = np.random.default_rng(7)
        for length, members in sorted(by_class.items()):
            walks = _Walks(2 << (length - 1), members)
            index.classes.append(walks)
            room = np.zeros(walks.steps + 1, np.int64)
            edited = [(k, index._edited(parts[k], rng)) for k in members for _ in range(max(2, 200 // len(members)))]
            own = np.concatenate([x for k in members for x in (parts[k], room)])
            copies = np.concatenate([x for _, t in edited for x in (t, room)])
            starts = np.cumsum([0, *(len(parts[k]) + len(room) for k in members)])[:-1]
            copy_starts = np.cumsum([0, *(len(t) + len(room) for _, t in edited)])[:-1]
            owner, hit = np.searchsorted(members, [k for k, _ in edited]), np.zeros(len(edited), bool)
            while hit.mean() < recall:
                seeds = rng.integers(0, 1 << 64, walks.steps, np.uint64)
                sampled = np.sort(rng.choice(walks.steps, min(SAMPLED, walks.steps), replace=False))
                _, keys = walks.keys(own, starts, seeds, sampled)
                order = np.argsort(keys, kind="stable")
                firsts = np.zeros(len(vocabulary) + 1, bool)
                firsts[keys[keys >= 0] >> 20 * (len(sampled) - 1)] = True
                new = (walks.keys(copies, copy_starts, seeds, sampled)[1] == keys[owner]) & (keys[owner] >= 0) & ~hit
                if new.any():  # other walks would cost time and find nothing more
                    walks.repeats.append((seeds, sampled, firsts, keys[order], np.array(members)[order]))
                    hit |= new
        return index

    def _edited(self, text: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """A copy with as many random edits as allowed, of any words."""
        out = text.tolist()
        for _ in range(allowed(len(text), self.similarity)):
            at, kind = int(rng.integers(0, len(out))), int(rng.integers(0, 3))
            out[at : at + (kind != 0)] = [0] * (kind != 1)
        return np.array(out)

    def distance(self, k: int, window: np.ndarray) -> tuple[int, int]:
        """Fewest word edits between item ``k`` and a beginning of the window, and its length."""
        return self._distance(self.texts[k], window)

    @staticmethod
    def _distance(item: np.ndarray, window: np.ndarray, anywhere: bool = False) -> tuple[int, int]:
        """The same for any words; with ``anywhere``, between the item and any passage, and where that ends."""
        place = np.arange(len(window) + 1)
        row = place * (not anywhere)
        for n, w in enumerate(item, 1):
            new = np.concatenate(([n], np.minimum(row[1:] + 1, row[:-1] + (window != w))))
            row = np.minimum.accumulate(new - place) + place  # insertions run along the row
        best = int(row.argmin())
        return int(row[best]), best

    def _short(self, x: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Passages equal to an item of under ``MIN_WORDS`` words."""
        by_length: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for k, item in enumerate(self.texts):
            if len(item) < MIN_WORDS:
                by_length[len(item)][int(_sequence_hashes(item, len(item))[0])].append(k)
        for n, items in by_length.items():
            hashes = _sequence_hashes(x, n)
            for start in np.flatnonzero(np.isin(hashes, np.array(list(items), np.uint64))).tolist():
                doc = int(np.searchsorted(begins, start, "right")) - 1
                for k in items[int(hashes[start])]:
                    if (self.texts[k] == x[start : start + n]).all():
                        yield doc, k, start - int(begins[doc]), n, 0

    def search(self, docs: list[list[str]]) -> list[tuple[int, int, int, int, int]]:
        """``(document, item, first word, words, edits)`` of every passage within the similarity."""
        room = allowed(max(map(len, self.texts), default=0), self.similarity) + 1
        begins = np.cumsum([0, *(len(d) + room for d in docs)])
        apart = chain.from_iterable(chain(d, repeat("", room)) for d in docs)
        x = np.fromiter(map(self.vocabulary.__getitem__, apart), np.int64, int(begins[-1]))
        x = np.concatenate((x, np.zeros(max((c.steps for c in self.classes), default=0) * 2 + room, np.int64)))
        seen = np.concatenate(([0], np.cumsum(x > 0, dtype=np.int32)))
        found: dict[tuple[int, int], int] = {}
        for c in self.classes:
            # Only windows with as many of the benchmark's words as a match needs can hold one.
            size = int(begins[-1])
            possible = np.zeros(size, bool)
            for n in {len(self.parts[k]) for k in c.parts}:
                edits = allowed(n, self.similarity)
                possible |= seen[n + edits : n + edits + size] - seen[:size] >= n - edits
            possible[(begins[1:, None] - 1 - np.arange(room)).ravel()] = False  # between documents
            starts = np.flatnonzero(possible)
            for seeds, sampled, firsts, keys, owners in c.repeats:
                begun, own = c.keys(x, starts, seeds, sampled, firsts)
                low, high = np.searchsorted(keys, own, "left"), np.searchsorted(keys, own, "right")
                for i in np.flatnonzero((high > low) & (own >= 0)).tolist():
                    for k in owners[low[i] : high[i]].tolist():
                        found[k, int(begun[i])] = 0
        return [*self._verified(x, begins, found), *self._short(x, begins)]

    def _verified(self, x: np.ndarray, begins: np.ndarray, found: dict[tuple[int, int], int]) -> list[tuple[int, int, int, int, int]]:
        """Candidates within the similarity; of those of an item that overlap, the one with fewest edits."""
        out: list[tuple[int, int, int, int, int]] = []
        tried = None
        for k, first, start, p in sorted((self.places[p][0], start - self.places[p][1], start, p) for p, start in found):
            item, most = self.texts[k], allowed(len(self.texts[k]), self.similarity)
            whole = len(self.parts[p]) == len(item)
            if not whole:
                # Some part has no more than its share of the edits, and one comparison of the item finds its best passage.
                if (k, first) == tried or out and out[-1][1] == k and 0 <= start - int(begins[out[-1][0]]) - out[-1][2] < out[-1][3]:
                    continue
                few = allowed(PART, self.similarity)
                near = x[start : start + PART + few]
                if sum(map(set(self.parts[p].tolist()).__contains__, near.tolist())) < PART - few or self._distance(self.parts[p], near)[0] > few:
                    continue
                tried, start = (k, first), max(0, first - most)
            window = x[start : max(0, first) + len(item) + most]
            near = window.tolist()
            if sum(map(self.sets[k].__contains__, near)) < len(item) - most:
                continue  # too few of the item's words for any order of them to match
            # An edit changes two pairs of neighbouring words at most, so a match has all other pairs.
            pairs, wanted = set(zip(near, near[1:])), item.tolist()
            if sum(map(pairs.__contains__, zip(wanted, wanted[1:]))) < len(item) - 1 - 2 * most:
                continue
            edits, length = self._distance(item, window, anywhere=not whole)
            if edits > most:
                continue
            if not whole:  # length is where the passage ends: compare backwards from there
                end = start + length
                length = self._distance(item[::-1], window[:length][::-1])[1]
                start = end - length
            doc = int(np.searchsorted(begins, start, "right")) - 1
            match = (doc, k, start - int(begins[doc]), length, edits)
            if out and out[-1][:2] == match[:2] and match[2] < out[-1][2] + out[-1][3]:
                out[-1] = min(out[-1], match, key=lambda m: m[4])
            else:
                out.append(match)
        return out


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8, recall: float = 0.95, block_items: int = BLOCK_ITEMS,
               id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for every passage that equals a benchmark item but for edits of at most ``1 -
    similarity`` of its words: ``doc_id, item_id, first_word, n_words, edits, similarity, doc_words`` (words of the document).

    Unedited items are always found, items with the most edits allowed with probability ``recall``.
    Items of under five words are found where a text has the same words in the same order. Whole texts are
    searched; case and punctuation do not count, and in scripts without spaces each letter is a word.
    The benchmark is taken in blocks of about ``block_items`` items, one pass over the documents each, whose
    finds are written before the next block is loaded, so what a task or the driver holds is bounded.
    Null texts have no passages. Repeated documents and items are all reported. Extra columns are ignored.
    """
    known = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).cast("string").alias("text")).where("text is not null")
    kept = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string"))
    n_blocks = max(1, -(-known.count() // block_items))
    item_type = to_arrow_type(known.schema["item_id"].dataType)
    types = kept.schema["doc_id"].dataType.simpleString(), known.schema["item_id"].dataType.simpleString()

    def search(index: ItemIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for b in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                    texts = [words(t.as_py()) for t in b.column(1)]
                    if rows := index.search(texts):
                        found, item, *places = zip(*rows)
                        share = [1 - e / len(index.texts[k]) for k, e in zip(item, places[-1])]
                        yield pa.RecordBatch.from_arrays(
                            [b.column(0).take(pa.array(found)), pa.array([index.ids[k] for k in item], item_type), *map(pa.array, (*places, share)),
                             pa.array([len(texts[d]) for d in found])],
                            ["doc_id", "item_id", "first_word", "n_words", "edits", "similarity", "doc_words"])

        return kept.mapInArrow(run, f"doc_id {types[0]}, item_id {types[1]}, first_word long, n_words long, edits long, similarity double, doc_words long")

    leaks = []
    for i in range(n_blocks):
        block = known.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == i).collect()
        leaks.append(write_table(search(ItemIndex.build(sorted(map(tuple, block), key=str), similarity, recall)), name="benchmark-leaks"))
    return reduce(DataFrame.unionByName, leaks)


def is_leak(n_words, doc_words):
    """Whether a passage tells that its document is leaked, for numbers or columns. Items of under five words, which
    clean documents may contain as well, only count where they are the whole document."""
    return (n_words >= MIN_WORDS) | (n_words == doc_words)


def drop_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8, recall: float = 0.95,
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` without those in which ``find_leaks`` finds a passage that is a leak. Each row is judged where it lies, so
    no text is shuffled. All items are loaded at once: of more than ``BLOCK_ITEMS``, join the documents with
    what ``find_leaks`` returns."""
    known = items.select(F.col(item_col), F.col(item_text_col).cast("string")).where(F.col(item_text_col).isNotNull()).collect()
    index = ItemIndex.build(sorted(map(tuple, known), key=str), similarity, recall)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                texts = [words(t.as_py()) for t in b.column(at)]
                bad = {d for d, _, _, n, _ in index.search(texts) if is_leak(n, len(texts[d]))}
                yield b.filter(pa.array([d not in bad for d in range(b.num_rows)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
