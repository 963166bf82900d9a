"""Main text of web pages by a conditional random field over their text blocks.

A page is cut into leaf blocks: text between the borders of block elements. Each block is described by
the names and classes of the elements around it and by its text. A linear-chain model with the labels
"article" and "other" weighs these features and how labels follow each other, inside the same element
and from one to the next; its weights are learned
from pages whose main text is known, and a page's best labelling is found by the Viterbi algorithm.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 14
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>title|script|style|noscript|template|textarea|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?>\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[a-z/!?][^>]*(?:>|\Z)|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Elements that flow inside a line of text; all others end a block.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr br".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


@dataclass
class Block:
    text: str
    around: tuple[int, ...]  # features of the elements around it
    link_share: float
    holder: int  # the element that its own element stands in


def _feature(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % FEATURES


def blocks(page: str) -> list[Block]:
    """The leaf blocks of a page that have text, in order: character references decoded, white space
    turned into single spaces. Titles, scripts, styles and comments have no text; unclosed and misplaced tags
    are read as browsers do in common cases."""
    found: list[Block] = []
    open_elements: list[tuple[str, frozenset[int], int]] = []
    holds, tags = Counter(), Counter()  # features and names of the open elements
    parts, linked, in_link, holder = [], 0, False, 0

    def leave() -> str:
        tag, own, _ = open_elements.pop()
        tags[tag] -= 1
        for f in own:
            holds[f] -= 1
            if not holds[f]:
                del holds[f]
        return tag

    def close() -> None:
        nonlocal linked
        if parts and (text := " ".join("".join(parts).split())):
            around = (*sorted(holds), *(f ^ 1 for f in (open_elements[-1][1] if open_elements else ())))
            found.append(Block(text, around, min(1.0, linked / len(text)), holder))
        parts.clear()
        linked = 0

    for m in _TOKEN.finditer(page):
        if (text := m["text"]) is not None:
            parts.append(html.unescape(text) if "&" in text else text)
            linked += len(text) * in_link
        elif m["tag"] is None:
            continue
        else:
            tag, ends = m["tag"].lower(), bool(m["end"])
            if tag in _INLINE:
                if tag == "br":
                    parts.append(" ")
                elif tag == "a":
                    in_link = not ends
                continue
            close()
            in_link = False
            if ends:
                while tags[tag] and leave() != tag:
                    pass
            elif tag not in _VOID:
                while open_elements and open_elements[-1][0] in ("p", tag if tag in ("li", "td", "tr", "dt", "dd", "option") else "p"):
                    leave()
                names = " ".join(a or b or c for a, b, c in _NAMES.findall(m["attributes"])).lower()
                own = {f"tag {tag}", *(f"name {n}" for n in re.split(r"[^a-z]+", names) if n)}
                open_elements.append((tag, frozenset(map(_feature, own)), m.start()))
                tags[tag] += 1
                holds.update(open_elements[-1][1])
            holder = open_elements[-2][2] if len(open_elements) > 1 else -1
    close()
    return found


def _together(found: list[Block]) -> np.ndarray:
    """For each block but the first: 1 if it stands in the same element as the one before."""
    return np.array([int(a.holder == b.holder) for a, b in zip(found, found[1:])], int)


def features(b: Block) -> list[int]:
    """Numbers of the features that hold for a block."""
    words = b.text.count(" ") + 1
    own = (f"words {min(words.bit_length(), 7)}", f"links {round(b.link_share * 3)}", f"ends {b.text[-1] in '.!?:;'}",
           f"sign {b.text[0] in '©®'}", "always")
    return [*b.around, *map(_feature, own)]


@dataclass(frozen=True)
class PageModel:
    """``weights`` of the features for "article" against "other"; ``follows[t, a, b]``: of
    label b after a, apart (t = 0) or together in one element (1)."""

    weights: np.ndarray
    follows: np.ndarray

    def odds(self, found: list[Block]) -> np.ndarray:
        return np.array([self.weights[features(b)].sum() for b in found])

    def label(self, found: list[Block]) -> list[bool]:
        """The labelling with the greatest total weight (Viterbi); ties go to "other"."""
        if not found:
            return []
        follows, together = self.follows.tolist(), _together(found).tolist()
        other, article, back = 0.0, 0.0, []
        for k, s in enumerate(self.odds(found).tolist()):
            if k:
                (oo, oa), (ao, aa) = follows[together[k - 1]]
                back.append((article + ao > other + oo, article + aa > other + oa))
                other, article = max(other + oo, article + ao), max(other + oa, article + aa)
            article += s
        labels = [article > other]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]

    def main_text(self, page: str | None) -> str:
        found = blocks(page or "")
        return "\n".join(b.text for b, article in zip(found, self.label(found)) if article)


def _log_add(a: np.ndarray) -> np.ndarray:
    top = a.max(axis=0)
    return top + np.log(np.exp(a - top).sum(axis=0))


def fit(pages: list[tuple[list[Block], list[bool]]], epochs: int = 8, rate: float = 0.1, ridge: float = 1e-4) -> PageModel:
    """Maximise the likelihood of labelled pages by adaptive gradient steps, one page at a time; the
    expected labels come from the forward-backward algorithm. The model is the mean of the weights
    after the second half of the passes, which depends less on the last pages."""
    weights, follows = np.zeros(FEATURES), np.zeros((2, 2, 2))
    seen_w, seen_f = np.full(FEATURES, 1e-6), np.full((2, 2, 2), 1e-6)
    rows = [([np.array(features(b)) for b in found], np.array(labels, int), _together(found)) for found, labels in pages if found]
    rng, late = np.random.default_rng(0), []
    for epoch in range(epochs):
        for k in rng.permutation(len(rows)):
            own, y, together = rows[k]
            n, steps = len(own), follows[together]
            score = np.zeros((n, 2))
            score[:, 1] = [weights[f].sum() for f in own]
            ahead, behind = score.copy(), np.zeros((n, 2))
            for t in range(1, n):
                ahead[t] += _log_add(ahead[t - 1][:, None] + steps[t - 1])
                behind[n - 1 - t] = _log_add((steps[n - t - 1] + score[n - t] + behind[n - t]).T)
            total = _log_add(ahead[-1])
            wrong = y - np.exp(ahead[:, 1] + behind[:, 1] - total)
            step = np.zeros(FEATURES)
            np.add.at(step, np.concatenate(own), np.repeat(wrong, [len(f) for f in own]))
            used = np.flatnonzero(step)
            step = step[used] - ridge * weights[used]
            seen_w[used] += step**2
            weights[used] += rate * step / np.sqrt(seen_w[used])
            if n > 1:
                step = -ridge * follows
                np.add.at(step, together, -np.exp(ahead[:-1, :, None] + steps + (score + behind)[1:, None, :] - total))
                np.add.at(step, (together, y[:-1], y[1:]), 1)
                seen_f += step**2
                follows += rate * step / np.sqrt(seen_f)
        if 2 * epoch >= epochs:
            late.append((weights.copy(), follows.copy()))
    return PageModel(*(np.mean(x, axis=0) for x in zip(*late)))


def train(labelled: DataFrame, at_most: int = 1_500, html_col: str = "html", text_col: str = "text") -> PageModel:
    """Learn from pages with known main text (one line per block); ``at_most`` of them are read. A
    block is of the article if its text is one of those lines. Pages with a null are left out."""
    known = labelled.select(html_col, text_col).dropna().limit(at_most).collect()
    pages = []
    for page, text in known:
        lines, found = {" ".join(x.split()) for x in text.split("\n")}, blocks(page)
        pages.append((found, [b.text in lines for b in found]))
    return fit(pages)


def extract(pages: DataFrame, model: PageModel, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every row: the blocks of the article, one per line. A null
    or empty page gives an empty text. Repeated rows and null ids stay; extra columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                texts = [model.main_text(p.as_py()) for p in b.column(2)]
                yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                                 ["page_id", "url", "text", "n_chars"])

    kept = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string"))
    return kept.mapInArrow(run, f"page_id {kept.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")
