"""Encoding of texts cut at points that no token crosses, remembering segments seen before."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np

#: Character classes of regular expressions: Latin letters, and ASCII marks that end a word.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
MARKS = r"!-/:-@\[-`{-~"


def id_bytes(ids: Iterable[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return np.fromiter(ids, "<u4").tobytes()


class SegmentEncoder:
    """Encodes texts as the concatenation of their segments' ids.

    ``split`` cuts a text where no token can cross; ``encode`` gives the ids of several segments.
    At most ``remembered`` short segments are kept, then all are forgotten, so memory is bounded.
    """

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], Iterable[Iterable[int]]],
                 remembered: int = 600_000, longest: int = 64) -> None:
        self.split, self.encode, self.remembered, self.longest = split, encode, remembered, longest
        self.known: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        segments = self.split(text)
        new = list(set(segments).difference(self.known))
        if len(self.known) + len(new) > self.remembered:
            self.known.clear()
            new = list(set(segments))
        self.known.update(zip(new, map(id_bytes, self.encode(new)), strict=True))
        ids = b"".join(map(self.known.__getitem__, segments))
        for s in new:
            if len(s) > self.longest:
                del self.known[s]
        return ids
