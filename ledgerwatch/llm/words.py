"""Words of many texts at once, as 64-bit numbers in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_SPACE = 32
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _folding(separates) -> bytes:
    """A table that turns A-Z into a-z and every byte that separates words into a space."""
    lower = (c + 32 if 65 <= c <= 90 else c for c in range(256))
    return bytes(_SPACE if separates(c) else c for c in lower)


# Words of ASCII letters, digits and all characters beyond ASCII; and words between white space.
PLAIN_WORDS = _folding(lambda c: c < 128 and not chr(c).isalnum())
SPACED_WORDS = _folding(lambda c: c == _SPACE or 9 <= c <= 13)


class Words:
    """The words of some texts as numbers, in text order.

    ``codes`` has a 64-bit number for each word, ``ends`` for each text how many words it
    and those before it have. Letters A-Z count as lower case.
    """

    def __init__(self, texts: list[str], folding: bytes = PLAIN_WORDS):
        pieces = [text.encode().translate(folding) for text in texts]
        joined = np.frombuffer(b" ".join(pieces) + b" ", np.uint8)
        inside = joined != _SPACE
        starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        self.ends = np.searchsorted(starts, np.cumsum([len(p) + 1 for p in pieces]))
        if not len(starts):
            self.codes = np.empty(0, np.uint64)
            return
        stops = np.flatnonzero(~inside & np.concatenate(([False], inside[:-1])))
        # Each byte is mixed with its place in the word; a word's number is the sum, mixed again.
        place = np.arange(len(joined), dtype=np.uint64)
        place[starts[0] :] -= np.repeat(starts, np.diff(starts, append=len(joined))).astype(np.uint64)
        mixed = _mix((place << np.uint64(8) | joined) * inside)
        mixed[~inside] = 0
        self.codes = _mix(np.add.reduceat(mixed, starts) + (stops - starts).astype(np.uint64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * _ODD
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(32)


def in_pieces(texts: Iterable[str], size: int) -> Iterator[list[str]]:
    """The texts in lists of about ``size`` characters; a longer text has a list of its own."""
    piece, held = [], 0
    for text in texts:
        if piece and held + len(text) > size:
            yield piece
            piece, held = [], 0
        piece.append(text)
        held += len(text)
    if piece:
        yield piece


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key stands in ``sorted_keys``; -1 if it is not there."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    at = np.searchsorted(sorted_keys, keys)
    at[at == len(sorted_keys)] = 0
    return np.where(sorted_keys[at] == keys, at, -1)
