"""Word shingles of whole batches of texts as 64-bit hashes, computed with numpy inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.array([0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)
#: Texts are hashed together until they hold so many bytes.
_BLOCK_BYTES = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly; different values stay different."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _word_hashes(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word, a run of bytes other than ASCII white space."""
    data = np.frombuffer(block, np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True]))))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    firsts = np.cumsum(lengths) - lengths
    letters = data[~space].astype(np.uint64) + np.uint64(1)
    powers = np.multiply.accumulate(np.full(lengths.max(), _BASE))
    place = np.arange(len(letters)) - np.repeat(firsts, lengths)
    return mix(np.add.reduceat(letters * powers[place], firsts)), starts


def shingles(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """For each text, the hashes of its runs of ``width`` words in order, letters A-Z in lower case.

    A text of fewer words gives one hash for all of them; a null text or one without words none.
    """
    start = 0
    while start < len(texts):
        block, size, end = [], 0, start
        while end < len(texts) and (size < _BLOCK_BYTES or end == start):
            block.append((texts[end] or "").encode().lower())
            size += len(block[-1]) + 1
            end += 1
        words, firsts = _word_hashes(b" ".join(block))
        bounds = np.searchsorted(firsts, np.cumsum([0] + [len(text) + 1 for text in block]))
        whole = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width if len(whole) else 0):
            whole += words[k:k + len(whole)] * _ODD[k]
        whole = mix(whole)
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            if high - low >= width:
                yield whole[low:high - width + 1]
            else:
                few = words[low:high]
                yield mix(np.array([(few * _ODD[:len(few)]).sum()], np.uint64)) if len(few) else few
        start = end
