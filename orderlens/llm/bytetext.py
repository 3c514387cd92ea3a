"""Texts as one flat byte array, so that numpy handles thousands of them in one call."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def flat_bytes(texts: Sequence[str | None], lead: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each behind ``lead``, and the offset where each begins (one more at the end)."""
    parts = [lead + (t or "").encode("utf-8", "replace") for t in texts]
    ends = np.cumsum([0, *map(len, parts)])
    return np.frombuffer(b"".join(parts), np.uint8), ends


def slices(texts: Sequence[str | None], chars: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts holding about ``chars`` characters each; a longer text stands alone."""
    start = held = 0
    for i, t in enumerate(texts):
        size = len(t or "")
        if held and held + size > chars:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(texts):
        yield start, len(texts)
