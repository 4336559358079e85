"""Hashed byte n-grams of whole texts, computed with numpy inside Spark tasks.

A text is lower-cased, written as UTF-8 and framed by one space on each side.  Every run of ``n``
bytes falls into one of ``2 ** bits`` slots.  Texts are cut into overlapping pieces of bounded
size, so memory does not grow with the longest text and no n-gram is missed or counted twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

PIECE_BYTES = 1 << 20


def slots(data: np.ndarray, n: int, bits: int) -> np.ndarray:
    """The slot of each run of ``n`` bytes in ``data`` (uint8), as unsigned 32-bit integers."""
    count = max(0, len(data) - n + 1)
    mixed = np.zeros(count, np.uint32)
    for k in range(n):
        mixed *= np.uint32(0x01000193)
        mixed += data[k : k + count]
    mixed *= np.uint32(0x9E3779B1)
    mixed >>= np.uint32(32 - bits)
    return mixed


def pieces(texts: Iterable[str | None], n: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of text bytes: (bytes, row of each piece, start of each piece and the block's end).

    Consecutive pieces of one text overlap by ``n - 1`` bytes.  A null text is an empty one.
    """
    held: list[bytes] = []
    rows: list[int] = []
    size = 0
    for row, text in enumerate(texts):
        data = b" " + (text or "").lower().encode("utf-8", "replace") + b" "
        for at in range(0, max(1, len(data) - n + 1), PIECE_BYTES):
            piece = data[at : at + PIECE_BYTES + n - 1]
            held.append(piece)
            rows.append(row)
            size += len(piece)
            if size >= PIECE_BYTES:
                yield _block(held, rows)
                held, rows, size = [], [], 0
    if held:
        yield _block(held, rows)


def _block(held: list[bytes], rows: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = np.concatenate([[0], np.cumsum([len(piece) for piece in held])])
    return np.frombuffer(b"".join(held), np.uint8), np.array(rows), starts


def mean_of_weights(texts: list[str | None], weights: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the mean weight of its n-grams and their number.

    ``weights`` has one row for each slot and one column for each output; the number of rows is a
    power of two.  A text without n-grams has mean 0.
    """
    bits = int(np.log2(len(weights)))
    total = np.zeros((len(texts), weights.shape[1]))
    count = np.zeros(len(texts), np.int64)
    columns = [np.ascontiguousarray(weights[:, c], np.float32) for c in range(weights.shape[1])]
    for data, rows, starts in pieces(texts, n):
        at = slots(data, n, bits)
        lengths = np.diff(starts) - (n - 1)
        full = lengths > 0
        # Pairs of (first n-gram, end of the piece's own n-grams); those across pieces are skipped.
        edges = np.column_stack([starts[:-1][full], starts[:-1][full] + lengths[full]]).ravel()
        if not len(edges):
            continue
        np.add.at(count, rows[full], lengths[full])
        for c, column in enumerate(columns):
            values = np.append(column[at], np.float32(0))
            np.add.at(total[:, c], rows[full], np.add.reduceat(values, edges)[::2])
    return total / np.maximum(count, 1)[:, None], count


def slot_counts(text: str | None, n: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The slots that one text fills and how often: never more than ``2 ** bits`` entries."""
    total = np.zeros(0)
    for data, _, starts in pieces([text], n):
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            counts = np.bincount(slots(data[start:end], n, bits))
            if len(counts) > len(total):
                counts, total = total, counts
            total[: len(counts)] += counts.astype(total.dtype)
    filled = np.flatnonzero(total)
    return filled.astype(np.int32), total[filled].astype(np.float32)
