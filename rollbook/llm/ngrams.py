"""Hashed character n-grams of a batch of texts, computed in blocks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np

BLOCK_CHARS = 1 << 16

# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TextBlock(NamedTuple):
    """Concatenated text chunks: each chunk's input row index and length, and all their code points."""

    rows: np.ndarray
    lengths: np.ndarray
    points: np.ndarray


def _pack_block(
    rows: list[int], chunks: list[str], normalize: Callable[[str], str]
) -> TextBlock:
    code_points = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    unique_points = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(unique_points[-1] + 1, np.uint64)
    lookup[unique_points] = [
        ord(normalize(chr(point))) for point in unique_points.tolist()
    ]
    return TextBlock(
        np.array(rows), np.array([len(chunk) for chunk in chunks]), lookup[code_points]
    )


def text_blocks(
    texts: Iterable[str], normalize: Callable[[str], str], overlap: int = 0
) -> Iterator[TextBlock]:
    """Pack texts into blocks, padding each with a space on both sides and normalizing each character.

    Long texts are split into chunks across blocks, and each chunk includes the first ``overlap``
    characters of the next. Chunk boundaries depend only on the text, not on how rows are batched.
    """
    rows, chunks, block_size = [], [], 0
    for row, text in enumerate(texts):
        padded = f" {text} "
        for start in range(0, len(padded), BLOCK_CHARS):
            rows.append(row)
            chunks.append(padded[start : start + BLOCK_CHARS + overlap])
            block_size += len(chunks[-1])
            if block_size >= BLOCK_CHARS:
                yield _pack_block(rows, chunks, normalize)
                rows, chunks, block_size = [], [], 0
    if rows:
        yield _pack_block(rows, chunks, normalize)


def ngram_buckets(block: TextBlock, orders: range, bits: int) -> Iterator[np.ndarray]:
    """For each order, yield the hash bucket of the n-gram starting at each position in the block.

    An n-gram that runs past the end of its chunk gets the sentinel bucket ``2 ** bits``.
    """
    hashes = np.ones(len(block.points), np.uint64)
    chunk_ends = np.cumsum(block.lengths)
    for order in range(1, orders.stop):
        next_points = block.points[order - 1 :]
        hashes[: len(next_points)] += next_points
        hashes *= _HASH_MULTIPLIER
        if order in orders:
            buckets = (hashes >> np.uint64(64 - bits)).view(np.int64)
            buckets[np.maximum(chunk_ends[:, None] - np.arange(1, order), 0)] = (
                1 << bits
            )
            yield buckets


def ngrams_by_text(
    texts: Iterable[str],
    normalize: Callable[[str], str],
    orders: range,
    bits: int,
    overlap: int = 0,
) -> Iterator[Iterator[np.ndarray]]:
    """For each text, yield an iterator of per-chunk bucket arrays, ordered by position, then n-gram order.

    The n-grams of any ``overlap + 1`` consecutive positions in a text appear together in one chunk.
    """

    def iter_chunk_buckets() -> Iterator[tuple[int, np.ndarray]]:
        for block in text_blocks(texts, normalize, overlap + orders[-1] - 1):
            buckets = np.column_stack(list(ngram_buckets(block, orders, bits))).ravel()
            yield from zip(
                block.rows.tolist(),
                np.split(buckets, len(orders) * np.cumsum(block.lengths)),
            )

    return (
        map(itemgetter(1), chunks)
        for _, chunks in groupby(iter_chunk_buckets(), itemgetter(0))
    )
