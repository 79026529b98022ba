"""Vectorised words, word hashes and shingles of UTF-8 text held in Arrow buffers.

All functions work on a whole batch of texts at once with numpy, so that the operators that need
word-level work (shingle joins, term features, benchmark windows) share one fast splitter. A word
is a maximal run of bytes of a given class; A-Z count as a-z. Every hash depends only on the word's
bytes, never on the batch or the machine, so separate tasks agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; bounds the working memory whatever the length of a text.
PIECE_BYTES = 1 << 20

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_GRAM_BASE = 0xD6E8FEB86659FD93

_ASCII_SPACE = np.zeros(256, dtype=bool)
_ASCII_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Words separated by ASCII white space, punctuation included.
SPACED = ~_ASCII_SPACE

# Words of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = values.astype(_U64, copy=True)
    x ^= x >> _U64(30)
    x *= _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base % 2**64, dtype=_U64)
    factors[0] = 1
    return np.cumprod(factors, dtype=_U64)


# One value per byte; upper-case letters share their lower-case letter's value.
_EXACT_VALUES = mix(np.arange(1, 257, dtype=_U64) * _U64(_BASE))
_BYTE_VALUES = _EXACT_VALUES.copy()
_BYTE_VALUES[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]
_POWERS = _powers(_BASE, PIECE_BYTES + 1)
_INVERSES = _powers(pow(_BASE, -1, 2**64), PIECE_BYTES + 1)


@dataclass
class Words:
    """The words of a batch: hash, byte span in the batch's buffer, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # word index at which text i begins; one entry more than there are texts


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its texts; null reads as empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if texts.null_count:
        texts = texts.fill_null("")
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, dtype=np.uint8), bounds - bounds[0]
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray, fold_case: bool = True) -> Words:
    """Find and hash the words of every text of a buffer; ``fold_case`` takes A-Z for a-z."""
    inside = word_bytes[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(opens)
    ends = np.flatnonzero(closes) + 1
    values = _BYTE_VALUES if fold_case else _EXACT_VALUES
    return Words(_hash_spans(data, starts, ends, values), starts, ends, np.searchsorted(starts, bounds))


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """Hash each span as a polynomial of its bytes, a piece of the buffer at a time."""
    out = np.empty(len(starts), dtype=_U64)
    done = 0
    while done < len(starts):
        origin = starts[done]
        upto = int(np.searchsorted(ends, origin + PIECE_BYTES, side="right"))
        if upto <= done:  # a single word longer than a piece
            out[done] = _hash_long(data[origin : ends[done]], values)
            done += 1
            continue
        piece = data[origin : ends[upto - 1]]
        sums = np.zeros(len(piece) + 1, dtype=_U64)
        np.cumsum(values[piece] * _POWERS[: len(piece)], out=sums[1:])
        a, b = starts[done:upto] - origin, ends[done:upto] - origin
        out[done:upto] = (sums[b] - sums[a]) * _INVERSES[a]
        done = upto
    return mix(out)


def prefix_hashes(data: np.ndarray, words: Words, size: int) -> np.ndarray:
    """Hash the first ``size`` bytes of every word, or all of a shorter one."""
    return _hash_spans(data, words.starts, np.minimum(words.ends, words.starts + size))


def _hash_long(word: np.ndarray, values: np.ndarray) -> np.uint64:
    total = 0
    for k, at in enumerate(range(0, len(word), PIECE_BYTES)):
        part = word[at : at + PIECE_BYTES]
        value = int(np.sum(values[part] * _POWERS[: len(part)], dtype=_U64))
        total += value * pow(_BASE, k * PIECE_BYTES, 2**64)
    return _U64(total % 2**64)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash every run of ``width`` consecutive words of one text, in order.

    A text of fewer words, but not none, is one shingle.
    """
    if len(words) == 0:
        return words
    size = min(width, len(words))
    total = np.full(len(words) - size + 1, size, dtype=_U64)
    for k in range(size):
        total = total * _U64(_GRAM_BASE) + words[k : len(words) - size + 1 + k]
    return mix(total)


def text_slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most_bytes``, one row at least."""
    _, bounds = text_buffer(batch.column(column))
    at = 0
    while at < batch.num_rows:
        upto = int(np.searchsorted(bounds, bounds[at] + most_bytes, side="right")) - 1
        upto = min(max(upto, at + 1), batch.num_rows)
        yield batch.slice(at, upto - at)
        at = upto
