"""Words of many texts at once: numpy helpers shared by the operators on whole texts.

Spark hands tasks Arrow batches of texts; these helpers cut a batch into blocks of a
bounded number of bytes and find and hash all words of a block in a few array passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 4 << 20

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z hash like a-z
_BASE = 0x9E3779B97F4A7C15

# Bytes that belong to a word.  Every byte of a non-ASCII character is 0x80 or more.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
LETTERS_DIGITS = np.zeros(256, bool)
for low, high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    LETTERS_DIGITS[low:high + 1] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (splitmix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    out = np.full(max(n, 1), np.uint64(base), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of consecutive texts: (first row, their UTF-8 bytes, offsets of each text).

    A block holds about ``limit`` bytes, or one longer text.  A null text is empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = column.buffers()[2]
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def hash_words(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a block: (word hashes, offsets of each text's words).

    ``member`` tells for each byte value whether it belongs to a word; words end at
    text boundaries.  A-Z and a-z hash alike.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = member[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < n]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(np.append(starts, n))
    place = np.arange(starts[0], n) - np.repeat(starts, lengths)
    table = powers(int(lengths.max()))
    values = np.where(inside[starts[0]:], _BYTE_VALUES[data[starts[0]:]] * table[place], np.uint64(0))
    hashes = mix(np.add.reduceat(values, starts - starts[0]))
    return hashes, np.searchsorted(starts, offsets)


def add_text_columns(df: DataFrame, new: str, make: Callable[[pa.Array], list[pa.Array]], text: str = "text") -> DataFrame:
    """``df`` with new columns that ``make`` computes from blocks of its text column.

    ``new`` declares them as in a table definition.  They replace columns of the same
    name, and all other columns pass through unchanged.
    """
    added = StructType.fromDDL(new)
    names = {f.name.lower() for f in added}
    kept = [f for f in df.schema if f.name.lower() not in names]
    source = df.select(*(f"`{f.name}`" for f in kept), df[f"`{text}`"].cast("string").alias("_text_to_read"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for row, _, offsets in text_blocks(texts):
                n = len(offsets) - 1
                columns = [batch.column(i).slice(row, n) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*columns, *make(texts.slice(row, n))], [f.name for f in kept] + added.names)

    return source.mapInArrow(run, StructType([*kept, *added]))
