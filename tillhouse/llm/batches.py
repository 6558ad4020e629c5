"""Helpers for tasks that process Arrow batches with numpy."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

BATCH_BYTES = 1 << 20

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array, including the end offset."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight up to ``limit``; a heavier item gets its own."""
    cum_weights = np.cumsum(weights)
    start = 0
    while start < len(cum_weights):
        prefix_weight = cum_weights[start - 1] if start else 0
        stop = max(
            start + 1, int(np.searchsorted(cum_weights, prefix_weight + limit, "right"))
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds up to about ``limit`` bytes of ``column``."""
    for batch in batches:
        if batch.num_rows:
            sizes = np.diff(get_bytes_and_offsets(batch[column])[1])
            yield from (batch[row_slice] for row_slice in slice_by_weight(sizes, limit))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by the integer ``keys`` so that no key spans two batches."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            combined = pa.concat_batches([*pending, batch])
            last_run_start = find_run_starts(
                *(combined[key].to_numpy() for key in keys)
            )[-1]
            if last_run_start:
                yield combined[:last_run_start]
            pending = [combined[last_run_start:]]
    yield from pending


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def pack_byte_windows(data: np.ndarray) -> np.ndarray:
    """Pack each 8-byte sliding window into an integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span of ``data``. Spans must be non-empty."""
    block_counts = (lengths + 7) // 8
    block_idx = concat_ranges(0, block_counts)
    blocks = pack_byte_windows(data)[np.repeat(starts, block_counts) + 8 * block_idx]
    offsets = lengths_to_offsets(block_counts)
    blocks[offsets[1:] - 1] <<= (8 * (-lengths % 8)).astype(np.uint64)
    sums = np.add.reduceat(
        mix64(blocks + (block_idx + 1).astype(np.uint64) * _GOLDEN_GAMMA), offsets[:-1]
    )
    return mix64(sums + lengths.astype(np.uint64))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return all word hashes and the word count of each text."""
    data, offsets = get_bytes_and_offsets(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return hash_spans(data, starts, ends - starts), np.diff(
        np.searchsorted(starts, offsets)
    )


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, size_fn: Callable[[dict], int]
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into record batches of about ``BATCH_BYTES``."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += size_fn(row) + 100
        if buffer_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
