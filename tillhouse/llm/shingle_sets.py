"""Per-document preprocessing for the Jaccard join: build and range-partition shingle sets.

Shingles are 64-bit hashes, ordered globally by value. The hash space is split into equal ranges
called *fragments*. The subset of a document's shingles in one fragment is a *segment*.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    split_batches_by_size,
    hash_words,
)

# The lowest bits of a signature encode its size level.
LEVELS = 32
PARITY_BITS = 10
# Signatures are hash-partitioned across these fields so that each part can be read independently.
SIGNATURE_PARTS = ("part0", "part1", "part2", "part3")


@dataclass(frozen=True)
class Similarity:
    """Match criterion: Jaccard similarity of at least ``threshold`` on ``width``-word shingles."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word or more, and the threshold must be in (0, 1]"
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    def max_difference(self, total_size: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum symmetric difference of two matching sets, given their total size."""
        numerator, denominator = self.ratio
        return total_size * (denominator - numerator) // (denominator + numerator)

    def spare(self, level: int) -> int:
        """Return a strict lower bound on signatures shared by a match at its larger set's level."""
        return self.max_difference(2 << level) // 4 + 1


def describe_sets(
    batches: Iterable[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Yield the shingle set's ``size``, ``content`` hash, ``parity`` and signatures per ``doc``.

    The parity bitmap has one bit for each of 1024 fragments, set if that segment's size is odd. The
    Hamming distance between two bitmaps is a lower bound on the sets' symmetric difference.
    """
    for batch in split_batches_by_size(batches):
        shingle_sets = _build_shingle_sets(batch["text"], similarity.width)
        signatures = [
            _compute_signatures(shingles, similarity) for shingles in shingle_sets
        ]
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "size": [len(shingles) for shingles in shingle_sets],
                "content": [
                    blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
                "parity": [_parity_bitmap(shingles) for shingles in shingle_sets],
                "signatures": _to_signature_struct(signatures),
            }
        )


def cut_segments(
    batches: Iterable[pa.RecordBatch], width: int, fragments: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per ``node`` and ``fragment`` with that segment's ``shingles``."""
    for batch in split_batches_by_size(batches):
        shingle_sets = _build_shingle_sets(batch["text"], width)
        segments = [
            segment
            for s in shingle_sets
            for segment in np.split(s, _segment_offsets(s, fragments)[1:-1])
        ]
        yield pa.record_batch(
            {
                "node": np.repeat(batch["node"].to_numpy(), fragments),
                "fragment": np.tile(np.arange(fragments), len(shingle_sets)),
                "shingles": _to_list_array(segments),
            }
        )


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, deduplicated shingle hashes of each text."""
    word_hashes, word_counts = hash_words(pc.ascii_lower(texts))
    doc_offsets = lengths_to_offsets(word_counts)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    starts = concat_ranges(doc_offsets[:-1], shingle_counts)
    ends = np.repeat(doc_offsets[1:], shingle_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes = mix64(
            hashes
            + word_hashes.take(starts + offset, mode="clip") * (starts + offset < ends)
        )
    sorted_hashes = map(np.sort, np.split(hashes, np.cumsum(shingle_counts)[:-1]))
    return [shingles[find_run_starts(shingles)] for shingles in sorted_hashes]


def _segment_offsets(shingles: np.ndarray, fragments: int) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    pivots = np.arange(fragments, dtype=np.uint64) * np.uint64((2**64 - 1) // fragments)
    return np.append(np.searchsorted(shingles, pivots), len(shingles))


def _compute_signatures(shingles: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Hash enough segments that matching sets share more than ``spare`` signatures.

    A pair is compared at the level of its larger set, ``ceil(log2(size))``. That level has more
    fragments than matching sets can have differences, so some segments must be identical. The
    largest segments are selected because they are the least likely to match by chance.
    """
    size = len(shingles)
    if not size:
        return shingles
    numerator, denominator = similarity.ratio
    max_match_size = size * denominator // numerator
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(shingles))])
    signatures = []
    for level in range((size - 1).bit_length(), (max_match_size - 1).bit_length() + 1):
        min_overlap = similarity.spare(level) + 1
        fragments = similarity.max_difference(2 << level) + min_overlap
        n_signatures = (
            similarity.max_difference(size + min(1 << level, max_match_size))
            + min_overlap
        )
        offsets = _segment_offsets(shingles, fragments)
        hashes = mix64(
            np.diff(prefix_sums[offsets]) + np.arange(1, fragments + 1, dtype=np.uint64)
        )
        hashes = hashes * np.uint64(LEVELS) + np.uint64(level)
        signatures.append(
            hashes[np.lexsort((hashes, -np.diff(offsets)))[:n_signatures]]
        )
    return np.concatenate(signatures)


def _parity_bitmap(shingles: np.ndarray) -> bytes:
    fragment_ids = (shingles >> np.uint64(64 - PARITY_BITS)).view(np.int64)
    return np.packbits(
        np.bincount(fragment_ids, minlength=1 << PARITY_BITS) & 1
    ).tobytes()


def _to_signature_struct(signatures: list[np.ndarray]) -> pa.StructArray:
    doc_offsets = lengths_to_offsets(
        np.array([len(doc_signatures) for doc_signatures in signatures])
    )
    values = np.concatenate(signatures)
    part_ids = mix64(values) % np.uint64(len(SIGNATURE_PARTS))
    field_arrays = []
    for part_id in range(len(SIGNATURE_PARTS)):
        indices = np.flatnonzero(part_ids == part_id)
        offsets = np.searchsorted(indices, doc_offsets).astype(np.int32)
        field_arrays.append(
            pa.ListArray.from_arrays(offsets, values[indices].view(np.int64))
        )
    return pa.StructArray.from_arrays(field_arrays, SIGNATURE_PARTS)


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = lengths_to_offsets(np.array([len(array) for array in arrays])).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).view(np.int64))
