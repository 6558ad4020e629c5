"""Bin-pack document pieces into as few training sequences as possible, without splitting them.

Pieces of equal length are interchangeable, so the packing is planned on the length histogram, which
has at most ``capacity`` entries regardless of corpus size. The reduction procedure of Martello and
Toth (1990) first fixes the sequences that provably belong to an optimal packing. Best-fit
decreasing then places the remaining pieces. The plan is a short list of patterns, and the executors
assign pieces to its slots by rank.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import accumulate, chain, islice, pairwise, repeat
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import choose_num_passes, temp_column_name, workspace
from tillhouse.llm.intervals import lookup_interval
from tillhouse.operators.numbering import number_rows
from tillhouse.scratch import materialize, materialize_result, scratch_scope

SEQUENCE_TOKENS = 4096


class Pattern(NamedTuple):
    """A layout shared by ``sequences`` sequences. Each run is a (length, piece count) pair."""

    sequences: int
    runs: tuple[tuple[int, int], ...]


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    order: Sequence[str] = ("doc", "piece"),
) -> DataFrame:
    """Assign each piece of ``length`` tokens a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are assigned in
    ``order``, nulls first, and duplicate rows are placed separately. Other columns are preserved.
    Empty input gives no rows. Raises ``ValueError`` unless every length is from 1 to ``capacity``.

    Pieces are ranked in length bands, so only one band's shuffle is on disk at a time.
    """
    with workspace(pieces.sparkSession):
        pieces = materialize(pieces)
        valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
        histogram = dict(pieces.groupBy(valid_length).count().collect())
        if None in histogram:
            raise ValueError(
                f"{histogram[None]} pieces are not from 1 to {capacity} tokens long"
            )
        fixed_patterns, remaining = reduce_by_dominance(histogram, capacity)
        slots = _build_slot_table(
            fixed_patterns + best_fit_decreasing(remaining, capacity)
        )

        rank_col = temp_column_name()
        slot_col = temp_column_name()
        rank_in_slot = F.col(rank_col) - F.col(slot_col)["first_rank"]
        run_size = F.col(slot_col)["pieces"]
        placement = {
            "sequence_id": F.col(slot_col)["first_sequence"]
            + F.call_function("div", rank_in_slot, run_size),
            "offset": F.col(slot_col)["first_offset"]
            + rank_in_slot % run_size * F.col("length"),
        }
        packed_bands = []
        for low, high in pairwise(
            [0, *_compute_band_boundaries(histogram), capacity + 1]
        ):
            band = pieces.filter((F.col("length") >= low) & (F.col("length") < high))
            first_rank = sum(
                count for length, count in histogram.items() if length < low
            )
            with scratch_scope(pieces.sparkSession):
                ranked = number_rows(
                    band, ["length", *order], rank_col, after=first_rank - 1
                )
                with_slots = ranked.withColumn(
                    slot_col,
                    lookup_interval(F.col(rank_col), slots["first_rank"], slots),
                )
                packed_bands.append(
                    materialize_result(
                        with_slots.withColumns(placement).drop(rank_col, slot_col)
                    )
                )
        return reduce(DataFrame.union, packed_bands)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate the piece ``ids`` of each ``sequence_id`` by offset and list their ``lengths``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    grouped = packed_pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    return grouped.select(
        "sequence_id", ids.alias("ids"), F.col("parts.length").alias("lengths")
    )


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[Pattern], dict[int, int]]:
    """Fix sets of up to three pieces that dominate every other set containing their first piece.

    Returns their patterns and the histogram of the remaining pieces. Removing pieces only removes
    alternatives, so a dominant set stays dominant and is repeated while enough pieces remain.
    """
    remaining = _RemainingPieces(histogram)
    patterns, prev_num_patterns = [], None
    while len(patterns) != prev_num_patterns:
        prev_num_patterns = len(patterns)
        for length in remaining.lengths[::-1]:
            while remaining.counts[length]:
                remaining.add(length, -1)
                completion = _find_dominant_completion(remaining, capacity - length)
                remaining.add(length, 1)
                if completion is None:
                    break
                runs = Counter([length, *completion])
                num_sequences = min(
                    remaining.counts[piece_length] // count
                    for piece_length, count in runs.items()
                )
                for piece_length, count in runs.items():
                    remaining.add(piece_length, -num_sequences * count)
                patterns.append(Pattern(num_sequences, tuple(runs.items())))
    return patterns, {length: remaining.counts[length] for length in remaining.lengths}


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Put each piece, longest first, into the fullest sequence that has room for it."""
    bins: list[tuple[int, Pattern]] = []
    for length, num_pending in sorted(histogram.items(), reverse=True):
        while num_pending:
            best_index = bisect_left(bins, (length,))
            is_new = best_index == len(bins)
            free_space, (num_sequences, runs) = (
                (capacity, (num_pending, ())) if is_new else bins.pop(best_index)
            )
            # A sequence remains the best fit for pieces of this length until it runs out of space.
            run_size = min(free_space // length, num_pending)
            num_used = min(num_sequences, num_pending // run_size)
            insort(
                bins,
                (
                    free_space - run_size * length,
                    Pattern(num_used, (*runs, (length, run_size))),
                ),
            )
            if num_used < num_sequences and not is_new:
                insort(bins, (free_space, Pattern(num_sequences - num_used, runs)))
            num_pending -= num_used * run_size
    return [pattern for _, pattern in bins]


class _RemainingPieces:
    """A multiset of unplaced pieces: ``counts`` by length and the sorted distinct ``lengths``."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)

    def add(self, length: int, count: int) -> None:
        if not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += count
        if not self.counts[length]:
            del self.lengths[bisect_left(self.lengths, length)]

    def ascending(self, above: int = 0) -> Iterator[int]:
        lengths = self.lengths[bisect_right(self.lengths, above) :]
        return chain.from_iterable(
            repeat(length, self.counts[length]) for length in lengths
        )

    def longest_within(self, max_length: int) -> int:
        """Return the largest piece length up to ``max_length``, or 0 if there is none."""
        index = bisect_right(self.lengths, max_length)
        return self.lengths[index - 1] if index else 0


def _find_dominant_completion(
    remaining: _RemainingPieces, free_space: int
) -> tuple[int, ...] | None:
    """Return lengths that dominate every other way to fill ``free_space``, or ``None`` if unknown."""
    longest = remaining.longest_within(free_space)
    max_pieces = sum(
        total <= free_space for total in accumulate(islice(remaining.ascending(), 3))
    )
    if max_pieces == 0:
        return ()
    if max_pieces == 1 or longest == free_space:
        return (longest,)
    if max_pieces > 2:
        return None

    def find_best_second(first: int) -> int:
        return remaining.longest_within(
            min(free_space - first, first - (remaining.counts[first] < 2))
        )

    candidates = remaining.lengths[: bisect_right(remaining.lengths, free_space)]
    if all(
        first + find_best_second(first) <= longest for first in reversed(candidates)
    ):
        return (longest,)
    # With the longest piece first, another pair can only be better if its second piece is longer.
    second = find_best_second(longest)
    other_pair = list(islice(remaining.ascending(above=second), 2))
    return (
        (longest, second)
        if second and (len(other_pair) < 2 or sum(other_pair) > free_space)
        else None
    )


def _compute_band_boundaries(histogram: Mapping[int, int]) -> list[int]:
    """Return the lengths that split the pieces into bands with roughly equal token counts."""
    lengths = sorted(histogram)
    token_offsets = list(
        accumulate((length * histogram[length] for length in lengths), initial=0)
    )
    passes = choose_num_passes(token_offsets[-1])
    indices = {
        bisect_right(token_offsets, token_offsets[-1] * n // passes) - 1
        for n in range(1, passes)
    }
    return [lengths[index] for index in sorted(indices - {0})]


def _build_slot_table(patterns: Sequence[Pattern]) -> dict[str, list[int]]:
    """Build one slot per pattern run, ordered by piece length, with the rank of its first piece."""
    slots, first_sequence = [], 0
    for num_sequences, runs in patterns:
        offsets = accumulate(
            (length * run_size for length, run_size in runs), initial=0
        )
        slots += [
            (*run, first_sequence, offset, num_sequences)
            for run, offset in zip(runs, offsets)
        ]
        first_sequence += num_sequences
    slots.sort()
    ranks = accumulate(
        (run_size * num_sequences for _, run_size, _, _, num_sequences in slots),
        initial=0,
    )
    return {
        "first_rank": list(ranks)[:-1],
        "pieces": [slot[1] for slot in slots],
        "first_sequence": [slot[2] for slot in slots],
        "first_offset": [slot[3] for slot in slots],
    }
