"""Remove substrings that already occurred earlier in the corpus, using suffix arrays.

A suffix array of the whole corpus would not fit on one machine, so suffixes are first partitioned
into q-gram buckets across the cluster. A window's bucket key is its *anchor* (minimizer), the
q-gram with the lowest hash inside it. Identical windows have identical anchors, and adjacent
windows usually share one, so a run of windows is shuffled as a single *segment* (the ``piece``
column). A segment alone in its bucket has no duplicates, so its bytes are never shuffled. Each
task then sorts whole buckets by bucket-pointer refinement, up to the window length. Hashes are
used only for partitioning; windows are compared by their bytes.

Very frequent substrings do not cause skew: identical segments are deduplicated before the shuffle,
and buckets with too many distinct segments are split using longer q-grams.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    pack_byte_windows,
    hash_spans,
    mix64,
    slice_by_weight,
    concat_ranges,
    get_bytes_and_offsets,
    find_run_starts,
    split_batches_by_size,
    rebatch_by_key,
)
from tillhouse.llm.corpus import select_keyed_texts, workspace
from tillhouse.llm.suffixes import sort_suffixes
from tillhouse.scratch import (
    materialize,
    materialize_with_count,
    materialize_result,
    scratch_scope,
)

WINDOW_BYTES = 100
MAX_BUCKET_SEGMENTS = 500

_DOC_SCHEMA = "doc struct<doc_id: bigint, digest: bigint>"
# ``lead`` is the anchor's byte offset from the segment's ``start``. A null ``piece`` marks a
# resolved segment: all of its ``length`` bytes are known to be duplicates.
_SEGMENT_SCHEMA = f"{_DOC_SCHEMA}, start bigint, length bigint, lead bigint, bucket bigint, piece binary"
# Bytes per NumPy operation, small enough to fit in the CPU cache.
_BLOCK_SIZE = 1 << 16
_FAN_OUT = 8


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    bucket_pieces: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes per input row.

    A byte is removed if it lies in a substring of ``window`` UTF-8 bytes that also starts earlier,
    either in a document with a smaller id or in the same document. Spans are maximal ``start`` to
    ``stop`` byte ranges; they may split a character, so ``kept`` is binary. ``bucket_pieces``
    limits how much a task processes at once and does not affect the result.

    Null text is treated as empty, and long texts are never truncated. Null ids sort last.
    Different texts with the same id are ordered by hash, while duplicate rows count as one
    document and are not deduplicated against each other. Empty input returns no rows.
    """
    if not 8 <= window < 1 << 15:
        raise ValueError("The window must be from 8 to 32767 bytes long")
    texts = select_keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    with workspace(docs.sparkSession):
        with scratch_scope(docs.sparkSession):
            candidates = materialize_result(_find_candidate_segments(texts, window))
        segments = texts.join(candidates.hint("shuffle_hash"), "doc")
        segments = materialize(
            segments.mapInArrow(
                partial(_extract_segments, window=window), _SEGMENT_SCHEMA
            )
        )
        resolved, unresolved = _split_oversized_buckets(segments, window, bucket_pieces)
        by_bucket = unresolved.repartition("bucket").sortWithinPartitions("bucket")
        bucket_duplicates = by_bucket.mapInArrow(
            partial(_find_bucket_duplicates, window=window), _SEGMENT_SCHEMA
        )
        duplicates = resolved.unionByName(bucket_duplicates).groupBy("doc")
        packed_span = F.shiftleft("start", 32) + F.col("length")
        duplicates = materialize_result(
            duplicates.agg(F.collect_set(packed_span).alias("repeats"))
        )
    return texts.join(duplicates.hint("shuffle_hash"), "doc", "left").mapInArrow(
        _remove_spans,
        "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, "
        "kept binary",
    )


def _anchor_bytes(window: int) -> int:
    return max(8, window // 3)


def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return each ``doc`` with the ``cuts`` of its segments whose anchor occurs more than once."""
    anchors = texts.mapInArrow(
        partial(_find_anchors, window=window),
        f"{_DOC_SCHEMA}, cut bigint, route bigint, again boolean",
    )
    # Materialize because ``route`` depends on batch boundaries, which may change on a task retry.
    anchors = materialize(anchors)
    with_counts = anchors.withColumn(
        "pieces", F.count("*").over(Window.partitionBy("route"))
    )
    candidates = with_counts.filter("again OR pieces > 1")
    return candidates.groupBy("doc").agg(F.collect_set("cut").alias("cuts"))


def _find_anchors(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per segment, with its start, length and anchor offset packed into ``cut``.

    ``route`` is the partition key for counting segments per anchor. If an anchor repeats within a
    batch, its segments are flagged ``again`` and all but the first get a salted key, so frequent
    anchors do not become hot keys.
    """
    q = _anchor_bytes(window)
    for batch in split_batches_by_size(batches):
        data, offsets = get_bytes_and_offsets(batch["text"])
        window_anchors = _window_anchors(data, window)
        # A segment ends where the anchor changes or a window would cross a document boundary.
        start_limits = np.maximum(offsets[:-1], offsets[1:] - window + 1)
        bounds = np.sort(
            np.concatenate([find_run_starts(window_anchors), offsets, start_limits])
        )
        bounds = bounds[find_run_starts(bounds)]
        rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
        in_document = bounds[:-1] < start_limits[rows]
        starts = bounds[:-1][in_document]
        window_counts = np.diff(bounds)[in_document]
        rows = rows[in_document]

        anchors = window_anchors[starts]
        packed_segments = (
            (starts - offsets[rows]) << 32
            | (window_counts + window - 1) << 16
            | (anchors - starts)
        )
        keys = hash_spans(data, anchors, np.full(len(anchors), q))
        buckets, first_indices, counts = np.unique(
            keys, return_index=True, return_counts=True
        )
        keys, is_repeated = mix64(keys + starts.astype(np.uint64)), np.ones(
            len(keys), bool
        )
        keys[first_indices], is_repeated[first_indices] = buckets, counts > 1
        yield pa.record_batch(
            [
                batch["doc"].take(rows),
                packed_segments,
                keys.view(np.int64),
                is_repeated,
            ],
            ["doc", "cut", "route", "again"],
        )


def _window_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Return the start position of each window's lowest-hash q-gram, taking the leftmost on ties."""
    grams_per_window = window - _anchor_bytes(window) + 1
    grams = pack_byte_windows(data)
    anchors = np.empty(max(0, len(data) - window + 1), np.int64)
    position_mask = np.uint64((1 << 20) - 1)
    for begin in range(0, len(anchors), _BLOCK_SIZE):
        end = min(begin + _BLOCK_SIZE, len(anchors))
        block = grams[begin : end + grams_per_window - 1]
        rolling_min = mix64(block) & ~position_mask | np.arange(
            len(block), dtype=np.uint64
        )
        width = 1
        while width < grams_per_window:
            step = min(width, grams_per_window - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width += step
        anchors[begin:end] = (rolling_min & position_mask).view(np.int64) + begin
    return anchors


def _extract_segments(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, limit=8 << 20):
        data, offsets = get_bytes_and_offsets(batch["text"])
        text = data.tobytes()
        all_packed = batch["cuts"].flatten().to_numpy()
        all_rows = np.repeat(np.arange(len(batch)), batch["cuts"].value_lengths())
        for begin in range(0, len(all_packed), 2 * _BLOCK_SIZE):
            packed, rows = (
                column[begin : begin + 2 * _BLOCK_SIZE]
                for column in (all_packed, all_rows)
            )
            start, length, anchor_offset = (
                packed >> 32,
                packed >> 16 & 0xFFFF,
                packed & 0xFFFF,
            )
            buffer_starts = offsets[rows] + start
            bucket = hash_spans(
                data,
                buffer_starts + anchor_offset,
                np.full(len(packed), _anchor_bytes(window)),
            )
            segments = [
                text[a:b]
                for a, b in zip(
                    buffer_starts.tolist(), (buffer_starts + length).tolist()
                )
            ]
            columns = [
                batch["doc"].take(rows),
                start,
                length,
                anchor_offset,
                bucket.view(np.int64),
                segments,
            ]
            names = ["doc", "start", "length", "lead", "bucket", "piece"]
            yield _resolve_exact_duplicates(pa.record_batch(columns, names))


def _sort_and_deduplicate(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Sort segments by document and start, dropping copies caused by duplicate input rows."""
    doc_id, digest = pieces["doc"].flatten()
    sort_keys = [
        column.to_numpy(zero_copy_only=False)
        for column in (pieces["start"], digest, doc_id.fill_null(0), doc_id.is_null())
    ]
    order = np.lexsort(sort_keys)
    return pieces.take(order[find_run_starts(*(column[order] for column in sort_keys))])


def _resolve_exact_duplicates(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Mark each segment identical to an earlier one as resolved by setting ``piece`` to null."""
    pieces = _sort_and_deduplicate(pieces)
    is_duplicate = np.ones(len(pieces), bool)
    is_duplicate[
        np.unique(pieces["piece"].dictionary_encode().indices, return_index=True)[1]
    ] = False
    first_occurrences = pieces["piece"].take(
        pa.array(np.arange(len(pieces)), mask=is_duplicate)
    )
    return pieces.drop_columns("piece").append_column("piece", first_occurrences)


def _split_oversized_buckets(
    pieces: DataFrame, window: int, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return resolved segments, and the rest in buckets of at most ``limit`` distinct segments."""
    resolved, unresolved = [], []
    band_size = window - _anchor_bytes(window) + 1
    while True:
        resolved.append(pieces.filter("piece IS NULL"))
        pieces = pieces.filter("piece IS NOT NULL")
        sizes = pieces.groupBy("bucket").agg(
            F.count_distinct(F.xxhash64("piece")).alias("size")
        )
        oversized, num_oversized = materialize_with_count(
            sizes.filter(F.col("size") > limit)
        )
        if not num_oversized or band_size == 1:
            pieces = reduce(DataFrame.unionByName, unresolved, pieces)
            return reduce(DataFrame.union, resolved), pieces
        unresolved.append(pieces.join(oversized, "bucket", "left_anti"))
        band_size = max(1, band_size // _FAN_OUT)
        subsegments = _split_segments(
            pieces.join(oversized, "bucket", "left_semi"), window, band_size
        )
        pieces = materialize(
            subsegments.mapInArrow(
                partial(map, _resolve_exact_duplicates), _SEGMENT_SCHEMA
            )
        )


def _split_segments(pieces: DataFrame, window: int, band_size: int) -> DataFrame:
    """Split segments into bands of at most ``band_size`` windows, by distance from the anchor.

    All windows in a band share a substring much longer than the anchor, whose hash becomes the new
    bucket key. With one window per band, that substring is the window itself.
    """
    anchor_offset = F.col("lead")
    last_anchor_offset = anchor_offset - F.col("length") + window
    bands = F.sequence(
        last_anchor_offset - last_anchor_offset % band_size,
        anchor_offset,
        F.lit(band_size).cast("long"),
    )
    band = F.col("band")
    max_offset = F.least(anchor_offset, band + band_size - 1)
    min_offset = F.greatest(last_anchor_offset, band)
    common_substring = F.substring(
        "piece", (anchor_offset - band + 1).cast("int"), window - band_size + 1
    )
    length = window + max_offset - min_offset
    return pieces.withColumn("band", F.explode(bands)).select(
        "doc",
        (F.col("start") + anchor_offset - max_offset).alias("start"),
        length.alias("length"),
        max_offset.alias("lead"),
        F.xxhash64(common_substring).alias("bucket"),
        F.substring(
            "piece", (anchor_offset - max_offset + 1).cast("int"), length.cast("int")
        ).alias("piece"),
    )


def _find_bucket_duplicates(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each bucket's duplicate spans as resolved rows. Input must be sorted by bucket."""
    for segments in rebatch_by_key(batches, ["bucket"]):
        segments = _resolve_exact_duplicates(segments)
        yield segments.filter(segments["piece"].is_null())
        segments = segments.filter(segments["piece"].is_valid()).sort_by("bucket")
        sizes = np.diff(
            find_run_starts(segments["bucket"].to_numpy()), append=len(segments)
        )
        segments = segments.filter(np.repeat(sizes > 1, sizes))
        bounds = np.append(
            find_run_starts(segments["bucket"].to_numpy()), len(segments)
        )
        for part in slice_by_weight(np.diff(bounds), _BLOCK_SIZE // window):
            yield _find_duplicate_windows(
                segments[bounds[part.start] : bounds[part.stop]], window
            )


def _find_duplicate_windows(pieces: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Find runs of windows that also occur earlier. Each bucket must be in corpus order."""
    data, offsets = get_bytes_and_offsets(pieces["piece"])
    suffixes, bucket_starts = sort_suffixes(
        pack_byte_windows(data).byteswap(), 8, window
    )
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)] = True
    starts = np.where(is_window_start[suffixes], suffixes, len(data))
    earliest = np.repeat(
        np.minimum.reduceat(starts, bucket_starts),
        np.diff(bucket_starts, append=len(data)),
    )
    duplicate_starts = np.sort(starts[(starts > earliest) & (starts < len(data))])

    runs = find_run_starts(duplicate_starts - np.arange(len(duplicate_starts)))
    rows = np.searchsorted(offsets, duplicate_starts[runs], "right") - 1
    columns = dict(zip(pieces.column_names, pieces.take(rows).columns))
    columns["start"] = (
        columns["start"].to_numpy() + duplicate_starts[runs] - offsets[rows]
    )
    columns["length"] = np.diff(runs, append=len(duplicate_starts)) + window - 1
    return pa.record_batch(
        columns | {"piece": pa.nulls(len(runs), pa.binary())}, pieces.schema
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        data, offsets = get_bytes_and_offsets(batch["text"])
        packed_spans = batch["repeats"].flatten().to_numpy()
        # Pad offsets by one byte per document so spans do not merge across documents.
        padded_offsets = offsets + np.arange(len(offsets))
        starts = np.repeat(
            padded_offsets[:-1], batch["repeats"].value_lengths().fill_null(0)
        )
        starts += packed_spans >> 32
        order = np.argsort(starts)
        max_stops = np.maximum.accumulate((starts + (packed_spans & 0xFFFFFFFF))[order])
        is_new_span = starts[order] > np.concatenate([[-1], max_stops])[:-1]
        starts = starts[order][is_new_span]
        stops = max_stops[np.roll(is_new_span, -1)]

        bounds = np.searchsorted(starts, padded_offsets)
        rows = np.repeat(np.arange(len(batch)), np.diff(bounds))
        spans = pa.StructArray.from_arrays(
            [starts - padded_offsets[rows], stops - padded_offsets[rows]],
            ["start", "stop"],
        )
        keep_mask = np.ones(len(data), bool)
        for start, stop in zip(starts - rows, stops - rows):
            keep_mask[start:stop] = False
        kept_bytes = [
            data[a:b][keep_mask[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])
        ]
        yield pa.record_batch(
            [
                batch["doc"].field("doc_id"),
                np.diff(offsets),
                pa.ListArray.from_arrays(bounds.astype(np.int32), spans),
                kept_bytes,
            ],
            ["doc_id", "n_bytes", "spans", "kept"],
        )
