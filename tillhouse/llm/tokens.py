"""Tokenize documents and split them into chunks that fit a training sequence."""

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillhouse.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    split_batches_by_size,
)
from tillhouse.llm.corpus import select_keyed_texts, share

ID_BYTES = 4

_WORD_CACHE_SIZE = 650_000
_WORDS_PER_CALL = 2000


class Encoder:
    """Text encoder loaded from a ``tokenizers`` JSON file, by default under ``TOKENIZER_DIR``.

    Set ``wordwise`` to cache token ids per word. This is several times faster and gives the same
    result, provided the tokenizer is case-insensitive, drops whitespace, and never uses context
    across whitespace or a letter-to-punctuation boundary.
    """

    def __init__(
        self, name: str, folder: str | None = None, wordwise: bool = False
    ) -> None:
        self.definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            "utf-8"
        )
        self.wordwise = wordwise
        self._known: dict[bytes, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self.definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the ``len(texts) + 1`` offsets delimiting them."""
        if self.wordwise:
            word_lists = pc.ascii_split_whitespace(_normalize_ascii_text(texts))
            words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
            encoded = self._encode_words(words.dictionary).take(words.indices)
            data, offsets = get_bytes_and_offsets(encoded)
            offsets = offsets[word_lists.offsets.to_numpy()]
        else:
            data, offsets = get_bytes_and_offsets(
                pa.array(self._encode_each(texts.to_pylist()), pa.binary())
            )
        return data.view(np.uint32), offsets // ID_BYTES

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _encode_words(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False)
        encoded = list(map(self._known.get, words))
        cache_misses = (index for index, ids in enumerate(encoded) if ids is None)
        while indices := list(islice(cache_misses, _WORDS_PER_CALL)):
            for index, ids in zip(
                indices, self._encode_each([words[i].decode() for i in indices])
            ):
                encoded[index] = ids
                # No eviction is needed: frequent words appear early, before the cache fills up.
                if len(self._known) < _WORD_CACHE_SIZE and len(words[index]) < 32:
                    self._known[words[index]] = ids
        return pa.array(encoded, pa.large_binary())


def tokenize_and_chunk(
    docs: DataFrame, encoder: Encoder, capacity: int, end_id: int
) -> DataFrame:
    """Return one row per chunk: ``doc`` key, ``piece`` index, ``start``, ``length`` and ``ids``.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than
    ``capacity`` are split, into full chunks and a remainder. ``ids`` holds little-endian unsigned
    32-bit integers. Null or empty text produces only ``end_id``. Rows with null ids and duplicate
    rows are all retained.
    """
    broadcast_encoder = share(docs.sparkSession, encoder)
    return select_keyed_texts(docs).mapInArrow(
        partial(
            _tokenize_batches,
            encoder=broadcast_encoder,
            capacity=capacity,
            end_id=end_id,
        ),
        "doc struct<doc_id: bigint, digest: bigint>, piece int, start bigint, length bigint, "
        "ids binary",
    )


def _normalize_ascii_text(texts: pa.Array) -> pa.Array:
    """Normalize ASCII words, e.g. "Word," to "word ,", to improve the word cache hit rate."""
    data, offsets = get_bytes_and_offsets(texts)
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_word_start = np.zeros(len(data), bool)
    is_word_start[1:-1] = (data[:-2] <= ord(" ")) & is_letter[1:-1] & is_letter[2:]
    space_positions = np.flatnonzero(is_letter[:-1] & is_punctuation[1:]) + 1
    normalized = np.insert(
        np.where(is_word_start, lowercased, data), space_positions, ord(" ")
    )
    buffers = map(
        pa.py_buffer, (offsets + np.searchsorted(space_positions, offsets), normalized)
    )
    return pa.LargeStringArray.from_buffers(len(texts), *buffers)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, limit=2 << 20):
        ids, doc_offsets = encoder.value.encode(batch["text"])
        ids, doc_lengths = (
            np.insert(ids, doc_offsets[1:], end_id).astype("<u4"),
            np.diff(doc_offsets) + 1,
        )
        chunk_counts = -(-doc_lengths // capacity)
        rows = np.repeat(np.arange(len(batch)), chunk_counts)
        chunk_indices = concat_ranges(0, chunk_counts)
        lengths = np.minimum(capacity, doc_lengths[rows] - chunk_indices * capacity)
        chunk_offsets = lengths_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(rows),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": lengths,
                "ids": [
                    ids[begin:end].tobytes()
                    for begin, end in zip(chunk_offsets, chunk_offsets[1:])
                ],
            }
        )
