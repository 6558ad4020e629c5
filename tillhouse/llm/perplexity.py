"""Filter documents by their perplexity under a language model trained on trusted text.

The model grows with the training data, so it is not broadcast in full. Document n-grams are
serialized into binary blocks (parcels), shuffled, and joined with the model shard by shard. Only
the head, a bounded set of the most frequent n-grams, is broadcast. This removes the hot keys, and
about half of all lookups, from the join with the remaining tail.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pandas import Index
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    lengths_to_offsets,
    find_run_starts,
    split_batches_by_size,
)
from tillhouse.llm.corpus import broadcast_if_small, workspace
from tillhouse.llm.kneser_ney import (
    START,
    LanguageModel,
    select_texts_with_language,
    most_frequent_filter,
)
from tillhouse.llm.parcels import (
    UNLIMITED_ARROW_BATCH_CONF,
    PARCEL_SCHEMA,
    repartition_by_shard,
    shards_for,
    with_tag_column,
    deserialize_records,
    serialize_records,
)
from tillhouse.scratch import materialize, materialize_result
from tillhouse.session import configured

KEEP_FRACTION = 0.9
HEAD_NGRAMS = 1_000_000
PASSES = 8

# Histogram bin width. Quantiles are exact for log perplexities rounded up to multiples of this.
_RESOLUTION = 1e-4
_WEIGHTS_PER_SHARD = 250_000
# Parcel payload types: model weights, n-grams to look up, or partial sums from the head.
_WEIGHTS, _LOOKUPS, _HEAD_SUMS = range(3)
_NO_COUNT = -1


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` with at least one high-quality label not flagged as toxic."""
    trusted_ids = (
        labels.where("quality = 1 AND NOT toxic <=> 1").select("doc_id").distinct()
    )
    return docs.join(
        broadcast_if_small(materialize(trusted_ids)), "doc_id", "left_semi"
    )


def score(
    docs: DataFrame,
    model: LanguageModel,
    head_grams: int = HEAD_NGRAMS,
    passes: int = PASSES,
) -> DataFrame:
    """Return the ``doc`` key, ``lang``, ``n_tokens`` and ``perplexity`` of each input row.

    Tokens are all words of the text, without truncation, plus an end marker, so a null or empty
    text has one token. Languages without trusted text get zero tokens and a null perplexity. Null
    ids and duplicate rows are scored normally, and empty input returns no rows.

    The lookup data is larger than the corpus, so scoring is split into ``passes`` passes, with only
    one pass's lookups on disk at a time. Neither ``passes`` nor ``head_grams`` affects the result.
    """
    spark = docs.sparkSession
    with workspace(spark), configured(spark, UNLIMITED_ARROW_BATCH_CONF):
        in_head = most_frequent_filter(model.weights, head_grams)
        head = model.weights.where(in_head).select("gram", "weight").toArrow()
        head = spark.sparkContext.broadcast(
            (Index(head["gram"].to_numpy()), np.append(head["weight"].to_numpy(), 0.0))
        )
        tail = model.weights.where(~in_head).select("gram", "weight")
        shards = shards_for(spark, tail.count(), _WEIGHTS_PER_SHARD)
        tail = materialize(
            tail.mapInArrow(partial(_serialize_weights, shards), PARCEL_SCHEMA)
        )
        lookup_head = partial(
            _lookup_head_weights,
            vocabulary=model.vocabulary,
            head=head,
            order=model.order,
            floors=np.array([*model.floors, 0.0]),
            shards=shards,
        )
        texts = select_texts_with_language(docs).withColumn("doc", _scored_key())
        buckets = (
            texts.where(F.pmod(F.xxhash64("doc"), F.lit(passes)) == i)
            for i in range(passes)
        )
        log_probs = [
            materialize(_sum_log_probabilities(bucket, lookup_head, tail, shards))
            for bucket in buckets
        ]

        scored_df = select_texts_with_language(docs, "lang").withColumn(
            "scored", _scored_key()
        )
        scored_df = scored_df.join(reduce(DataFrame.union, log_probs), "scored")
        perplexity = F.exp(F.try_divide(-F.col("log_probability"), "n_tokens")).alias(
            "perplexity"
        )
        return materialize_result(
            scored_df.select("doc", "lang", "n_tokens", perplexity)
        )


def apply_perplexity_threshold(
    scores: DataFrame, keep_fraction: float = KEEP_FRACTION
) -> DataFrame:
    """Add a per-language ``threshold`` (the ``keep_fraction`` quantile) and a ``kept`` flag.

    Documents at or below the threshold are kept, as are those with a null perplexity.
    """
    bin_index = F.ceil(F.ln("perplexity") / _RESOLUTION)
    language_key = F.xxhash64("lang")
    histogram = (
        scores.where("perplexity IS NOT NULL").groupBy(language_key, bin_index).count()
    )
    histogram = histogram.toDF("language", "level", "documents")
    language_window = Window.partitionBy("language")
    cdf = F.sum("documents").over(language_window.orderBy("level")) / F.sum(
        "documents"
    ).over(language_window)
    thresholds = histogram.withColumn("reached", cdf).where(
        F.col("reached") >= keep_fraction
    )
    # Safe to broadcast: only the model's languages have perplexities, and their number is bounded.
    thresholds = F.broadcast(
        thresholds.groupBy("language").agg(F.min("level").alias("limit"))
    )
    return scores.join(thresholds, language_key == F.col("language"), "left").select(
        *scores.columns,
        F.exp(F.col("limit") * _RESOLUTION).alias("threshold"),
        F.coalesce(bin_index <= F.col("limit"), F.lit(True)).alias("kept"),
    )


def _scored_key() -> Column:
    """Build a null-safe join key from ``doc`` and the language, so texts are scored per language."""
    digest = F.xxhash64("doc.digest", "language").alias("digest")
    return F.struct(F.zeroifnull("doc.doc_id").alias("doc_id"), digest)


def _sum_log_probabilities(
    texts: DataFrame, lookup_head: partial, tail: DataFrame, shards: int
) -> DataFrame:
    """Return ``n_tokens`` and ``log_probability`` for each distinct ``scored`` key."""
    parcels = texts.mapInArrow(lookup_head, f"{PARCEL_SCHEMA}, kind int")
    parcels = repartition_by_shard(
        parcels.union(tail.withColumn("kind", F.lit(_WEIGHTS))), shards
    )
    partial_sums = parcels.sortWithinPartitions("kind").mapInArrow(
        partial(_lookup_tail_weights, shards), PARCEL_SCHEMA
    )
    terms = repartition_by_shard(partial_sums, shards).mapInArrow(
        _sum_terms_by_text,
        "doc_id bigint, digest bigint, n_tokens bigint, copies bigint, term double",
    )
    mean = (F.sum("term") / F.sum("copies")).alias("mean")
    return (
        terms.groupBy("doc_id", "digest")
        .agg(F.max("n_tokens").alias("n_tokens"), mean)
        .selectExpr(
            "struct(doc_id, digest) AS scored", "n_tokens", "mean AS log_probability"
        )
    )


def _serialize_weights(
    shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = np.vstack(
            [column.to_numpy().view(np.int64) for column in batch.columns]
        )
        yield serialize_records(records, records[0], shards)


def _lookup_tail_weights(
    shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Look up n-grams in one model shard and yield serialized partial sums for each text.

    Input must be sorted by ``kind`` so that the weights arrive first. A text gets a partial sum
    from every shard containing one of its n-grams, so larger models produce more, up to one per
    n-gram. Only the head sum of each input row carries the token count.
    """
    weight_parcels, ngram_index = [], None
    for batch in batches:
        lookups_start, head_sums_start = np.searchsorted(
            batch["kind"].to_numpy(), [_LOOKUPS, _HEAD_SUMS]
        )
        parcels = batch["parcel"]
        weight_parcels += parcels[:lookups_start]
        if lookups_start < head_sums_start:
            if ngram_index is None:
                model_ngrams, weights = deserialize_records(weight_parcels, 2)
                ngram_index = Index(model_ngrams)
                weights = weights.view(np.float64)
            doc_ids, digests, ngrams = deserialize_records(
                parcels[lookups_start:head_sums_start], 3
            )
            weight_indices = ngram_index.get_indexer(ngrams)
            hits = np.flatnonzero(weight_indices >= 0)
            doc_ids, digests = doc_ids[hits], digests[hits]
            starts = find_run_starts(doc_ids, digests)
            terms = np.add.reduceat(weights[weight_indices[hits]], starts)
            no_count = np.full(len(starts), _NO_COUNT)
            records = np.vstack(
                [doc_ids[starts], digests[starts], no_count, terms.view(np.int64)]
            )
            yield serialize_records(records, records[0] ^ records[1], shards)
        if head_sums_start < len(batch):
            records = deserialize_records(parcels[head_sums_start:], 4)
            yield serialize_records(records, records[0] ^ records[1], shards)


def _sum_terms_by_text(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch by text, summing its terms and counting its input rows as ``copies``."""
    for batch in batches:
        records = deserialize_records(batch["parcel"], 4)
        doc_ids, digests, token_counts, terms = records.take(
            np.lexsort(records[:2]), axis=1
        )
        starts = find_run_starts(doc_ids, digests)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[starts],
                "digest": digests[starts],
                "n_tokens": np.maximum.reduceat(token_counts, starts),
                "copies": np.add.reduceat(
                    token_counts != _NO_COUNT, starts, dtype=np.int64
                ),
                "term": np.add.reduceat(terms.view(np.float64), starts),
            }
        )


def _lookup_head_weights(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Broadcast,
    head: Broadcast,
    order: int,
    floors: np.ndarray,
    shards: int,
) -> Iterator[pa.RecordBatch]:
    """Yield parcels with each text's unmatched n-grams and its sum of floors and head weights."""
    ngram_index, weights = head.value
    id_bits = vocabulary.value.id_bits
    for batch in split_batches_by_size(batches):
        ngrams, rare, languages, token_counts = vocabulary.value.encode(batch, order)
        # An n-gram of only start markers is never predicted, but it is the first word's context.
        is_known_language = languages >= 0
        start_ids = vocabulary.value.mark(languages[is_known_language], START)
        start_ngrams = sum(start_ids << (id_bits * i) for i in range(order))
        doc_offsets = lengths_to_offsets(token_counts)[:-1][is_known_language]
        ngrams = np.insert(ngrams, doc_offsets, start_ngrams)
        rare = np.insert(rare, doc_offsets, 0, axis=1)

        suffix_keys = vocabulary.value.suffix_keys(ngrams, rare).ravel()
        row_indices = np.repeat(
            np.arange(len(batch)), (token_counts + is_known_language) * order
        )
        weight_indices = ngram_index.get_indexer(suffix_keys)
        misses = np.flatnonzero(weight_indices < 0)
        partial_sums = token_counts * floors[languages] + np.bincount(
            row_indices, weights[weight_indices], len(batch)
        )
        doc_keys = np.vstack([field.to_numpy() for field in batch["doc"].flatten()])
        lookups = np.vstack(
            [doc_keys.take(row_indices[misses], axis=1), suffix_keys[misses]]
        )
        head_sums = np.vstack([doc_keys, token_counts, partial_sums.view(np.int64)])
        yield with_tag_column(
            serialize_records(lookups, lookups[-1], shards), "kind", _LOOKUPS
        )
        yield with_tag_column(
            serialize_records(head_sums, doc_keys[0] ^ doc_keys[1], shards),
            "kind",
            _HEAD_SUMS,
        )
