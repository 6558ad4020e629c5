"""Train an interpolated modified Kneser-Ney word model per language (Chen and Goodman, 1998).

N-grams are counted per batch, shuffled as binary parcels and aggregated per shard. Discounts and
probabilities are computed by aggregating and joining those counts. The model stores one ``weight``
per n-gram, chosen so that a text's log probability is the sum of the weights of its n-grams of
every order: an n-gram contributes its log gain over backing off and, as a context, the log of its
backoff factor. Scoring therefore needs only independent lookups and no backoff logic.

The vocabulary size is unbounded. To keep the tables small, the most frequent words get short ids,
which are bit-packed into one integer per n-gram. Any other word is encoded as the ``RARE`` token,
with its hash stored in a separate column.
"""

from collections.abc import Iterable, Iterator
from contextvars import Context, copy_context
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pandas import Index
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    split_batches_by_size,
    hash_words,
)
from tillhouse.llm.corpus import (
    split_by_key,
    select_keyed_texts,
    one_by_one,
    share,
    workspace,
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
from tillhouse.scratch import (
    materialize,
    materialize_result,
    materialize_with_metrics,
    scratch_scope,
)
from tillhouse.session import configured

ORDER = 3
MAX_SHORT_IDS = 250_000
MIN_COUNT = 2
COUNTING_PASSES = 2
MAX_LANGUAGES = 4000

# Each language has its own ids for these three special tokens.
START, END, RARE = range(3)
_NUM_SPECIAL_TOKENS = 3
# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
_NGRAMS_PER_SHARD = 500_000
# Index of the packed ids in an n-gram count record. The rare-word hashes follow it.
_GRAM = 3
# The Parquet v2 writer delta-encodes the sorted n-grams.
_DELTA_ENCODING = {"parquet.writer.version": "v2"}


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the ``languages`` and of the ``words`` that have short ids. Ids start at 1."""

    languages: Index
    words: Index

    @property
    def id_bits(self) -> int:
        return (
            _NUM_SPECIAL_TOKENS * len(self.languages) + len(self.words)
        ).bit_length()

    @staticmethod
    def mark(language: int | np.ndarray, token_type: int) -> int | np.ndarray:
        return 1 + _NUM_SPECIAL_TOKENS * language + token_type

    def encode(self, batch: pa.RecordBatch, order: int) -> tuple[np.ndarray, ...]:
        """Encode the n-grams that end at each word and end token.

        Returns the packed ids, the rare-word hashes, and each text's language index and n-gram
        count. The hashes have one row per position, last word first, with 0 for non-rare words.
        Texts are left-padded with start tokens. A text in an unknown language has no n-grams.
        """
        language_hashes = batch["language"].to_numpy()
        languages = self.languages.get_indexer(language_hashes)
        words, counts = hash_words(batch["text"])
        words = words[np.repeat(languages >= 0, counts)]
        counts[languages < 0] = 0
        words = _word_keys(words, np.repeat(language_hashes, counts))
        word_indices = self.words.get_indexer(words)

        lengths = np.where(languages < 0, 0, counts + order)
        offsets = lengths_to_offsets(lengths)
        ids = np.repeat(self.mark(languages, START), lengths)
        positions = concat_ranges(offsets[:-1] + order - 1, counts)
        first_word_id = self.mark(len(self.languages), START)
        ids[positions] = np.where(
            word_indices < 0, ids[positions] + RARE, first_word_id + word_indices
        )
        ids[offsets[1:][languages >= 0] - 1] += END
        ngrams = ids.copy()
        for lag in range(1, order):
            ngrams[lag:] |= ids[:-lag] << (lag * self.id_bits)
        rare_hashes = np.zeros_like(ids)
        rare_hashes[positions] = np.where(word_indices < 0, words, 0)
        counts = np.where(languages < 0, 0, counts + 1)
        ends = concat_ranges(offsets[:-1] + order - 1, counts)
        return (
            ngrams[ends],
            rare_hashes[ends - np.arange(order)[:, None]],
            languages,
            counts,
        )

    def suffix_keys(self, ngrams: np.ndarray, rare_hashes: np.ndarray) -> np.ndarray:
        """Return one row per n-gram with the model keys of its suffixes, shortest first."""
        keys = np.empty((len(ngrams), len(rare_hashes)), np.int64)
        suffix_hashes = 0
        for lag, hashes in enumerate(rare_hashes):
            suffix_hashes = suffix_hashes ^ hashes << lag
            keys[:, lag] = ngrams & ~(-1 << (lag + 1) * self.id_bits) ^ suffix_hashes
        return keys


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has one row per ``gram`` key with its ``weight`` and training ``occurrences``.

    ``floors`` holds each language's log probability of an unseen word, the baseline for every word.
    """

    order: int
    vocabulary: Broadcast
    weights: DataFrame
    floors: tuple[float, ...]


def select_texts_with_language(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``select_keyed_texts`` plus a ``language`` column holding the hash of ``lang``."""
    return select_keyed_texts(docs, F.xxhash64("lang").alias("language"), *extra_cols)


def train(
    trusted_docs: DataFrame,
    order: int = ORDER,
    max_short_ids: int = MAX_SHORT_IDS,
    min_count: int = MIN_COUNT,
    passes: int = COUNTING_PASSES,
) -> LanguageModel:
    """Fit a model per ``lang`` on all of ``trusted_docs``, treating null as its own language.

    Tokenization is case-sensitive and splits on ASCII whitespace. A null or empty text contributes
    only an end token, duplicate rows are all counted, and empty input gives a model with no
    languages. N-grams of any order that occur fewer than ``min_count`` times are counted, but their
    probability mass goes to the lower order, so a training text cannot inflate its own score.

    Counts are aggregated in ``passes`` passes, so only one pass's shuffle is on disk at a time.
    Neither ``passes`` nor ``max_short_ids`` affects the probabilities.
    """
    spark = trusted_docs.sparkSession
    texts = select_texts_with_language(trusted_docs).drop("doc")
    with workspace(spark), configured(
        spark, _DELTA_ENCODING | UNLIMITED_ARROW_BATCH_CONF
    ):
        with scratch_scope(spark):
            vocabulary, num_tokens = _learn_vocabulary(texts, max_short_ids)
        if not 0 < order * max(1, vocabulary.id_bits) < 64:
            raise ValueError(
                f"{order} ids of {vocabulary.id_bits} bits do not fit one integer"
            )
        broadcast_vocab = share(spark, vocabulary)
        shards = shards_for(spark, num_tokens // passes, _NGRAMS_PER_SHARD)
        emit_counts = partial(
            _emit_partial_counts,
            vocabulary=broadcast_vocab,
            order=order,
            passes=passes,
            shards=shards,
        )
        partial_counts = [
            texts.mapInArrow(partial(emit_counts, part=n), PARCEL_SCHEMA)
            for n in range(passes)
        ]
        weights, floors = _estimate_weights(
            partial_counts, order, vocabulary, min_count, shards, copy_context()
        )
        summed_weights = weights.groupBy("gram").agg(
            F.sum("weight"), F.max("occurrences")
        )
        model_weights = materialize_result(summed_weights.toDF(*weights.columns))
        return LanguageModel(order, broadcast_vocab, model_weights, floors)


def most_frequent_filter(df: DataFrame, limit: int) -> Column:
    """Build a filter for at most ``limit`` top rows by ``occurrences``, without splitting ties."""
    # Cap the counts to bound the histogram size. Counts above the cap are treated as ties.
    occurrences = F.least("occurrences", F.lit(1 << 20))
    for count, num_rows in sorted(
        df.groupBy(occurrences).count().collect(), reverse=True
    ):
        limit -= num_rows
        if limit < 0:
            return occurrences > count
    return F.lit(True)


def _word_keys(words: np.ndarray, languages: np.ndarray) -> np.ndarray:
    return mix64(words + languages.view(np.uint64)).view(np.int64)


def _learn_vocabulary(texts: DataFrame, max_size: int) -> tuple[Vocabulary, int]:
    """Return the vocabulary of ``texts`` and their token count, including end tokens."""
    language_counts = (
        texts.groupBy("language").count().orderBy("language").take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"The trusted documents have over {MAX_LANGUAGES} languages")
    languages = [row.language for row in language_counts]
    counts = texts.mapInArrow(
        _count_words, "language bigint, word bigint, occurrences bigint"
    )
    totals = counts.groupBy("language", "word").sum("occurrences")
    counts, metrics = materialize_with_metrics(
        totals.toDF(*counts.columns), words=F.sum("occurrences")
    )
    num_tokens = (metrics["words"] or 0) + sum(row["count"] for row in language_counts)
    words = (
        counts.where(most_frequent_filter(counts, max_size))
        .select("word")
        .toArrow()["word"]
    )
    return (
        Vocabulary(Index(languages, dtype=np.int64), Index(np.sort(words.to_numpy()))),
        num_tokens,
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, limit=4 << 20):
        words, counts = hash_words(batch["text"])
        languages = np.repeat(batch["language"].to_numpy(), counts)
        keys = _word_keys(words, languages)
        keys, first_indices, occurrences = np.unique(
            keys, return_index=True, return_counts=True
        )
        yield pa.record_batch(
            {
                "language": languages[first_indices],
                "word": keys,
                "occurrences": occurrences,
            }
        )


def _rare_columns(words: int) -> list[str]:
    """Return the column names for an n-gram's rare-word hashes, last word first."""
    return [f"rare{lag}" for lag in range(words)]


def _ngram_fields(words: int) -> list[str]:
    """Return the field names of an n-gram count record, used in both DataFrames and parcels."""
    return ["occurrences", "count", "language", "gram", *_rare_columns(words)]


def _bigint_schema(fields: list[str]) -> str:
    return ", ".join(f"{name} bigint" for name in fields)


def _estimate_weights(
    partial_counts: list[DataFrame],
    order: int,
    vocabulary: Vocabulary,
    min_count: int,
    shards: int,
    outer_ctx: Context,
) -> tuple[DataFrame, tuple[float, ...]]:
    """Compute all n-gram weight terms and per-language floors from the ``partial_counts`` parcels.

    The counts are larger than the model, so they are deleted after use. Results are materialized
    in the scratch scope of ``outer_ctx``.
    """
    with scratch_scope(partial_counts[0].sparkSession):
        counts = _count_ngrams(
            partial_counts, order, vocabulary, min_count, shards, copy_context()
        )
        unigrams, *higher_orders = (
            _apply_discounts(c, len(vocabulary.languages), min_count) for c in counts
        )
        probabilities, floors = outer_ctx.run(
            _compute_unigram_probabilities, unigrams, vocabulary
        )
        terms = probabilities.selectExpr("gram", "gain AS weight", "occurrences")
        for words, ngrams in enumerate(higher_orders, 2):
            start_id = vocabulary.mark(F.col("language"), START)
            ngrams = ngrams.withColumns(
                {
                    "opens": _packed_ids_column(vocabulary, 1, skip=1) == start_id,
                    "context": _ngram_key_column(vocabulary, words - 1, skip=1),
                    "suffix": _ngram_key_column(vocabulary, words - 1),
                    "gram": _ngram_key_column(vocabulary, words),
                }
            )
            if words < order:
                parts = map(
                    _compute_backoffs,
                    split_by_key(ngrams, "context", len(partial_counts)),
                )
            else:
                parts = [_compute_highest_order_backoffs(ngrams, probabilities)]
            backoffs = outer_ctx.run(one_by_one, parts)
            probabilities = outer_ctx.run(
                materialize, _interpolate_probabilities(ngrams, backoffs, probabilities)
            )
            terms = terms.union(backoffs.select("context", F.ln("backoff"), "total"))
            terms = terms.union(probabilities.select("gram", "gain", "occurrences"))
        return terms, floors


def _count_ngrams(
    partial_counts: list[DataFrame],
    order: int,
    vocabulary: Vocabulary,
    min_count: int,
    shards: int,
    outer_ctx: Context,
) -> list[DataFrame]:
    """Return the counts for orders 1 to ``order``, stored in the scratch scope of ``outer_ctx``.

    ``count`` is the raw count at the highest order and the continuation count (distinct preceding
    words) at lower orders. ``alike`` is the number of n-grams a row represents. It is 1 except for
    infrequent highest-order n-grams, which are the majority and are kept only as counts of counts.
    """

    def aggregate_counts(parts: list[DataFrame], words: int) -> DataFrame:
        sum_shard = partial(_aggregate_shard, words)
        schema = _bigint_schema(_ngram_fields(words))
        aggregated = (
            repartition_by_shard(part, shards).mapInArrow(sum_shard, schema)
            for part in parts
        )
        return outer_ctx.run(one_by_one, aggregated).withColumn("alike", F.lit(1))

    if order == 1:
        return [aggregate_counts(partial_counts, 1)]
    passes = len(partial_counts)
    fields = ["occurrences", "alike", *_ngram_fields(order)[2:]]
    split_shard = partial(
        _split_shard, order, vocabulary.id_bits, min_count, passes, shards
    )
    with scratch_scope(partial_counts[0].sparkSession):
        parcels = one_by_one(
            repartition_by_shard(part, shards).mapInArrow(
                split_shard, f"{PARCEL_SCHEMA}, part int"
            )
            for part in partial_counts
        )
        highest_order = parcels.where("part IS NULL").mapInArrow(
            partial(_unpack_rows, fields), _bigint_schema(fields)
        )
        counts = [
            aggregate_counts(
                [parcels.where(F.col("part") == n) for n in range(passes)], order - 1
            ),
            outer_ctx.run(materialize, highest_order).withColumn(
                "count", F.col("occurrences")
            ),
        ]
    for words in range(order - 2, 0, -1):
        suffix_counts = outer_ctx.run(
            one_by_one, _count_suffixes(counts[0], words, vocabulary, passes)
        )
        counts.insert(0, suffix_counts.withColumn("alike", F.lit(1)))
    return counts


def _emit_partial_counts(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Broadcast,
    order: int,
    part: int,
    passes: int,
    shards: int,
) -> Iterator[pa.RecordBatch]:
    """Yield parcels of the n-gram counts for pass ``part``, pre-aggregated within each batch."""
    for batch in split_batches_by_size(batches):
        ngrams, rare_hashes, languages, counts = vocabulary.value.encode(batch, order)
        indices = np.flatnonzero(
            _assign_pass(_ngram_keys(ngrams, rare_hashes), passes) == part
        )
        ones = np.ones((2, len(indices)), np.int64)
        records = np.vstack(
            [
                ones,
                np.repeat(languages, counts)[indices],
                ngrams[indices],
                *rare_hashes[:, indices],
            ]
        )
        yield serialize_records(*_sum_by_ngram(records), shards)


def _assign_pass(keys: np.ndarray, passes: int) -> np.ndarray:
    return (mix64(keys.view(np.uint64)) >> np.uint64(32)) % np.uint64(passes)


def _split_shard(
    order: int,
    id_bits: int,
    min_count: int,
    passes: int,
    shards: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate one shard into parcels of n-gram counts and, per ``part``, of suffix counts.

    The n-gram parcels have a null ``part``, and their count field holds the number of n-grams each
    record represents. Infrequent n-grams are reduced to counts of counts unless they start a text.
    """
    parcels = (parcel for batch in batches for parcel in batch["parcel"])
    records, _ = _sum_by_ngram(deserialize_records(parcels, len(_ngram_fields(order))))
    records[1] = 1
    occurrences, _, languages, ngrams = records[: _GRAM + 1]
    starts_text = ngrams >> id_bits & ~(-1 << id_bits) == Vocabulary.mark(
        languages, START
    )
    keep_mask = starts_text | (occurrences >= min_count)
    bins, bin_counts = np.unique(
        (occurrences * MAX_LANGUAGES + languages)[~keep_mask], return_counts=True
    )
    histogram = np.zeros((len(records), len(bins)), np.int64)
    histogram[:_GRAM] = bins // MAX_LANGUAGES, bin_counts, bins % MAX_LANGUAGES
    highest_order = np.hstack([records.compress(keep_mask, axis=1), histogram])
    yield with_tag_column(
        serialize_records(highest_order, highest_order[_GRAM], 1), "part", None
    )

    records[_GRAM] &= ~(-1 << id_bits * (order - 1))
    suffixes, keys = _sum_by_ngram(records[:-1])
    parts = _assign_pass(keys, passes)
    for n in range(passes):
        yield with_tag_column(
            serialize_records(
                suffixes.compress(parts == n, 1), keys[parts == n], shards
            ),
            "part",
            n,
        )


def _unpack_rows(
    fields: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _to_record_batch(
            deserialize_records(batch["parcel"], len(fields)), fields
        )


def _to_record_batch(records: np.ndarray, fields: list[str]) -> pa.RecordBatch:
    """Convert records to a batch sorted by packed ids, with null hashes for non-rare words."""
    records = records.take(np.argsort(records[_GRAM]), axis=1)
    hash_arrays = (
        pa.array(hashes, mask=hashes == 0) for hashes in records[_GRAM + 1 :]
    )
    return pa.record_batch([*records[: _GRAM + 1], *hash_arrays], fields)


def _count_suffixes(
    counts: DataFrame, words: int, vocabulary: Vocabulary, passes: int
) -> Iterator[DataFrame]:
    """Aggregate ``counts`` by suffix of length ``words``, yielding one DataFrame per pass."""
    suffixes = counts.withColumn("gram", _packed_ids_column(vocabulary, words))
    aggregates = F.sum("occurrences").alias("occurrences"), F.count("*").alias("count")
    for part in split_by_key(suffixes, _ngram_key_column(vocabulary, words), passes):
        yield part.groupBy(*_ngram_fields(words)[2:]).agg(
            *aggregates
        ).sortWithinPartitions("gram")


def _aggregate_shard(
    words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate the parcels of one shard into one row per n-gram."""
    fields = _ngram_fields(words)
    parcels = (parcel for batch in batches for parcel in batch["parcel"])
    yield _to_record_batch(
        _sum_by_ngram(deserialize_records(parcels, len(fields)))[0], fields
    )


def _sum_by_ngram(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum occurrences and counts by n-gram, returning the aggregated records and their keys."""
    keys = _ngram_keys(records[_GRAM], records[_GRAM + 1 :])
    sort_indices = np.argsort(keys)
    records = records.take(sort_indices, axis=1)
    starts = find_run_starts(*records[_GRAM:])
    aggregated = records.take(starts, axis=1)
    bounds = np.append(starts, len(keys))
    aggregated[:2] = [
        np.diff(lengths_to_offsets(field)[bounds]) for field in records[:2]
    ]
    return aggregated, keys[sort_indices[starts]]


def _ngram_keys(ngrams: np.ndarray, rare_hashes: np.ndarray) -> np.ndarray:
    """Return one integer key per n-gram, equal to the last of its ``Vocabulary.suffix_keys``."""
    return reduce(
        np.bitwise_xor,
        (hashes << lag for lag, hashes in enumerate(rare_hashes)),
        ngrams,
    )


def _packed_ids_column(vocabulary: Vocabulary, words: int, skip: int = 0) -> Column:
    """Extract the packed ids of the ``words`` tokens before an n-gram's last ``skip`` tokens."""
    id_bits = vocabulary.id_bits
    return F.shiftright("gram", skip * id_bits).bitwiseAND((1 << words * id_bits) - 1)


def _ngram_key_column(vocabulary: Vocabulary, words: int, skip: int = 0) -> Column:
    """Build the key for the tokens ``_packed_ids_column`` selects, as in ``Vocabulary.suffix_keys``."""
    rare_cols = enumerate(_rare_columns(skip + words)[skip:])
    hashes = (F.shiftleft(F.zeroifnull(name), lag) for lag, name in rare_cols)
    return reduce(
        lambda acc, x: acc.bitwiseXOR(x),
        hashes,
        _packed_ids_column(vocabulary, words, skip),
    )


def _apply_discounts(
    counts: DataFrame, num_languages: int, min_count: int
) -> DataFrame:
    """Add a ``frequent`` flag and ``lost``, the amount discounted from each n-gram's count.

    Discounts are estimated per language from the number of n-grams with counts of 1 to 4.
    """
    discounts = [_FALLBACK_DISCOUNTS] * max(1, num_languages)
    counts_of_counts = [
        F.sum(F.when(F.col("count") == count, F.col("alike"))) for count in (1, 2, 3, 4)
    ]
    for language, *n in counts.groupBy("language").agg(*counts_of_counts).collect():
        if all(n):
            y = n[0] / (n[0] + 2 * n[1])
            estimated = [
                count - (count + 1) * y * n[count] / n[count - 1] for count in (1, 2, 3)
            ]
            if min(estimated) > 0:
                discounts[language] = estimated
    lookup = F.lit(
        [discount for per_language in discounts for discount in (0.0, *per_language)]
    )
    discount = lookup[(4 * F.col("language") + F.least("count", F.lit(3))).cast("int")]
    is_frequent = F.col("occurrences") >= min_count
    applied_discount = F.when(is_frequent, discount).otherwise(F.col("count"))
    return counts.withColumns({"frequent": is_frequent, "lost": applied_discount})


def _compute_unigram_probabilities(
    words: DataFrame, vocabulary: Vocabulary
) -> tuple[DataFrame, tuple[float, ...]]:
    """Compute ``probability`` and ``gain`` for the frequent words, and each language's floor.

    A language's discounted mass is spread uniformly over its words plus one slot for unseen words.
    """
    uniform_mass = (F.sum("lost") / (F.count("*") + 1)).alias("even")
    totals = materialize(
        words.groupBy("language").agg(F.sum("count").alias("total"), uniform_mass)
    )
    floors = sorted(totals.selectExpr("language", "ln(even / total)").collect())
    frequent_words = words.where("frequent").withColumn(
        "gram", _ngram_key_column(vocabulary, 1)
    )
    probabilities = frequent_words.join(F.broadcast(totals), "language").selectExpr(
        "gram",
        "occurrences",
        "(count - lost + even) / total AS probability",
        "ln(1 + (count - lost) / even) AS gain",
    )
    return materialize(probabilities), tuple(floor for _, floor in floors)


def _compute_backoffs(ngrams: DataFrame) -> DataFrame:
    """Compute the ``total`` count and ``backoff`` factor of each frequent n-gram's ``context``."""
    sums = ngrams.groupBy("context").agg(
        F.sum("count").alias("total"), _sum_discounted_counts()
    )
    return sums.where("held > 0").selectExpr(
        "context", "total", "1 - held / total AS backoff"
    )


def _compute_highest_order_backoffs(
    ngrams: DataFrame, lower_order: DataFrame
) -> DataFrame:
    """Like ``_compute_backoffs`` for the highest order, without shuffling its many infrequent n-grams.

    Every occurrence of a context is followed by a token, so ``lower_order`` already has its total.
    Only the start-of-text context is missing there and has to be aggregated separately.
    """
    start_totals = (
        ngrams.where("opens").groupBy("context").agg(F.sum("count").alias("total"))
    )
    totals = start_totals.union(lower_order.select("gram", "occurrences"))
    sums = (
        ngrams.where("frequent")
        .groupBy("context")
        .agg(_sum_discounted_counts())
        .join(totals, "context")
    )
    return sums.selectExpr("context", "total", "1 - held / total AS backoff")


def _sum_discounted_counts() -> Column:
    return F.sum(F.col("count") - F.col("lost")).alias("held")


def _interpolate_probabilities(
    ngrams: DataFrame, backoffs: DataFrame, lower_order: DataFrame
) -> DataFrame:
    """Compute each frequent n-gram's interpolated ``probability`` and log ``gain`` over backoff."""
    suffix_probabilities = lower_order.select(
        F.col("gram").alias("suffix"), F.col("probability").alias("shorter")
    )
    return (
        ngrams.where("frequent")
        .join(backoffs, "context")
        .join(suffix_probabilities, "suffix")
        .selectExpr(
            "gram",
            "occurrences",
            "(count - lost) / total + backoff * shorter AS probability",
            "ln(1 + (count - lost) / total / (backoff * shorter)) AS gain",
        )
    )
