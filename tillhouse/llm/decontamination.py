"""Detect benchmark contamination in training documents.

A short item in a long document has a Jaccard similarity near zero, so the metric is containment:
the fraction of the item's word shingles that appear in the document.

The search uses bottom-k MinHash, with the index partitioned by item size. Each partition's sketch
length is just above the number of an item's shingles that a match may be missing, so a document
that contains an item must have one of the item's MinHashes and there are no false negatives. A
document's sketch consists of its hashes up to the maximum MinHash of the partitions whose items it
is large enough to contain. Candidates are then verified against the actual shingles. Everything
runs in the JVM.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    broadcast_if_small,
    select_keyed_texts,
    let,
    index_range,
    text_or_empty,
    exclude_docs,
    workspace,
)
from tillhouse.scratch import materialize, materialize_result

SHINGLE_WORDS = 5
THRESHOLD = 0.8


def find_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the distinct (``doc``, ``item_id``) pairs with ``containment`` >= ``threshold``.

    Shingles are n-grams of ``width`` words, ignoring case and punctuation. A shorter item becomes
    a single shingle, so a document must contain all its words consecutively. Documents and items
    with no words never match. Documents are searched in full regardless of length. Ids may be null
    or duplicated, and an empty input produces no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    exact_threshold = Fraction(str(threshold))
    texts_df = select_keyed_texts(docs_df)
    with workspace(docs_df.sparkSession):
        item_sets_df = _build_item_shingle_sets(items_df, width).distinct()
        item_sets_df = materialize(
            item_sets_df.withColumn("item", F.monotonically_increasing_id())
        )
        index_df = materialize(_build_minhash_index(item_sets_df, exact_threshold))
        widths = sorted(
            {
                width,
                *(
                    row.width
                    for row in item_sets_df.select("width").distinct().collect()
                ),
            }
        )
        sketches = (
            _build_doc_sketches(texts_df, index_df.filter(F.col("width") == n), n)
            for n in widths
        )
        hits_df = reduce(DataFrame.union, sketches).join(
            broadcast_if_small(index_df), "min_hash"
        )
        candidates_df = materialize(
            hits_df.groupBy("doc", "item", "least_hits")
            .agg(F.count_distinct("min_hash").alias("hits"))
            .filter("hits >= least_hits")
            .select("doc", "item")
        )

        candidate_docs_df = texts_df.join(
            broadcast_if_small(candidates_df.select("doc")), "doc", "left_semi"
        )
        shingles = F.concat(*(_distinct_shingles(F.col("text"), n) for n in widths))
        doc_shingles_df = candidate_docs_df.select(
            "doc", F.explode(shingles).alias("words")
        )
        item_shingles_df = item_sets_df.select(
            "item",
            "item_id",
            F.size("wanted").alias("size"),
            F.explode("wanted").alias("words"),
        )
        item_hashes_df = broadcast_if_small(
            materialize(item_shingles_df.select(F.xxhash64("words").alias("known")))
        )
        doc_shingles_df = doc_shingles_df.join(
            item_hashes_df, F.xxhash64("words") == F.col("known"), "left_semi"
        )
        shared_df = candidates_df.join(item_shingles_df, "item").join(
            doc_shingles_df, ["doc", "words"], "left_semi"
        )
        overlaps_df = shared_df.groupBy("doc", "item", "item_id", "size").count()
        matches_df = overlaps_df.filter(
            F.col("count") >= _min_required_overlap(F.col("size"), exact_threshold)
        )
        containment = F.max(F.col("count") / F.col("size")).alias("containment")
        return materialize_result(matches_df.groupBy("doc", "item_id").agg(containment))


def contamination_report(docs_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and max ``containment`` per input row.

    An uncontaminated document has empty ``item_ids`` and a null ``containment``.
    """
    item_ids = F.sort_array(F.collect_list(F.struct("item_id")))["item_id"]
    doc_matches_df = matches_df.groupBy("doc").agg(
        item_ids.alias("ids"), F.max("containment").alias("highest")
    )
    return (
        select_keyed_texts(docs_df)
        .join(doc_matches_df, "doc", "left")
        .select(
            "doc.doc_id",
            F.col("ids").isNotNull().alias("contaminated"),
            F.coalesce("ids", F.array()).alias("item_ids"),
            F.col("highest").alias("containment"),
        )
    )


def drop_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop the rows of ``docs_df`` that contain a benchmark item, preserving all columns."""
    return exclude_docs(
        docs_df, find_contamination(docs_df, items_df, threshold, width)
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _shingle_at(words: Column, start: Column, width: int) -> Column:
    return F.concat_ws(" ", *(words[start + offset] for offset in range(width)))


def _distinct_shingles(text: Column, width: int) -> Column:
    """Return the distinct shingles of a text as space-separated strings."""

    def build_shingles(words: Column) -> Column:
        starts = index_range(F.size(words) - width + 1)
        return F.transform(starts, lambda start: _shingle_at(words, start, width))

    return F.array_distinct(let(_tokenize(text), build_shingles))


def _build_item_shingle_sets(items_df: DataFrame, width: int) -> DataFrame:
    """Return ``item_id``, shingles (``wanted``) and shingle ``width`` for each item with words."""
    words = _tokenize(text_or_empty())
    single_shingle = F.array(F.array_join(words, " "))
    shingles = F.when(F.size(words) < width, single_shingle).otherwise(
        _distinct_shingles(text_or_empty(), width)
    )
    return items_df.filter(F.size(words) > 0).select(
        "item_id",
        shingles.alias("wanted"),
        F.least(F.size(words), F.lit(width)).alias("width"),
    )


def _min_required_overlap(size: Column, share: Fraction) -> Column:
    """Return how many of an item's ``size`` shingles must match to reach containment ``share``."""
    return F.ceil(size.cast("long") * share.numerator / share.denominator)


def _build_minhash_index(item_sets_df: DataFrame, share: Fraction) -> DataFrame:
    """Build an index with one row per ``item`` and ``min_hash`` in its sketch.

    ``partition`` is the item's size rounded up to a power of two. A matching document has at least
    ``least_shingles`` shingles, of which at least ``least_hits`` are in the sketch.
    """
    size = F.size("wanted")
    partition = F.pow(2, F.ceil(F.log2(size))).cast("long")
    sketch_length = F.least(
        size, partition - _min_required_overlap(partition, share) + 1
    ).cast("int")
    hashes = F.sort_array(F.transform("wanted", lambda shingle: F.xxhash64(shingle)))
    return item_sets_df.select(
        "item",
        "width",
        partition.alias("partition"),
        _min_required_overlap(size, share).alias("least_shingles"),
        (sketch_length - size + _min_required_overlap(size, share)).alias("least_hits"),
        F.explode(F.slice(hashes, 1, sketch_length)).alias("min_hash"),
    )


def _build_doc_sketches(
    texts_df: DataFrame, index_df: DataFrame, width: int
) -> DataFrame:
    """Return a (``doc``, ``min_hash``) row for each shingle hash up to the document's cutoff.

    The cutoff is the maximum MinHash of the index partitions the document is long enough to match.
    """
    # Partitions are powers of two, so at most 32 rows are collected to the driver.
    bounds_df = index_df.groupBy("partition").agg(
        F.min("least_shingles"), F.max("min_hash")
    )
    num_shingles = F.size("words") - width + 1
    cutoffs = [
        F.when(num_shingles >= min_shingles, F.lit(max_hash))
        for _, min_shingles, max_hash in bounds_df.collect()
    ]
    # Exploding a single-element array stops Spark from re-tokenizing the text for every shingle.
    tokenized_df = texts_df.select(
        "doc", F.explode(F.array(_tokenize(F.col("text")))).alias("words")
    )
    positions_df = tokenized_df.select(
        "*", F.explode(F.array(F.array_max(F.array(*cutoffs)))).alias("cut")
    )
    positions_df = positions_df.select(
        "*", F.explode(index_range(num_shingles)).alias("at")
    )
    min_hash = F.xxhash64(_shingle_at(F.col("words"), F.col("at"), width))
    hashed_df = positions_df.select(
        "doc", "cut", F.explode(F.array(min_hash)).alias("min_hash")
    )
    return hashed_df.filter("min_hash <= cut").drop("cut")
