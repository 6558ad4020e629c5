"""Remove boilerplate: lines that appear on many different sites.

Raw line frequency is a poor signal because one site may repeat its own content, so the number of
distinct sites is used instead. It is estimated for every line with HyperLogLog sketches, which
support partial aggregation, so even a line found in every document costs one small sketch per task.
Only lines whose estimate is inconclusive are counted exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    broadcast_if_small,
    doc_key,
    select_keyed_texts,
    let,
    index_range,
    temp_column_name,
    workspace,
)
from tillhouse.llm.jaccard_join import similarity_components
from tillhouse.scratch import materialize, materialize_result

MIN_SITES = 10
# Short sentences recur by chance. Longer lines rarely do, so they have a lower site threshold.
LONG_LINE_CHARS = 20
LONG_LINE_SITES = 5
# Two texts whose shared lines make up 90% of each are near-duplicates at a similarity of 0.8.
ARTICLE_SHARE = 0.9
ARTICLE_WORDS = 50
ARTICLE_SITES = 3

# An estimate is trusted if it lies this many standard errors from the threshold.
_STANDARD_ERRORS = 6


def find_boilerplate_lines(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    precision: int = 10,
) -> DataFrame:
    """Return each ``line_hash`` found on at least ``min_sites`` sites, with its ``sites`` count.

    A line of at least ``LONG_LINE_CHARS`` characters needs only ``LONG_LINE_SITES`` sites, provided
    it appears in that many distinct texts rather than just in duplicates of one.

    ``exact`` indicates whether the count is exact or estimated by a sketch of ``2 ** precision``
    registers. Lines are trimmed before comparison, and blank lines are ignored. All rows with a
    null site count as one site.
    """
    error_margin = _STANDARD_ERRORS * 1.04 / math.sqrt(2**precision)
    threshold = F.when(F.col("is_long"), min(min_sites, LONG_LINE_SITES)).otherwise(
        min_sites
    )
    lines = _lines(select_keyed_texts(docs, F.xxhash64(site_col).alias("site")))
    approx_sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", precision))
    with workspace(docs.sparkSession):
        site_counts = lines.groupBy("line_hash", "is_long").agg(
            approx_sites.alias("sites")
        )
        site_counts = materialize(
            site_counts.filter(F.col("sites") >= threshold * (1 - error_margin) - 1)
        )
        is_conclusive = F.col("sites") > min_sites * (1 + error_margin) + 1
        borderline_hashes = broadcast_if_small(
            site_counts.filter(~is_conclusive).select("line_hash")
        )
        exact_counts = (
            lines.join(borderline_hashes, "line_hash", "left_semi")
            .groupBy("line_hash", "is_long")
            .agg(
                F.count_distinct("site").alias("sites"),
                F.count_distinct("doc.digest").alias("texts"),
            )
            .filter(
                (F.col("sites") >= min_sites) | (F.least("sites", "texts") >= threshold)
            )
            .select("line_hash", "sites", F.lit(True).alias("exact"))
        )
        approx_counts = site_counts.filter(is_conclusive).select(
            "line_hash", "sites", F.lit(False).alias("exact")
        )
        return materialize_result(exact_counts.unionByName(approx_counts))


def strip_boilerplate(
    docs: DataFrame, min_sites: int = MIN_SITES, site_col: str = "source"
) -> DataFrame:
    """Return ``doc_id``, ``text`` without boilerplate, ``n_lines`` and ``n_removed`` per input row.

    Every occurrence of a boilerplate line is removed, regardless of text length. Other lines keep
    their order and content. Null and empty texts are unchanged and have zero lines. Duplicate rows
    add no sites and get identical results, null ids are preserved, and empty input gives no rows.
    """
    removals = _find_lines_to_remove(docs, min_sites, site_col).select("doc", "removed")
    joined = docs.select("doc_id", "text").join(
        removals, doc_key() == F.col("doc"), "left"
    )
    n_lines = F.when(F.col("text") != "", F.size(F.split("text", "\n")))
    counts = {"n_lines": n_lines, "n_removed": F.array_size("removed")}
    with_counts = joined.withColumns(
        {name: F.zeroifnull(n).cast("long") for name, n in counts.items()}
    )
    return with_counts.withColumn("text", _remove_lines("removed")).drop(
        "doc", "removed"
    )


def drop_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    min_article_share: float = ARTICLE_SHARE,
    min_article_words: int = ARTICLE_WORDS,
) -> DataFrame:
    """Strip boilerplate from ``docs`` and drop the documents that contained nothing else.

    A widely syndicated article would lose its lines in every copy and disappear from the corpus.
    To prevent this, a text of at least ``min_article_words`` words that would lose at least
    ``min_article_share`` of its characters is kept intact if such texts on ``ARTICLE_SITES`` sites
    would lose nearly the same content. Near-duplicate removal can then choose which copy to keep.
    A mix of frequent lines without such duplicates is stripped like any other text. Edge cases are
    handled as in ``strip_boilerplate``, and all other columns are preserved.
    """
    key_col = temp_column_name()
    removed_col = temp_column_name()
    stripped_col = temp_column_name()
    is_long = F.regexp_count("text", F.lit(r"\S+")) >= min_article_words
    with workspace(docs.sparkSession):
        removals = materialize(_find_lines_to_remove(docs, min_sites, site_col))
        candidates = removals.filter(
            F.col("lost_chars") >= min_article_share * F.col("chars")
        )
        candidates = broadcast_if_small(candidates.select("doc", "removed"), "removed")
        texts = materialize(
            select_keyed_texts(docs, F.xxhash64(site_col).alias("site")).join(
                candidates, "doc"
            )
        )
        syndicated_docs = _find_syndicated_docs(
            texts.filter(is_long), min(min_sites, ARTICLE_SITES)
        )
        removals = removals.join(syndicated_docs, "doc", "left_anti").select(
            "doc", "removed"
        )
        removals = materialize_result(removals).toDF(key_col, removed_col)

    joined = docs.join(
        broadcast_if_small(removals, removed_col), doc_key() == F.col(key_col), "left"
    )
    # Exploding a single-element array stops Spark from re-evaluating the expression in the filter.
    stripped_text = F.explode(F.array(_remove_lines(removed_col)))
    filtered = joined.withColumn(stripped_col, stripped_text).filter(
        F.isnull(removed_col) | F.col(stripped_col).rlike(r"\S")
    )
    return filtered.withColumn("text", F.col(stripped_col)).drop(
        key_col, removed_col, stripped_col
    )


def _find_syndicated_docs(texts: DataFrame, min_sites: int) -> DataFrame:
    """Return each ``doc`` whose ``removed`` text is near-duplicated across ``min_sites`` or more sites."""
    removed_text = let(
        F.split("text", "\n"),
        lambda lines: F.array_join(
            F.transform(F.sort_array("removed"), lambda n: lines[n]), "\n"
        ),
    )
    removals = materialize(
        texts.select("doc", "site", "doc.doc_id", removed_text.alias("text"))
    )
    if removals.isEmpty():
        return removals.select("doc")
    clusters = (
        similarity_components(removals)
        .select(F.col("doc").alias("loss"), "first")
        .distinct()
    )
    members = removals.select("doc", "site", doc_key().alias("loss")).join(
        clusters, "loss"
    )
    site_counts = members.groupBy("first").agg(F.count_distinct("site").alias("sites"))
    syndicated_clusters = materialize(
        site_counts.filter(F.col("sites") >= min_sites).select("first")
    )
    return members.join(
        broadcast_if_small(syndicated_clusters), "first", "left_semi"
    ).select("doc")


def _lines(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per non-blank line, with its line number, hash and length."""
    lines = texts.select(
        "*", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    trimmed = F.btrim("line", F.lit(" \t\v\f\r"))
    hashed = lines.filter(trimmed != "").withColumn("line_hash", F.xxhash64(trimmed))
    length_cols = {
        "line_chars": F.length("line"),
        "is_long": F.length(trimmed) >= LONG_LINE_CHARS,
    }
    return hashed.withColumns(length_cols).drop("text", "line")


def _find_lines_to_remove(docs: DataFrame, min_sites: int, site_col: str) -> DataFrame:
    """Return each ``doc`` that has boilerplate, with the boilerplate line numbers in ``removed``.

    ``lost_chars`` is the length of those lines including newlines; ``chars`` is the text's length.
    """
    boilerplate = broadcast_if_small(
        find_boilerplate_lines(docs, min_sites, site_col).select("line_hash")
    )
    lines = _lines(select_keyed_texts(docs, F.length("text").alias("chars")))
    matches = lines.join(boilerplate, "line_hash", "left_semi").groupBy("doc")
    matches = matches.agg(
        F.collect_set("line_no").alias("removed"),
        F.collect_set(F.struct("line_no", "line_chars")).alias("lines"),
        F.max("chars").alias("chars"),
    )
    removed_chars = F.aggregate(
        "lines.line_chars", F.lit(0), lambda acc, chars: acc + chars + 1
    )
    return matches.select(
        "doc", "removed", "chars", F.least(removed_chars, "chars").alias("lost_chars")
    )


def _remove_lines(removed_col: str) -> Column:
    """Return ``text`` without the lines whose numbers are listed in ``removed_col``."""

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(index_range(F.size(lines)), removed_col)
        return F.array_join(
            F.transform(line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    stripped_text = let(F.split("text", "\n"), join_remaining_lines)
    return F.when(F.isnull(removed_col), F.col("text")).otherwise(stripped_text)
