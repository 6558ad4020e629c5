import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.texts import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
)
from tillhouse.llm.components import connected_components
from tillhouse.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_components,
)
from tillhouse.llm.shingle_sets import Similarity
from tillhouse.sources import files


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_links(rows, similarity):
    shingle_sets = [shingles(text, similarity.width) for _, text in rows]
    threshold = Fraction(str(similarity.threshold))
    return shingle_sets, [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and min(len(a), len(b)) >= 0.4 * max(len(a), len(b))
        if (overlap := len(a & b))
        and overlap >= threshold * (len(a) + len(b) - overlap)
    ]


def brute_force_components(rows, similarity):
    shingle_sets, edges = brute_force_links(rows, similarity)
    components = [{i} for i in range(len(rows))]
    for i, j in edges:
        for member in (merged := components[i] | components[j]):
            components[member] = merged
    min_ids = [
        min({rows[m][0] for m in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (row[0], len(shingle_set), min_id)
        for row, shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    )


def corpus():
    """Build a test corpus with near-duplicates above and below the similarity threshold.

    Includes a chain of successive edits, prefixes of increasing length and texts sharing a passage.
    """
    texts = [
        replace_random_words(generate_text(size, size), n, n % 7)
        for size in (60, 130, 260)
        for n in range(20)
    ]
    chain = [generate_text(7, 200)]
    for step in range(15):
        chain.append(replace_random_words(chain[-1], step, 3))
    prefixes = [
        " ".join(generate_text(8, 300).split()[:size])
        for size in (*range(1, 40), 120, 133, 270)
    ]
    overlapping_texts = [
        f"{generate_text(9, 100)} {generate_text(n, n % 30)}" for n in range(100, 130)
    ]
    case_variants = ["Same Words\tHere", "same words\nhere", "ÉCOLE", "éCOLE"]
    texts += chain + prefixes + overlapping_texts + case_variants
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("similarity", [Similarity(3, 0.9), Similarity()])
def test_components_match_brute_force(spark, as_if_large, similarity):
    rows = corpus() + make_edge_case_rows()
    rows += [
        (None, generate_text(906, 80)),
        (999, replace_random_words(generate_text(905, 30_000), 1, 99)),
    ]
    result_df = similarity_components(documents(spark, rows), similarity, tile_nodes=3)
    actual = collect_row_counts(result_df, "doc.doc_id", "n_shingles", "first.doc_id")
    assert actual == brute_force_components(rows, similarity)


@pytest.mark.parametrize("similarity", [Similarity(3, 0.9), Similarity(2, 0.5)])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, similarity):
    rows = corpus()
    pairs_df, members_df = find_similar_pairs(
        documents(spark, rows), similarity, fragments=3, tile_nodes=4
    )
    node_by_doc_id = dict(members_df.select("doc.doc_id", "node").collect())
    sets, expected = brute_force_links(rows, similarity)
    assert {(frozenset([a, b]), jaccard) for a, b, jaccard in pairs_df.collect()} == {
        (
            frozenset([node_by_doc_id[i], node_by_doc_id[j]]),
            len(sets[i] & sets[j]) / len(sets[i] | sets[j]),
        )
        for i, j in expected
        if sets[i] != sets[j]
    }


def test_large_join_limits_intermediate_data_on_disk(spark, monkeypatch):
    write_parquet = files.write_parquet
    signature_paths = []
    signatures_exist = []
    overlap_row_counts = []

    def spy_write_parquet(df, folder, **aggregates):
        metrics = write_parquet(df, folder, **aggregates)
        if "signatures" in df.columns:
            signature_paths.append(folder)
        if "shingles" in df.columns:
            signatures_exist.extend(
                files.exists(spark, path) for path in signature_paths
            )
        if "shared" in df.columns:
            overlap_row_counts.append(spark.read.parquet(folder).count())
        return metrics

    monkeypatch.setattr(files, "write_parquet", spy_write_parquet)
    monkeypatch.setattr("tillhouse.llm.corpus.PASS_ITEMS", 1)
    rows = corpus() + make_edge_case_rows()
    result_df = similarity_components(documents(spark, rows))
    actual = collect_row_counts(result_df, "doc.doc_id", "n_shingles", "first.doc_id")
    assert actual == brute_force_components(rows, Similarity())
    assert signatures_exist == [False]
    assert max(overlap_row_counts) < sum(overlap_row_counts) / 3


def test_multiple_passes_do_not_explode_extra_signatures(spark, monkeypatch):
    docs = documents(spark, [(n, generate_text(n, 200)) for n in range(5)])
    to_df, signature_counts = type(docs).toDF, []

    def spy_to_df(df, *columns):
        if columns == ("node", "signature"):
            signature_counts.append(df.count())
        return to_df(df, *columns)

    monkeypatch.setattr(type(docs), "toDF", spy_to_df)
    similarity_components(docs)
    monkeypatch.setattr("tillhouse.llm.corpus.PASS_ITEMS", 1)
    similarity_components(docs)
    single_pass_count, *per_pass_counts = signature_counts
    assert (
        sum(per_pass_counts) == single_pass_count
        and max(per_pass_counts) < single_pass_count / 3
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    base_text = generate_text(1, 200)
    docs = documents(
        spark,
        [
            (3, base_text),
            (2, replace_random_words(base_text, 1, 2)),
            (None, base_text),
            *make_edge_case_rows(),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {(2, replace_random_words(base_text, 1, 2)), *make_edge_case_rows()}
    assert collect_row_counts(deduplicated_df, "doc_id", "text", "doc") == Counter(
        (*row, "theirs") for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("task_edges", [0, 20, 1000])
def test_components_are_independent_of_contraction_threshold(spark, task_edges):
    nodes = random.Random(1).sample(range(1000), 120)
    edges = [(a, b) for n, (a, b) in enumerate(zip(nodes, nodes[1:])) if n % 40 != 39]
    labels = dict(
        connected_components(
            spark.createDataFrame(edges, "a long, b long"), task_edges
        ).collect()
    )
    components = {
        frozenset(n for n in nodes if labels[n] == label) for label in labels.values()
    }
    assert components == {frozenset(nodes[start : start + 40]) for start in (0, 40, 80)}
