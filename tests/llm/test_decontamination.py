import re
from collections import Counter

import pytest

from tests.llm.texts import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
)
from tillhouse.llm.decontamination import contamination_report, find_contamination


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def shingles(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_find_contamination_matches_brute_force(spark, as_if_large, threshold):
    items = [
        (size, generate_text(-size, size))
        for size in (5, 6, 9, 14, 20, 21, 37, 69, 300)
    ]
    passages = [
        replace_random_words(text, seed, seed % 4)
        for _, text in items
        for seed in range(8)
    ]
    passages += [
        text.split(" ", n_skipped)[-1].upper()
        for _, text in items
        for n_skipped in range(4)
    ]
    rows = [
        (n, f"{generate_text(1000 + n, n % 50 * 9)}: {text}.")
        for n, text in enumerate(passages)
    ]
    expected = Counter(
        (doc_id, item_id, containment)
        for doc_id, text in rows
        for item_id, item in items
        if (containment := len(shingles(item) & shingles(text)) / len(shingles(item)))
        >= threshold
    )
    matches_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), threshold
    )
    assert (
        collect_row_counts(matches_df, "doc.doc_id", "item_id", "containment")
        == expected
    )


def test_report_handles_edge_case_documents_and_items(spark):
    suffix = " ".join(generate_text(905, 30_000).split()[-12:])
    items = [
        (1, suffix),
        (1, suffix),
        (None, generate_text(906, 80)),
        (3, generate_text(909, 30)),
    ]
    items += [(4, None), (5, ""), (6, "x")]
    docs = documents(spark, make_edge_case_rows())
    report = contamination_report(
        docs, find_contamination(docs, benchmark(spark, items))
    ).collect()
    assert Counter(row.doc_id for row in report) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    flagged = Counter((row.doc_id, *row.item_ids) for row in report if row.contaminated)
    assert flagged == {(904, 6): 1, (905, 1): 1, (906, None): 2, (None, 3): 1}


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    rows = [(1, generate_text(1, 20))]
    assert find_contamination(documents(spark, rows), benchmark(spark, [])).count() == 0
    assert find_contamination(documents(spark, []), benchmark(spark, rows)).count() == 0


def test_item_shorter_than_shingle_requires_full_phrase_match(spark, as_if_large):
    items = [
        (1, "Zebra"),
        (2, "red fox"),
        (3, "one two three"),
        (4, "Who wrote this, then?"),
    ]
    rows = [
        (1, "zebra"),
        (2, f"{generate_text(2, 40)} RED, fox"),
        (
            3,
            f"One two three {generate_text(3, 40)} who wrote this then {generate_text(4, 40)}",
        ),
        (4, "zebras, fox red, one two and three: who wrote this?"),
    ]
    matches_df = find_contamination(
        documents(spark, rows), benchmark(spark, [*items, (5, "?!")])
    )
    actual = collect_row_counts(matches_df, "doc.doc_id", "item_id", "containment")
    assert actual == Counter([(1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0), (3, 4, 1.0)])
