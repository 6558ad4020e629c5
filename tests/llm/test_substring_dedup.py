import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tillhouse.llm.substring_dedup import remove_duplicate_substrings
from tillhouse.llm.suffixes import sort_suffixes


def brute_force_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        dup_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                dup_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        runs = [
            list(run)
            for is_dup, run in groupby(range(len(data)), dup_mask.__getitem__)
            if is_dup
        ]
        deduplicated = bytes(byte for byte, is_dup in zip(data, dup_mask) if not is_dup)
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        results[doc_id, text] = (doc_id, len(data), spans, deduplicated)
    return Counter(results[row] for row in rows)


def collect_results(df):
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    )


@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 70))
def test_sort_suffixes_buckets_by_common_prefix(symbols, depth):
    suffixes, buckets = sort_suffixes(np.array(symbols), 1, depth)
    prefixes = [symbols[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(range(len(symbols)))
    assert prefixes == sorted(prefixes)
    assert list(buckets) == [
        i for i, p in enumerate(prefixes) if not i or p != prefixes[i - 1]
    ]


def test_duplicate_must_span_full_window_without_crossing_documents(spark):
    passage = "".join(f"{n:03d}," for n in range(25))
    rows = [
        (1, f"<{passage}>"),
        (2, f"[{passage}]"),
        (3, f"({passage[:99]})"),
        (4, passage[:50]),
        (5, passage[50:]),
        (6, "a" * 150),
    ]
    result = remove_duplicate_substrings(documents(spark, rows))
    actual = {row.doc_id: row.kept.decode() for row in result.collect()}
    assert actual == dict(rows) | {2: "[]", 6: "a"}


def test_duplicates_shared_passages_and_edge_cases_match_brute_force(
    spark, as_if_large
):
    base = generate_text(1, 300)
    passage = generate_text(2, 40)
    rows = [(n, replace_random_words(base, n, n % 5)) for n in range(10, 22)]
    rows += [
        (n, f"{generate_text(n, 30)} {passage} {generate_text(-n, 30)}")
        for n in range(30, 50)
    ]
    rows += [
        (60, "ab" * 400),
        (61, passage * 5),
        (None, passage),
        *make_edge_case_rows(),
    ]
    assert collect_results(
        remove_duplicate_substrings(documents(spark, rows))
    ) == brute_force_dedup(rows, 100)


@pytest.mark.parametrize("window", [12, 100])
def test_splitting_skewed_buckets_preserves_results(spark, window):
    rng = random.Random(window)
    shared_text = generate_text(3, 30)[: window - 4]

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randrange(window)))

    rows = [(n, generate_noise() + shared_text + generate_noise()) for n in range(200)]
    result = remove_duplicate_substrings(
        documents(spark, rows), window, bucket_pieces=2
    )
    assert collect_results(result) == brute_force_dedup(rows, window)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0
