from collections import Counter
from itertools import combinations

from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
)
from tillhouse.llm import corpus
from tillhouse.llm.line_dedup import (
    find_boilerplate_lines,
    drop_boilerplate,
    strip_boilerplate,
)


def test_detects_boilerplate_by_distinct_site_count_not_frequency(spark, as_if_large):
    rows = [
        (1, "everywhere\none\n\ntwice\neverywhere", "a"),
        (2, "two\n  everywhere\r\n\ntwice\n", "b"),
        (None, "everywhere\n", None),
        *[(4, "house style\n\nhouse style", "a")] * 5,
    ]
    docs = documents(spark, rows, "source string")
    assert collect_row_counts(strip_boilerplate(docs, min_sites=3), "*") == {
        (1, "one\n\ntwice", 5, 2): 1,
        (2, "two\n\ntwice\n", 5, 1): 1,
        (None, "", 2, 1): 1,
        (4, "house style\n\nhouse style", 3, 0): 5,
    }
    assert collect_row_counts(drop_boilerplate(docs, min_sites=3), "doc_id") == {
        (1,): 1,
        (2,): 1,
        (4,): 5,
    }


def test_preserves_syndicated_article_but_removes_long_notice(spark, as_if_large):
    article = f"{generate_text(1, 60)}\n{generate_text(2, 60)}"
    notice = generate_text(3, 60)
    rows, expected = [], Counter()
    for n, site in enumerate("abc"):
        unique_text = generate_text(10 + n, 30)
        expected_by_input = {
            article: article,
            f"From {site}\n{article}": f"From {site}\n{article}",
            f"{unique_text}\n{notice}": unique_text,
            "Accept all cookies": None,
        }
        rows += [(n, text, site) for text in expected_by_input]
        expected.update((n, text) for text in expected_by_input.values() if text)
    docs = documents(spark, rows, "source string")
    assert (
        collect_row_counts(drop_boilerplate(docs, min_sites=3), "doc_id", "text")
        == expected
    )


def test_lines_near_the_threshold_are_counted_exactly(spark):
    site_counts = (20, 299, 300, 301, 900)
    rows = [
        (n, "\n".join(f"on {count}" for count in site_counts if n < count), f"site{n}")
        for n in range(900)
    ]
    boilerplate_df = find_boilerplate_lines(
        documents(spark, rows, "source string"), min_sites=300, precision=7
    )
    assert collect_row_counts(boilerplate_df.filter("exact"), "sites") == {
        (300,): 1,
        (301,): 1,
    }
    assert [
        600 < row.sites < 1200 for row in boilerplate_df.filter("NOT exact").collect()
    ] == [True]


def test_edge_case_rows_and_empty_input_pass_through_unchanged(spark):
    for rows in (make_edge_case_rows(), []):
        docs = documents(spark, [(*row, None) for row in rows], "source string")
        assert collect_row_counts(
            strip_boilerplate(docs, min_sites=2), "doc_id", "text"
        ) == Counter(rows)


def test_removes_long_line_on_five_sites_but_keeps_short_lines_and_duplicate_docs(
    spark,
):
    expected_lines = [
        [generate_text(n, 20), "It is.", *["Found on four sites only."] * (n > 0)]
        for n in range(5)
    ]
    rows = [
        (n, "\n".join([*lines, "All rights reserved."]), str(n))
        for n, lines in enumerate(expected_lines)
    ]
    rows += [(9, generate_text(9, 30), str(n)) for n in range(5)]
    expected = [
        *enumerate(map("\n".join, expected_lines)),
        *[(9, generate_text(9, 30))] * 5,
    ]
    docs = documents(spark, rows, "source string")
    assert collect_row_counts(strip_boilerplate(docs), "doc_id", "text") == Counter(
        expected
    )


def test_removes_frequent_line_combinations_except_in_cross_site_near_duplicates(spark):
    notices = [generate_text(-n, 30) for n in range(1, 6)]
    notice_pairs = ["\n".join(pair) for pair in combinations(notices, 2)]
    rows = [(n, text, f"site{n}") for n, text in enumerate(notice_pairs)]
    rows += [
        (20, notice_pairs[0], "site0"),
        (21, f"Own words\n{notice_pairs[0]}", "site0"),
    ]
    near_duplicates = [
        (30 + n, f"{generate_text(50, 400)}\n{notices[n]}", f"site{n}")
        for n in range(3)
    ]
    docs = documents(spark, rows + near_duplicates, "source string")
    expected = Counter([(21, "Own words"), *(row[:2] for row in near_duplicates)])
    assert (
        collect_row_counts(drop_boilerplate(docs, min_sites=3), "doc_id", "text")
        == expected
    )


def test_shuffles_texts_only_when_removed_lines_exceed_broadcast_limit(
    spark, as_if_large, monkeypatch
):
    rows = [(n, f"Home\n{generate_text(n, 20)}\nImprint", f"site{n}") for n in range(4)]
    docs = documents(spark, rows, "source string")
    for limit, expect_shuffle in ((8, False), (7, True)):
        monkeypatch.setattr(corpus, "BROADCAST_ROWS", limit)
        cleaned_df = drop_boilerplate(docs, min_sites=3)
        plan = cleaned_df._jdf.queryExecution().executedPlan().toString()
        assert ("Exchange hashpartitioning" in plan) == expect_shuffle
        assert collect_row_counts(cleaned_df, "doc_id", "text") == Counter(
            (n, generate_text(n, 20)) for n in range(4)
        )
