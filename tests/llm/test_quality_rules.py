from collections import Counter

import corpus_pipeline
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
)
from tillhouse.llm import quality_rules as rules
from tillhouse.llm import queries

# Synthetic low-quality and abusive texts, keyed by the rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": " ".join([generate_text(2, 30)] * 3),
    "odd_word_length": " ".join(word * 4 for word in generate_text(3, 60).split()),
    "symbol_heavy": generate_text(4, 60).replace(" ", "$ "),
    "repeated_lines": generate_text(5, 200) + "\nread more" * 4,
    "few_real_words": " ".join(
        f"{word} {n}." for n, word in enumerate(generate_text(6, 60).split())
    ),
    "shouting": generate_text(7, 60).upper(),
    "abusive": f"Idiot! {generate_text(8, 60)} (loser)",
}


def compute_base_metrics(text):
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_quality_metrics_match_brute_force(spark):
    rows = [
        *enumerate(
            [*LOW_QUALITY_TEXTS.values(), "a a a a", "a b c\va b\fc\r\n \n \nx\nx \nx"]
        ),
        *make_edge_case_rows(),
    ]
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert collect_row_counts(
        rules.compute_quality_metrics(documents(spark, rows)),
        "doc.doc_id",
        *metric_columns,
    ) == Counter((doc_id, *compute_base_metrics(text)) for doc_id, text in rows)


def test_rules_set_distinct_failure_bits_and_policies_select_rules(spark):
    clean_rows = [
        (20, generate_text(20, 50)),
        (21, f"closer trashy {generate_text(21, 60)} trash"),
    ]
    metrics_df = rules.compute_quality_metrics(
        documents(spark, [*enumerate(LOW_QUALITY_TEXTS.values()), *clean_rows])
    )
    failures = dict(metrics_df.select("doc.doc_id", "failures").collect())
    assert failures == {bit: 1 << bit for bit in range(len(rules.RULES))} | {
        20: 0,
        21: 0,
    }
    expected_counts = {
        rules.BASE_POLICY: 8,
        rules.PROSE_POLICY: 3,
        rules.CURRENT_POLICY: 2,
    }
    for policy, expected_count in expected_counts.items():
        assert (
            rules.apply_policy(metrics_df, policy).filter("kept").count()
            == expected_count
        )


def test_ablations_count_verdicts_changed_by_each_rule(spark):
    texts = [
        LOW_QUALITY_TEXTS["too_short"],
        LOW_QUALITY_TEXTS["too_short"].upper(),
        LOW_QUALITY_TEXTS["shouting"],
        "idiot moron",
    ]
    metrics_df = rules.compute_quality_metrics(documents(spark, enumerate(texts)))
    report = {
        row.rule: row[2:]
        for row in rules.compute_rule_ablations(metrics_df, rules.BASE_POLICY).collect()
    }
    assert report["too_short"] == (True, 3, 3, 100, 0)
    assert report["shouting"] == (False, 2, 1, 60, 0)
    assert report["abusive"] == (False, 1, 0, 0, 1)
    assert report["symbol_heavy"] == (False, 0, 0, 0, None)


def test_empty_input_returns_empty_ablation_report(spark):
    assert (
        rules.compute_rule_ablations(
            rules.compute_quality_metrics(documents(spark, []))
        ).count()
        == 0
    )


def test_learned_abusive_terms_flag_unlabeled_documents_in_same_language(
    spark, tmp_path
):
    # The abusive terms and labels are synthetic.
    rows = [(n, f"{generate_text(0, 60)} {n} grubnik wuzzel", "de") for n in range(3)]
    rows += [(n, f"{generate_text(0, 60)} copied", "de") for n in range(3, 6)]
    rows += [
        (6, generate_text(0, 60), "de"),
        (10, f"Grubnik! {generate_text(10, 60)} (wuzzel)", "de"),
        (11, f"idiot {generate_text(11, 60)} wuzzel", "de"),
        (12, f"grubnik {generate_text(12, 60)} wuzzel", "fr"),
        *[(13, f"grubnik {generate_text(13, 60)}", "de")] * 2,
        (14, f"copied {generate_text(14, 60)} copied", "de"),
    ]
    docs = documents(spark, rows, "lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.range(7).selectExpr("id AS doc_id", "int(id < 6) AS toxic")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    expected = Counter((n,) for n in (3, 4, 5, 6, 12, 13, 13, 14))
    assert (
        collect_row_counts(
            queries.quality_verdicts(spark, str(tmp_path)).filter("kept"), "doc_id"
        )
        == expected
    )
    assert (
        collect_row_counts(
            corpus_pipeline.filter_quality(spark, docs, str(tmp_path)), "doc_id"
        )
        == expected
    )
