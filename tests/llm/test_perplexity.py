import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
)
from tillhouse.llm import kneser_ney, perplexity
from tillhouse.llm.queries import read_table


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order, min_count):
        self.order, self.min_count = order, min_count
        ngrams = [ngram for text in texts for ngram in self.grams(text)]
        self.seen = Counter(ngram[start:] for ngram in ngrams for start in range(order))
        counts = Counter(ngrams) + Counter(
            ngram[1:] for ngram in self.seen if len(ngram) > 1
        )
        self.after = defaultdict(dict)
        for ngram, count in counts.items():
            self.after[ngram[:-1]][ngram[-1]] = count
        self.discounts = [self.estimate(counts, length + 1) for length in range(order)]
        self.cache = {}

    @staticmethod
    def estimate(counts, length):
        n = Counter(count for ngram, count in counts.items() if len(ngram) == length)
        if n[1] and n[2] and n[3] and n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def grams(self, text):
        words = (text or "").encode().split()
        padded = ["<"] * (self.order - 1) + words + [">"]
        return [tuple(padded[i : i + self.order]) for i in range(len(words) + 1)]

    def probability(self, ngram):
        context = ngram[:-1]
        backoff_prob = (
            self.probability(ngram[1:]) if context else 1 / (len(self.after[()]) + 1)
        )
        if context not in self.cache:
            total = sum(self.after[context].values())
            discounted_probs = {
                word: (count - self.discounts[len(context)][min(count, 3)]) / total
                for word, count in self.after[context].items()
                if self.seen[*context, word] >= self.min_count
            }
            self.cache[context] = discounted_probs, 1 - sum(discounted_probs.values())
        discounted_probs, backoff_weight = self.cache[context]
        return discounted_probs.get(ngram[-1], 0) + backoff_weight * backoff_prob

    def perplexity(self, text):
        probs = [self.probability(ngram) for ngram in self.grams(text)]
        return math.exp(-sum(map(math.log, probs)) / len(probs))


@pytest.mark.parametrize(
    ("order", "min_count", "head_grams", "short_ids"), [(3, 2, 50, 20), (4, 1, 0, 1000)]
)
def test_perplexity_matches_reference_model(
    spark, order, min_count, head_grams, short_ids
):
    trusted = [(n, generate_text(n, 150, 400), "en") for n in range(30)]
    trusted += [(40, "a b a b a c", None), (41, None, None)]
    rows = [*trusted[-4:], (50, "a b z", None), (51, "no model", "fi")]
    rows += [(*row, "en") for row in make_edge_case_rows()] + [(904, "x", None)]
    model = kneser_ney.train(
        documents(spark, trusted, "lang string"), order, short_ids, min_count
    )
    scores = perplexity.score(
        documents(spark, rows, "lang string"), model, head_grams, passes=2
    )

    ref_models = {
        lang: ReferenceKneserNeyModel(
            [text for _, text, doc_lang in trusted if doc_lang == lang],
            order,
            min_count,
        )
        for lang in ("en", None)
    }
    context = ref_models["en"].grams(trusted[0][1])[5][:-1]
    vocab = [*ref_models["en"].after[()], "unseen"]
    assert sum(
        ref_models["en"].probability((*context, word)) for word in vocab
    ) == pytest.approx(1)

    def format_score(value):
        return value and f"{value:.8g}"

    actual = Counter(
        (row.doc.doc_id, row.lang, format_score(row.perplexity))
        for row in scores.collect()
    )
    assert actual == Counter(
        (
            doc_id,
            lang,
            (
                format_score(ref_models[lang].perplexity(text))
                if lang in ref_models
                else None
            ),
        )
        for doc_id, text, lang in rows
    )


def test_threshold_is_per_language_and_keeps_ties(spark):
    rows = (
        [("en", 10.0 * n) for n in range(1, 11)] + [(None, 9000.0)] * 4 + [("fi", None)]
    )
    verdicts = perplexity.apply_perplexity_threshold(
        spark.createDataFrame(rows, "lang string, perplexity double"), 0.8
    )
    assert collect_row_counts(verdicts.filter("NOT kept"), "perplexity") == {
        (90.0,): 1,
        (100.0,): 1,
    }
    assert verdicts.count() == len(rows)


def test_most_frequent_filter_keeps_or_drops_ties_together(spark):
    df = spark.createDataFrame([(9,), (5,), (5,), (1,)], "occurrences long")
    counts = [
        df.filter(kneser_ney.most_frequent_filter(df, limit)).count()
        for limit in range(5)
    ]
    assert counts == [0, 1, 1, 3, 4]


def test_threshold_separates_held_out_documents_by_quality(spark, sample):
    docs, labels = (read_table(spark, sample, name) for name in ("documents", "labels"))
    model = kneser_ney.train(
        perplexity.filter_trusted_documents(docs, labels.filter("doc_id % 2 = 0"))
    )
    verdicts = perplexity.apply_perplexity_threshold(
        perplexity.score(docs, model, passes=1)
    )
    held_out = labels.filter("doc_id % 2 = 1").join(
        verdicts, F.expr("doc_id = doc.doc_id")
    )
    keep_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.5


def test_empty_training_set_keeps_all_documents(spark):
    empty_df = documents(spark, [], "lang string")
    model = kneser_ney.train(empty_df)
    scores = perplexity.score(
        documents(spark, [(1, "a b", "en")], "lang string"), model, passes=1
    )
    assert collect_row_counts(
        perplexity.apply_perplexity_threshold(scores), "perplexity", "kept"
    ) == {(None, True): 1}
    assert perplexity.score(empty_df, model, passes=1).count() == 0


def test_does_not_emit_one_row_per_ngram(spark, monkeypatch):
    text = generate_text(1, 20_000, vocabulary=9)
    docs = documents(spark, [(0, text, "en"), (None, text, "en")], "lang string")
    map_in_arrow = type(docs).mapInArrow
    row_counts = []

    def map_in_arrow_spy(df, *args):
        mapped_df = map_in_arrow(df, *args)
        row_counts.append(mapped_df.count())
        return mapped_df

    monkeypatch.setattr(type(docs), "mapInArrow", map_in_arrow_spy)
    scores = perplexity.score(
        docs, kneser_ney.train(docs, order=2), head_grams=0, passes=1
    )
    assert max(row_counts) < 1000
    expected = ReferenceKneserNeyModel(
        [text, text], 2, kneser_ney.MIN_COUNT
    ).perplexity(text)
    actual = {row.doc.doc_id: row.perplexity for row in scores.collect()}
    assert actual == pytest.approx({0: expected, None: expected})


def test_scoring_does_not_fan_out_documents_per_model_shard(spark, monkeypatch):
    rows = [(n, generate_text(n, 40, vocabulary=30), "en") for n in range(400)]
    docs = documents(spark, rows + rows[:3], "lang string").coalesce(2)
    model = kneser_ney.train(docs, order=2)
    map_in_arrow = type(docs).mapInArrow
    row_counts = []

    def map_in_arrow_spy(df, *args):
        mapped_df = map_in_arrow(df, *args)
        row_counts.append(mapped_df.count())
        return mapped_df

    monkeypatch.setattr(type(docs), "mapInArrow", map_in_arrow_spy)
    monkeypatch.setattr(perplexity, "shards_for", lambda *_: 10)
    scores = perplexity.score(docs, model, head_grams=0, passes=1)
    assert max(row_counts) == len(rows)
    ref_model = ReferenceKneserNeyModel(
        [text for _, text, _ in rows + rows[:3]], 2, kneser_ney.MIN_COUNT
    )
    actual = {row.doc.doc_id: row.perplexity for row in scores.collect()}
    assert actual == pytest.approx(
        {n: ref_model.perplexity(text) for n, text, _ in rows}
    )
