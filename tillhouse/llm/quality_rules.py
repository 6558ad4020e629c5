"""Heuristic quality rules, with failures recorded as a bitmask per document.

Scanning the text is the expensive step, so it is done once: ``compute_quality_metrics`` stores each
document's metrics and one bit per failed rule. A policy is a mask over those bits, so any rule or
policy can be evaluated from the metrics table alone. Everything runs in the JVM.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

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

# Failure condition for each rule. A rule's index is its bit position, so add new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "n_dup_lines >= 3 AND 100 * n_dup_lines > 30 * n_lines",
    "few_real_words": "100 * n_letterless_words > 20 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "abusive": "n_blocked_words >= 2 AND 1000 * n_blocked_words >= 2 * n_words",
}

# English insults, blocked by default in texts of any language.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)

# A word is added to the block list if, among the labelled texts that contain it, the toxic ones
# reach both this count and this percentage.
MIN_TOXIC_TEXTS = 3
MIN_TOXIC_PERCENT = 90

_PHRASE_WORDS = 3


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document that fails any of them is rejected."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in set(self.rules))

    def rejects(self) -> Column:
        return F.col("failures").bitwiseAND(self.mask) != 0


BASE_POLICY = Policy(1, ("too_short", "repeated_phrases"))
PROSE_POLICY = Policy(2, tuple(rule for rule in RULES if rule != "abusive"))
CURRENT_POLICY = Policy(3, tuple(RULES))


def learn_block_list(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``lang`` and lowercase ``word`` pairs that indicate documents labelled ``toxic``.

    Duplicate texts count once, and are toxic if any of their labels is. Documents without a
    language form one group. Languages with too few toxic texts produce no entries.
    """
    is_toxic = F.max(F.col("toxic").cast("boolean")).alias("toxic")
    with workspace(docs.sparkSession):
        toxicity_labels = materialize(
            labels.filter("toxic IS NOT NULL").groupBy("doc_id").agg(is_toxic)
        )
        return materialize_result(
            docs.select("doc_id", _language(docs), "text")
            .join(broadcast_if_small(toxicity_labels), "doc_id")
            .groupBy("lang", "text")
            .agg(is_toxic)
            .select(
                "lang",
                "toxic",
                F.explode(F.array_distinct(_extract_alphabetic_tokens())).alias("word"),
            )
            .groupBy("lang", "word")
            .agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("texts"))
            .filter(
                f"toxic >= {MIN_TOXIC_TEXTS} AND 100 * toxic >= {MIN_TOXIC_PERCENT} * texts"
            )
            .select("lang", "word")
        )


def compute_quality_metrics(
    docs: DataFrame,
    blocked_words: Sequence[str] = INSULTS,
    block_list: DataFrame | None = None,
) -> DataFrame:
    """Materialize the ``doc`` key, quality metrics and ``failures`` bitmask of each input row.

    Words are split on ASCII whitespace and lines on line feeds. A null or empty text has all-zero
    metrics and fails ``too_short``. Texts are never truncated. Rows are evaluated independently, so
    null and duplicate ids do not affect the result. Empty input returns no rows.

    ``blocked_words`` apply to every text; each ``word`` in ``block_list`` only to its ``lang``.
    """
    words = F.regexp_extract_all("text", F.lit(r"\S+"), 0)
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    texts = select_keyed_texts(docs, _language(docs))
    tokenized_df = texts.withColumns({"words": words, "lines": lines})
    blocked_pattern = "|".join(map(re.escape, blocked_words)) or "(?!)"
    padded_text = F.concat(F.lit(" "), "text")
    metric_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(F.col("words"), _count_words_in_repeated_phrases),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_letterless_words": F.regexp_count(
            padded_text, F.lit(r"\s[^\s\p{L}]++(?!\S)")
        ),
        "n_blocked_words": F.regexp_count(
            padded_text, F.lit(rf"\P{{L}}(?iu:{blocked_pattern})(?!\p{{L}})")
        ),
    }
    metric_columns = (
        expr.cast("long").alias(name) for name, expr in metric_exprs.items()
    )
    metrics_df = tokenized_df.select("doc", "lang", *metric_columns)
    if block_list is not None:
        extra_words = block_list.filter(
            ~F.col("word").rlike(f"^(?iu:{blocked_pattern})$")
        )
        metrics_df = metrics_df.join(
            _count_blocked_words(texts, extra_words), ["doc", "lang"], "left"
        )
        total_blocked = F.col("n_blocked_words") + F.zeroifnull("n_listed")
        metrics_df = metrics_df.withColumn("n_blocked_words", total_blocked)
    failure_bits = (
        F.expr(condition).cast("long") * (1 << bit)
        for bit, condition in enumerate(RULES.values())
    )
    return materialize_result(
        metrics_df.select("doc", *metric_exprs).withColumn(
            "failures", sum(failure_bits)
        )
    )


def apply_policy(metrics_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it to the metrics."""
    return metrics_df.withColumns(
        {"kept": ~policy.rejects(), "policy_version": F.lit(policy.version)}
    )


def drop_low_quality(
    docs: DataFrame,
    policy: Policy = CURRENT_POLICY,
    block_list: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``policy``, preserving all columns."""
    return exclude_docs(
        docs,
        compute_quality_metrics(docs, block_list=block_list).filter(policy.rejects()),
    )


def compute_rule_ablations(
    metrics_df: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Compute each rule's marginal effect on ``policy``. Empty input returns no rows.

    For each ``rule``, reports whether it is ``enforced``, how many documents ``failed`` it, and how
    many documents and words change outcome if only this rule is toggled. ``always_with`` is the
    bitmask of the other rules that fail whenever it does, and so make it redundant.
    """
    failure_counts = metrics_df.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = [
        F.struct(F.lit(rule).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
        for bit, rule in enumerate(RULES)
    ]
    fails_rule = F.col("failures").bitwiseAND(F.col("bit")) != 0
    other_failures = F.col("failures").bitwiseAND(F.bitwise_not("bit"))
    flips_outcome = fails_rule & (other_failures.bitwiseAND(policy.mask) == 0)
    return (
        failure_counts.select("*", F.inline(F.array(*rules)))
        .groupBy("rule", "bit", F.col("rule").isin(*policy.rules).alias("enforced"))
        .agg(
            F.sum(fails_rule.cast("long") * F.col("documents")).alias("failed"),
            F.sum(flips_outcome.cast("long") * F.col("documents")).alias(
                "flipped_documents"
            ),
            F.sum(flips_outcome.cast("long") * F.col("words")).alias("flipped_words"),
            F.bit_and(F.when(fails_rule, other_failures)).alias("always_with"),
        )
    )


def _language(docs: DataFrame) -> Column:
    return (text_or_empty("lang") if "lang" in docs.columns else F.lit("")).alias(
        "lang"
    )


def _extract_alphabetic_tokens() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)


def _count_blocked_words(texts: DataFrame, block_list: DataFrame) -> DataFrame:
    """Count ``block_list`` matches as ``n_listed`` for each ``doc`` and ``lang`` that has any."""
    words = texts.select(
        "doc", "lang", F.posexplode(_extract_alphabetic_tokens()).alias("at", "word")
    )
    matches = words.join(broadcast_if_small(block_list), ["lang", "word"], "left_semi")
    return matches.groupBy("doc", "lang").agg(F.count_distinct("at").alias("n_listed"))


def _count_words_in_repeated_phrases(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once in the text.

    Sorting makes duplicate trigrams adjacent, which avoids quadratic time on long texts.
    """

    def build_phrase(start: Column) -> Column:
        phrase = F.concat_ws(
            " ", *(words[start + offset] for offset in range(_PHRASE_WORDS))
        )
        return F.struct(phrase.alias("phrase"), start.alias("at"))

    def find_duplicate_starts(sorted_phrases: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_phrase, next_phrase = (
                F.get(sorted_phrases, index + offset)["phrase"] for offset in (-1, 1)
            )
            return (entry["phrase"] == prev_phrase) | (entry["phrase"] == next_phrase)

        return F.filter(sorted_phrases, is_duplicate)["at"]

    phrases = F.transform(index_range(F.size(words) - _PHRASE_WORDS + 1), build_phrase)
    starts = let(F.sort_array(phrases), find_duplicate_starts)
    covered_positions = F.transform(
        starts, lambda start: F.sequence(start, start + _PHRASE_WORDS - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))
