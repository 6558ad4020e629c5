import random
from array import array
from collections import Counter
from functools import cache
from itertools import accumulate, groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import documents, make_edge_case_rows, generate_text
from tillhouse.llm import packing
from tillhouse.llm.queries import TOKENIZER
from tillhouse.llm.tokens import Encoder, tokenize_and_chunk


@cache
def fewest_sequences(lengths, remaining_capacities=(), capacity=30):
    if not lengths:
        return len(remaining_capacities)
    candidates = [(*remaining_capacities, capacity - lengths[0])] + [
        (
            *remaining_capacities[:i],
            remaining - lengths[0],
            *remaining_capacities[i + 1 :],
        )
        for i, remaining in enumerate(remaining_capacities)
        if remaining >= lengths[0]
    ]
    return min(
        fewest_sequences(lengths[1:], tuple(sorted(candidate)))
        for candidate in candidates
    )


def expand_patterns(patterns):
    return [
        list(Counter(dict(runs)).elements())
        for count, runs in patterns
        for _ in range(count)
    ]


def test_dominance_reduction_preserves_optimality():
    rng, fixed_sizes = random.Random(0), set()
    for _ in range(1500):
        min_length, count = rng.randint(1, 10), rng.randint(1, 9)
        lengths = sorted(
            (rng.randint(min_length, 22) for _ in range(count)), reverse=True
        )
        patterns, remaining_counts = packing.reduce_by_dominance(Counter(lengths), 30)
        fixed_sequences, remaining_lengths = expand_patterns(patterns), sorted(
            Counter(remaining_counts).elements(), reverse=True
        )
        assert sorted(sum(fixed_sequences, remaining_lengths), reverse=True) == lengths
        assert all(sum(sequence) <= 30 for sequence in fixed_sequences)
        assert len(fixed_sequences) + fewest_sequences(
            tuple(remaining_lengths)
        ) == fewest_sequences(tuple(lengths))
        fixed_sizes.update(map(len, fixed_sequences))
    assert fixed_sizes == {1, 2, 3}


@given(st.lists(st.integers(1, 20), max_size=80))
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 20), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    packed = expand_patterns(packing.best_fit_decreasing(Counter(lengths), 20))
    assert sorted(map(sum, packed)) == sorted(loads)
    assert sorted(sum(packed, [])) == sorted(lengths)


@cache
def encoders():
    encoder = Encoder(TOKENIZER, wordwise=True)
    return encoder, Tokenizer.from_str(encoder.definition)


@settings(deadline=None)
@given(
    st.lists(st.text() | st.text(" \t\n\x1c\x85\xa0'sΣJ\u030c\u0301.,1"), max_size=4)
)
def test_word_cache_does_not_change_token_ids(texts):
    encoder, reference_tokenizer = encoders()
    texts = [*texts, "a<|endoftext|> <|Endoftext|> It's. A.'s Ok.,"]
    ids, offsets = encoder.encode(pa.array(["sliced off", *texts])[1:])
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@pytest.mark.parametrize(
    ("name", "wordwise"), [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_sequences_contain_every_piece_exactly_once_without_gaps(
    spark, as_if_large, name, wordwise
):
    rows = [(n, generate_text(n, n % 40)) for n in range(150)] + make_edge_case_rows()
    encoder = Encoder(name, wordwise=wordwise)
    packed_df = packing.pack_pieces(
        tokenize_and_chunk(documents(spark, rows), encoder, 128, 1), 128
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    actual = Counter()
    sorted_pieces = packed_df.drop("ids").orderBy("sequence_id", "offset").collect()
    for sequence_id, group in groupby(sorted_pieces, lambda row: row.sequence_id):
        pieces, ids = list(group), array("I", sequences[sequence_id])
        offsets = list(accumulate((piece.length for piece in pieces), initial=0))
        assert [piece.offset for piece in pieces] + [len(ids)] == offsets and len(
            ids
        ) <= 128
        actual.update(
            (p.doc.doc_id, p.piece, p.start, *ids[p.offset :][: p.length])
            for p in pieces
        )

    expected = Counter()
    reference_tokenizer = Tokenizer.from_str(encoder.definition)
    for doc_id, text in rows:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 128)):
            expected[doc_id, piece, start, *ids[start : start + 128]] += 1
    assert actual == expected
    assert len(sequences) <= sum(map(len, sequences.values())) / 4 / 128 + 4


def test_multi_pass_packing_matches_single_pass_with_smaller_shuffles(
    spark, monkeypatch
):
    pieces_df = spark.range(600).selectExpr(
        "id AS doc", "0 AS piece", "id * 7 % 50 + 1 AS length"
    )
    single_pass_rows = sorted(packing.pack_pieces(pieces_df, 50).collect())
    number_rows = packing.number_rows
    token_counts = []

    def spy_number_rows(df, *args, **kwargs):
        token_counts.append(sum(row.length for row in df.collect()))
        return number_rows(df, *args, **kwargs)

    monkeypatch.setattr(packing, "number_rows", spy_number_rows)
    monkeypatch.setattr("tillhouse.llm.corpus.PASS_ITEMS", 1)
    assert sorted(packing.pack_pieces(pieces_df, 50).collect()) == single_pass_rows
    assert max(token_counts) < sum(token_counts) / 3


def test_empty_input_returns_no_pieces(spark):
    pieces_df = tokenize_and_chunk(documents(spark, []), Encoder(TOKENIZER), 128, 1)
    assert packing.pack_pieces(pieces_df).count() == 0


def test_rejects_piece_exceeding_sequence_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack_pieces(spark.range(8, 10).toDF("length"), capacity=8, order=())
