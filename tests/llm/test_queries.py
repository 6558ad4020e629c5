"""Test the corpus queries on the sample tables using production settings."""

import re
from array import array
from collections import Counter
from hashlib import sha256
from html import unescape
from zlib import crc32

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparison import assert_matches_sql
from tests.llm import test_jaccard_join, test_packing, test_substring_dedup, test_warc
from tests.llm.texts import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
)
from tillhouse.llm import queries, sql
from tillhouse.llm.shingle_sets import Similarity
from tillhouse.scratch import materialize
from tillhouse.sources import files

EXPECTED = {
    queries.quality_verdicts: sql.QUALITY_VERDICTS,
    queries.boilerplate_free_texts: sql.BOILERPLATE_FREE_TEXTS,
    queries.benchmark_contamination: sql.BENCHMARK_CONTAMINATION,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_jvm_only_queries_match_reference_sql(spark, sample, monkeypatch, query):
    original_write, plans = files.write_parquet, []

    def write_parquet_spy(df, /, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df, *args, **kwargs)

    monkeypatch.setattr(files, "write_parquet", write_parquet_spy)
    assert_matches_sql(materialize(query(spark, sample)), sample, EXPECTED[query])
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))


def test_page_texts_extracts_only_article_content(spark, sample):
    expected = Counter()
    for page in pq.read_table(f"{sample}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", " ", block) for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert collect_row_counts(queries.page_texts(spark, sample), "*") == expected


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(small):
    table = pq.read_table(f"{small}/documents.parquet").to_pydict()
    return list(zip(table["doc_id"], table["text"]))


def test_repeated_passages(spark, small, texts):
    assert collect_row_counts(queries.repeated_passages(spark, small), "*") == Counter(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in test_substring_dedup.brute_force_dedup(
            texts, 100
        )
    )


def test_near_copy_components(spark, small, texts):
    expected = test_jaccard_join.brute_force_components(texts, Similarity(3, 0.9))
    assert (
        collect_row_counts(queries.near_copy_components(spark, small), "*") == expected
    )


def test_even_shards(spark, small, texts):
    result = queries.even_shards(spark, small)
    sizes = {doc_id: len(text.encode()) + 16 for doc_id, text in texts}
    assert collect_row_counts(result, "doc_id", "size", "text_crc32") == Counter(
        (doc_id, sizes[doc_id], crc32(text.encode())) for doc_id, text in texts
    )
    shard_sizes = Counter(dict(result.groupBy("shard").sum("size").collect()))
    assert set(shard_sizes) <= set(range(40))
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 40) <= max(sizes.values())
        for shard in range(40)
    )


def test_packed_documents(spark, small, texts):
    expected = Counter()
    for doc_id, text in texts:
        token_ids = array("I", [*test_packing.encoders()[1].encode(text).ids, 1])
        for start in range(0, len(token_ids), 4096):
            expected[doc_id, start, crc32(token_ids[start : start + 4096])] += 1
    result = queries.packed_documents(spark, small)
    assert collect_row_counts(result, "doc_id", "start", "ids_crc32") == expected
    seq_lengths = [
        length for _, length in result.groupBy("sequence_id").sum("length").collect()
    ]
    assert max(seq_lengths) <= 4096 and len(seq_lengths) <= sum(seq_lengths) / 4096 + 2


def test_archived_pages(spark, small):
    pages = pq.read_table(f"{small}/pages.parquet").to_pylist()
    assert collect_row_counts(
        queries.archived_pages(spark, small), "page_id", "payload_digest"
    ) == Counter(
        (page["page_id"], test_warc.digest(page["html"].encode())) for page in pages
    )


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(1, generate_text(77, 20))], "item_id long, text string"
    )
    benchmark_df.coalesce(1).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, folder):
    rows = [(n, f"{generate_text(n, 90)}\nAll rights reserved.") for n in range(10)]
    rows += [
        (20, "too short"),
        (21, replace_random_words(generate_text(3, 90), 0, 1)),
        (22, f"{generate_text(22, 200)} {generate_text(77, 20)}"),
    ]
    rows = [(doc_id, text, f"site{doc_id}", len(text)) for doc_id, text in rows]
    docs = documents(spark, rows, "source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    expected_df = queries.token_pieces(
        documents(spark, [(n, generate_text(n, 90)) for n in range(10)])
    )
    packed_df = corpus_pipeline.run(spark, folder)
    assert collect_row_counts(packed_df, "doc_id", "ids") == collect_row_counts(
        expected_df, "doc.doc_id", "ids"
    )
    stripped_df = corpus_pipeline.remove_boilerplate(spark, docs, folder)
    assert stripped_df.where("n_chars <> length(text)").isEmpty()


def test_pipeline_keeps_one_copy_of_article_duplicated_across_all_sources(
    spark, folder
):
    rows = [
        (n, f"{generate_text(1, 60)}\n{generate_text(2, 60)}", f"site{n}")
        for n in range(5, 20)
    ]
    documents(spark, rows, "source string").write.parquet(f"{folder}/documents.parquet")
    assert collect_row_counts(corpus_pipeline.run(spark, folder), "doc_id") == {(5,): 1}


@pytest.mark.parametrize(("place", "rows_left"), [(0, 7), (1, 12), (2, 11), (3, 12)])
def test_filter_stages_handle_edge_cases_and_preserve_columns(
    spark, folder, place, rows_left
):
    rows = [(*row, None, None) for row in make_edge_case_rows()]
    docs = documents(spark, rows, "source string, n_chars int")
    result = corpus_pipeline.STAGES[place][1](spark, docs, folder)
    assert result.dtypes == docs.dtypes
    assert collect_row_counts(result, "doc", "removed") == {
        ("theirs", "theirs"): rows_left
    }


def test_pipeline_handles_empty_input(spark, folder):
    documents(spark, [], "source string").write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
