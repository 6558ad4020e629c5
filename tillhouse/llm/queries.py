"""Queries that run the operators with production settings on a folder of ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    decontamination,
    html_extraction,
    jaccard_join,
    kneser_ney,
    line_dedup,
    packing,
    perplexity,
    quality_rules,
    resharding,
    substring_dedup,
    tokens,
    warc,
)
from tillhouse.llm.corpus import text_or_empty
from tillhouse.llm.shingle_sets import Similarity
from tillhouse.scratch import create_scratch_dir
from tillhouse.sources import files

SHARDS = 40
TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return substring deduplication statistics and a hash of the remaining text per document."""
    result = substring_dedup.remove_duplicate_substrings(
        read_table(spark, folder, "documents")
    )
    return result.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Reshard ``documents`` into shards of equal byte size and return each row's assignment."""
    old_layout = resharding.Layout.of_table(spark, f"{folder}/documents.parquet")
    new_layout, _ = resharding.reshard(
        spark, old_layout, [1] * SHARDS, f"{create_scratch_dir(spark, 'shards')}/moved"
    )
    return new_layout.read(spark).select(
        "row.doc_id",
        "size",
        F.crc32(text_or_empty("row.text").cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    docs = read_table(spark, folder, "documents")
    result = jaccard_join.similarity_components(
        docs, Similarity(width=3, threshold=0.9)
    )
    return result.select(
        "doc.doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = html_extraction.extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report the benchmark items contained in each document."""
    docs = read_table(spark, folder, "documents")
    matches = decontamination.find_contamination(
        docs, read_table(spark, folder, "benchmark")
    )
    return decontamination.contamination_report(docs, matches)


def boilerplate_free_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources from each document."""
    return line_dedup.strip_boilerplate(read_table(spark, folder, "documents"))


def perplexity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model on trusted documents and return each document's perplexity and ``kept`` flag."""
    docs = read_table(spark, folder, "documents")
    trusted_docs = perplexity.filter_trusted_documents(
        docs, read_table(spark, folder, "labels")
    )
    result = perplexity.apply_perplexity_threshold(
        perplexity.score(docs, kneser_ney.train(trusted_docs))
    )
    return result.select(
        "doc.doc_id", "lang", "n_tokens", "perplexity", "threshold", "kept"
    )


def token_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` into chunks of token ids that each fit in a training sequence."""
    encoder = tokens.Encoder(TOKENIZER, wordwise=True)
    return tokens.tokenize_and_chunk(docs, encoder, packing.SEQUENCE_TOKENS, END_ID)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into sequences and return each chunk's position and token checksum."""
    chunks = token_pieces(read_table(spark, folder, "documents"))
    packed_df = packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return packed_df.select(
        "doc.doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and build a page index."""
    archive_dir = create_scratch_dir(spark, "archives")
    warc.archive_pages(read_table(spark, folder, "pages"), archive_dir)
    return warc.build_page_index(warc.read_chunks(spark, archive_dir))


def learnt_block_list(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame | None:
    """Learn a per-language block list from ``docs``, or return None if ``labels`` is missing."""
    if not files.exists(spark, f"{folder}/labels.parquet"):
        return None
    return quality_rules.learn_block_list(docs, read_table(spark, folder, "labels"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, failed rules and ``kept`` flag under the current policy."""
    docs = read_table(spark, folder, "documents")
    metrics_df = quality_rules.compute_quality_metrics(
        docs, block_list=learnt_block_list(spark, docs, folder)
    )
    return quality_rules.apply_policy(metrics_df).select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality_rules.BASE_POLICY.rejects().alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )
