"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory of the input tables. All but the last
preserve their input columns. Every stage accepts null ids and duplicate rows, and returns no rows
for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.line_dedup import drop_boilerplate
from tillhouse.llm.packing import pack_pieces
from tillhouse.llm.quality_rules import drop_low_quality
from tillhouse.llm.queries import learnt_block_list, read_table, token_pieces
from tillhouse.scratch import materialize, materialize_result, scratch_scope
from tillhouse.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts.

    Per-language block lists of abusive words are learnt from ``labels``. Without that table, only
    the English list applies.
    """
    return drop_low_quality(docs, block_list=learnt_block_list(spark, docs, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, drop documents left blank, and recompute ``n_chars``.

    Syndicated articles are left intact so that the next stage can deduplicate them to one copy.
    Null and empty texts pass through unchanged.
    """
    cleaned_df = drop_boilerplate(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked by a Jaccard similarity of at least 0.8 on five-word shingles. Duplicate
    rows are reduced to one. Texts without words never match and are all kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its pieces, with their token ``ids``, into training sequences.

    A null or empty text yields only the end-of-text token. Use ``assemble_sequences`` to
    concatenate the pieces for training.
    """
    packed_df = pack_pieces(token_pieces(docs)).withColumn("ids_crc32", F.crc32("ids"))
    return packed_df.select(
        "doc.doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_scope(spark):
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder of the documents, benchmark and labels tables"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)
