"""An exact Jaccard self-join on word shingles using vertical partitioning (Rong et al., 2017).

The global shingle order is partitioned into fragments. The overlap of two documents is counted in
each fragment separately, and the partial overlaps are summed per pair.

Partitioning also drives candidate generation. If there are more fragments than two similar sets can
have differences, some of their segments must be identical, so only documents sharing a segment
signature can match. A signature's posting list may be huge, so it is never expanded into all pairs:

1. Identical sets are deduplicated into one node.
2. Each node is compared with the hubs of its lists, which connects most clusters at linear cost.
3. Remaining cross-component pairs are filtered in bounded-size tiles, using a bound with no false
   negatives. Pairs that pass are verified exactly.
"""

from collections.abc import Iterable, Iterator
from contextvars import copy_context
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    slice_by_weight,
    concat_ranges,
    get_bytes_and_offsets,
    find_run_starts,
    rebatch_by_key,
)
from tillhouse.llm.components import connected_components
from tillhouse.llm.corpus import (
    broadcast_if_small,
    doc_key,
    select_keyed_texts,
    one_by_one,
    choose_num_passes,
    temp_column_name,
    workspace,
)
from tillhouse.llm.shingle_sets import (
    LEVELS,
    SIGNATURE_PARTS,
    Similarity,
    cut_segments,
    describe_sets,
)
from tillhouse.scratch import (
    materialize,
    materialize_result,
    materialize_with_metrics,
    scratch_scope,
)

FRAGMENTS = 8
TILE_NODES = 1024

_HUBS_PER_NODE = 2
_PAIR_BATCH_SIZE = 1 << 15
_SIGNATURE_SCHEMA = ", ".join(f"{name}: array<bigint>" for name in SIGNATURE_PARTS)


def similarity_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    fragments: int = FRAGMENTS,
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Return the ``doc`` key, ``n_shingles`` and canonical document (``first``) per input row.

    ``first`` is the key with the smallest id in the document's connected component, including
    itself. Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than the
    shingle width has one shingle. Null or blank text has none and matches nothing. Texts are never
    truncated. Null ids sort last, ties are broken by text hash, and duplicate rows get the same
    result. Empty input returns no rows. ``fragments`` and ``tile_nodes`` do not affect the result.
    """
    with workspace(docs.sparkSession):
        join = _SimilarityJoin(docs, similarity, fragments)
        hub_edges = join.links_among(join.hub_pairs())
        cross_edges = join.links_among(
            join.open_pairs(connected_components(hub_edges), tile_nodes)
        )
        labelled = join.members.join(
            connected_components(hub_edges.union(cross_edges)), "node", "left"
        )
        labelled = materialize(
            labelled.withColumn("component", F.coalesce("component", "node"))
        )
        min_doc = F.min(F.struct(F.isnull("doc.doc_id"), "doc"))["doc"]
        canonical_keys = labelled.groupBy("component").agg(min_doc.alias("first"))
        result = labelled.join(materialize(canonical_keys), "component")
        return materialize_result(
            result.select("doc", F.col("size").alias("n_shingles"), "first")
        )


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    fragments: int = FRAGMENTS,
    tile_nodes: int = TILE_NODES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets (``a``, ``b``, ``jaccard``) and a doc-to-node map.

    Edge cases are handled as in ``similarity_components``. Unlike that function, the output can
    grow quadratically with the size of a near-duplicate cluster.
    """
    with workspace(docs.sparkSession):
        join = _SimilarityJoin(docs, similarity, fragments)
        singleton_labels = join.nodes.select("node", F.col("node").alias("component"))
        edges = join.links_among(join.open_pairs(singleton_labels, tile_nodes))
        return materialize_result(edges), materialize_result(
            join.members.select("doc", "node")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each near-duplicate cluster."""
    key_col = temp_column_name()
    count_col = temp_column_name()
    row_col = temp_column_name()
    canonical_keys = (
        similarity_components(docs, similarity)
        .filter("doc = first")
        .groupBy("doc")
        .count()
    )
    canonical_keys = materialize_result(canonical_keys).toDF(key_col, count_col)

    def filter_by_keys(keys: DataFrame) -> DataFrame:
        return docs.join(
            broadcast_if_small(keys), doc_key() == F.col(key_col), "left_semi"
        )

    duplicates = filter_by_keys(canonical_keys.filter(F.col(count_col) > 1)).groupBy(
        doc_key()
    )
    deduplicated = duplicates.agg(F.any_value(F.struct("*")).alias(row_col)).select(
        f"{row_col}.*"
    )
    return filter_by_keys(canonical_keys.filter(F.col(count_col) == 1)).union(
        deduplicated
    )


class _SimilarityJoin:
    """The materialized tables and processing stages of a similarity join.

    Aggregates are materialized before being joined back to their rows, because Spark can split a
    skewed join key only if neither side ends in an aggregation.

    Signatures and segments are about as large as the texts. To limit disk usage they are shuffled
    in ``passes`` parts, one on disk at a time, and signatures are deleted before building segments.
    """

    def __init__(self, docs: DataFrame, similarity: Similarity, fragments: int) -> None:
        self.similarity = similarity
        texts = select_keyed_texts(docs)
        sets = texts.mapInArrow(
            partial(describe_sets, similarity=similarity),
            "doc struct<doc_id: bigint, digest: bigint>, size bigint, content binary, "
            f"parity binary, signatures struct<{_SIGNATURE_SCHEMA}>",
        )
        sets = sets.withColumn("row", F.monotonically_increasing_id())
        materialize_in_outer_scope = partial(copy_context().run, materialize)
        with scratch_scope(docs.sparkSession):
            sets, metrics = materialize_with_metrics(sets, shingles=F.sum("size"))
            self.passes = min(fragments, choose_num_passes(metrics["shingles"] or 0))
            distinct_sets = (
                sets.filter("size > 0")
                .groupBy("content")
                .agg(F.min("row").alias("node"))
            )
            self.members = materialize_in_outer_scope(
                sets.join(materialize(distinct_sets), "content", "left").select(
                    "doc", "size", "row", F.coalesce("node", "row").alias("node")
                )
            )
            self.lists = materialize_in_outer_scope(self._lists(sets))
            indexed_rows = self.lists.select(F.col("node").alias("row")).distinct()
            self.nodes = materialize_in_outer_scope(
                sets.join(indexed_rows, "row").select(
                    F.col("row").alias("node"), "doc", "size", "parity"
                )
            )
        candidate_texts = texts.join(
            broadcast_if_small(self.nodes.select("doc", "node")), "doc"
        )
        self.segments = materialize(
            candidate_texts.select("node", "text")
            .distinct()
            .mapInArrow(
                partial(cut_segments, width=similarity.width, fragments=fragments),
                "node bigint, fragment bigint, shingles array<bigint>",
            )
        )

    def _lists(self, sets: DataFrame) -> DataFrame:
        """Build a posting list for each shared ``signature``, with each node's hub ``weight``.

        Similar nodes share more than ``similarity.spare(level)`` signatures, so each node can be
        pruned from that many of its longest lists. This removes signatures that unrelated
        documents share because of a common passage.
        """
        num_passes = min(self.passes, len(SIGNATURE_PARTS))
        duplicates = broadcast_if_small(
            self.members.filter("row <> node").select("row").toDF("node")
        )

        def find_shared_postings(pass_index: int) -> DataFrame:
            signatures = F.concat(
                *(
                    f"signatures.{name}"
                    for name in SIGNATURE_PARTS[pass_index::num_passes]
                )
            )
            exploded = sets.select("row", F.explode(signatures)).toDF(
                "node", "signature"
            )
            shared = materialize(
                exploded.groupBy("signature").count().filter("count > 1")
            )
            deduplicated = exploded.join(duplicates, "node", "left_anti")
            return deduplicated.join(shared.hint("shuffle_hash"), "signature")

        postings = one_by_one(map(find_shared_postings, range(num_passes)))
        postings = postings.withColumn(
            "level", F.pmod("signature", F.lit(LEVELS)).cast("int")
        )
        rank_window = Window.partitionBy("node", "level").orderBy(
            F.desc("count"), "signature"
        )
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = postings.withColumns(
            {
                "rank": F.row_number().over(rank_window),
                "reach": F.sum("count").over(full_window),
            }
        )
        num_to_prune = F.lit([self.similarity.spare(level) for level in range(LEVELS)])[
            F.col("level")
        ]
        weight = F.col("reach") * 4096 + F.pmod(F.hash("node"), F.lit(4096))
        retained = ranked.filter(F.col("rank") > num_to_prune)
        return retained.select("signature", "node", weight.alias("weight"))

    def hub_pairs(self) -> DataFrame:
        """Pair each node with the most frequent hubs across its posting lists."""
        hubs = self.lists.groupBy("signature").agg(
            F.max_by("node", "weight").alias("hub")
        )
        postings_with_hub = self.lists.join(materialize(hubs), "signature")
        grouped = postings_with_hub.filter("node <> hub").groupBy("node", "hub")
        rank = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("count"), "hub")
        )
        top_hubs = (
            grouped.count()
            .withColumn("rank", rank)
            .filter(F.col("rank") <= _HUBS_PER_NODE)
        )
        return top_hubs.select("node", "hub")

    def open_pairs(self, labels: DataFrame, tile_nodes: int) -> DataFrame:
        """Return candidate pairs that share a posting list but belong to different components.

        Each list's nodes are hash-partitioned into blocks, with those outside its largest component
        first. A tile is a pair of blocks. Tiles entirely within the largest component are skipped.
        """
        postings = self.lists.join(broadcast_if_small(labels), "node", "left")
        postings = postings.withColumn("component", F.coalesce("component", "node"))
        multi_component_lists = materialize(
            postings.groupBy("signature", "component")
            .count()
            .groupBy("signature")
            .agg(
                F.max(F.struct("count", "component")).alias("main"),
                F.sum("count").alias("all"),
            )
            .filter("all > main.count")
        )
        num_other_blocks = F.ceil((F.col("all") - F.col("main.count")) / tile_nodes)
        num_main_blocks = F.ceil(F.col("main.count") / tile_nodes)
        in_main = F.col("component") == F.col("main.component")
        node_hash = F.xxhash64("node")
        block = F.when(
            in_main, num_other_blocks + F.pmod(node_hash, num_main_blocks)
        ).otherwise(F.pmod(node_hash, num_other_blocks))
        num_partners = F.when(in_main, num_other_blocks).otherwise(
            num_other_blocks + num_main_blocks
        )
        bucketed = (
            postings.join(multi_component_lists, "signature")
            .join(self.nodes, "node")
            .withColumn("block", block)
        )
        tile = F.shiftleft(F.least("block", "partner"), 32) + F.greatest(
            "block", "partner"
        )
        tiled = bucketed.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
        )
        tiled = tiled.withColumn("tile", tile).select(
            "signature",
            "tile",
            "block",
            "partner",
            "node",
            "component",
            "size",
            "parity",
        )
        return (
            tiled.repartition("signature", "tile")
            .sortWithinPartitions("signature", "tile", "block")
            .mapInArrow(
                partial(_filter_candidate_pairs, similarity=self.similarity),
                "a bigint, b bigint",
            )
        )

    def links_among(self, pairs: DataFrame) -> DataFrame:
        """Sum per-fragment overlaps and return the pairs that meet the Jaccard threshold."""
        node_cols = pairs.columns
        pairs = pairs.select(
            F.least(*node_cols).alias("a"), F.greatest(*node_cols).alias("b")
        ).distinct()
        pairs = materialize(pairs)

        def compute_overlaps(pass_index: int) -> DataFrame:
            segments = self.segments.filter(
                F.col("fragment") % self.passes == pass_index
            )
            return (
                pairs.join(segments.toDF("a", "fragment", "ours"), "a")
                .join(segments.toDF("b", "fragment", "theirs"), ["b", "fragment"])
                .select(
                    "a",
                    "b",
                    F.size(F.array_intersect("ours", "theirs")).alias("shared"),
                    (F.size("ours") + F.size("theirs")).alias("total"),
                )
            )

        partial_overlaps = one_by_one(map(compute_overlaps, range(self.passes)))
        overlaps = partial_overlaps.groupBy("a", "b").agg(
            F.sum("shared").alias("shared"),
            F.sum(F.expr("total - shared")).alias("either"),
        )
        numerator, denominator = self.similarity.ratio
        edges = overlaps.filter(
            F.col("shared") * denominator >= F.col("either") * numerator
        )
        return materialize(
            edges.select("a", "b", F.expr("shared / either").alias("jaccard"))
        )


def _filter_candidate_pairs(
    batches: Iterable[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Yield the cross-component pairs in each tile that pass the size and parity filters."""
    for batch in rebatch_by_key(batches, ["signature", "tile"]):
        signature, tile, block, partner, node, component, size = (
            column.to_numpy() for column in batch.drop_columns("parity").columns
        )
        parity = (
            get_bytes_and_offsets(batch["parity"])[0]
            .view(np.uint64)
            .reshape(len(batch), -1)
        )
        tile_end = _find_run_ends(signature, tile)
        block_end = _find_run_ends(signature, tile, block)
        first_partner = np.where(block == partner, np.arange(len(batch)) + 1, block_end)
        num_partners = tile_end - first_partner
        for chunk in slice_by_weight(num_partners, _PAIR_BATCH_SIZE):
            a = np.repeat(np.arange(chunk.start, chunk.stop), num_partners[chunk])
            b = concat_ranges(first_partner[chunk], num_partners[chunk])
            max_diff = similarity.max_difference(size[a] + size[b])
            is_candidate = (component[a] != component[b]) & (
                abs(size[a] - size[b]) <= max_diff
            )
            a, b = a[is_candidate], b[is_candidate]
            hamming_distance = np.bitwise_count(parity[a] ^ parity[b]).sum(
                axis=1, dtype=np.int64
            )
            within_bound = hamming_distance <= max_diff[is_candidate]
            yield pa.record_batch(
                [node[a[within_bound]], node[b[within_bound]]], ["a", "b"]
            )


def _find_run_ends(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the exclusive end index of its run of consecutive equal rows."""
    bounds = np.append(find_run_starts(*columns), len(columns[0]))
    return np.repeat(bounds[1:], np.diff(bounds))
