from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
)
from tillhouse.llm.flow import Transfer, plan_transfers
from tillhouse.llm.resharding import Layout, reshard


@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(0, 70), st.sampled_from("abc")))
)
def test_transfer_plan_minimizes_total_and_cross_zone_bytes(shards):
    sizes, capacities, zones = (
        {n: shard[k] for n, shard in enumerate(shards)} for k in range(3)
    )
    if sum(sizes.values()) > sum(capacities.values()):
        with pytest.raises(ValueError, match="do not fit"):
            plan_transfers(sizes, capacities, zones)
        return
    transfers = plan_transfers(sizes, capacities, zones)
    for n in sizes:
        assert sum(t.size for t in transfers if t.source == n) == sizes[n]
        assert sum(t.size for t in transfers if t.target == n) <= capacities[n]
    excess = {n: sizes[n] - capacities[n] for n in sizes}
    excess_by_zone = [
        sum(excess[n] for n in sizes if zones[n] == zone) for zone in "abc"
    ]
    moves = [t for t in transfers if t.source != t.target]
    assert sum(t.size for t in moves) == sum(
        max(0, n_bytes) for n_bytes in excess.values()
    )
    cross_zone_bytes = sum(t.size for t in moves if zones[t.source] != zones[t.target])
    assert cross_zone_bytes == sum(max(0, n_bytes) for n_bytes in excess_by_zone)


def test_only_files_that_lose_rows_are_rewritten(spark, tmp_path):
    (source := tmp_path / "old corpus").mkdir()
    for name, ids in {
        "a[1]": range(10),
        "b +é": range(10, 35),
        "c": range(35, 40),
    }.items():
        table = pa.table({"doc_id": ids, "text": ["x" * 84] * len(ids)})
        pq.write_table(table, source / f"{name}.parquet")
    original_contents = {file: file.read_bytes() for file in source.iterdir()}
    old_layout = Layout.of_table(spark, str(source))
    new_layout, transfers = reshard(spark, old_layout, [1] * 4, f"{tmp_path}/new")

    moves = [transfer for transfer in transfers if transfer.source != transfer.target]
    assert moves == [Transfer(1, 2, 500), Transfer(1, 3, 1000)]
    assert set(old_layout.files) & set(new_layout.files) == {
        old_layout.files[0],
        old_layout.files[2],
    }
    assert {file: file.read_bytes() for file in source.iterdir()} == original_contents
    ordered_ids = [
        record.row.doc_id
        for record in new_layout.read(spark).orderBy("shard", "slot").collect()
    ]
    assert ordered_ids == [*range(20), *range(35, 40), *range(20, 35)]
    assert set(collect_row_counts(new_layout.read(spark), "shard", "slot")) == {
        divmod(n, 10) for n in range(40)
    }

    assert reshard(spark, new_layout, [1] * 4, f"{tmp_path}/same")[0] == new_layout
    assert not Path(tmp_path, "same").exists()
    two_shard_layout, _ = reshard(spark, new_layout, [3, 1], f"{tmp_path}/fewer")
    assert collect_row_counts(two_shard_layout.read(spark), "shard") == {
        (0,): 30,
        (1,): 10,
    }


def test_reshard_preserves_edge_case_rows_and_all_columns(spark, tmp_path, as_if_large):
    rows = [(n, generate_text(n, 400)) for n in range(300)] + make_edge_case_rows()
    docs = documents(spark, rows).withColumnsRenamed(
        {"node": "_metadata", "line": "a.b"}
    )
    docs.write.parquet(f"{tmp_path}/old")
    new_layout, _ = reshard(
        spark, Layout.of_table(spark, f"{tmp_path}/old"), [1] * 5, f"{tmp_path}/new"
    )
    records = new_layout.read(spark).collect()
    assert Counter(tuple(record.row) for record in records) == collect_row_counts(
        docs, "*"
    )
    assert all(
        record.size == len((record.row.text or "").encode()) + 16 for record in records
    )
    sizes = [record.size for record in records]
    for shard in range(5):
        shard_records = [record for record in records if record.shard == shard]
        assert sorted(record.slot for record in shard_records) == list(
            range(len(shard_records))
        )
        assert (
            abs(sum(record.size for record in shard_records) - sum(sizes) / 5)
            < max(sizes) * 0.55
        )


def test_empty_input_produces_no_rows_or_transfers(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/old")
    old_layout = Layout.of_table(spark, f"{tmp_path}/old")
    new_layout, transfers = reshard(spark, old_layout, [1], f"{tmp_path}/new")
    assert (new_layout.read(spark).count(), transfers) == (0, [])
