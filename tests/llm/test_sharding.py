import re
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    to_sorted_tuples,
    random_text,
    collect_records,
    create_df,
    with_conflicting_columns,
)
from tillwise.llm import jobs, sharding
from tillwise.llm.sharding import assign_shards, write_shards


def group_by_shard(records: list[dict]) -> dict[int, list[dict]]:
    """Group records by shard in slot order, asserting that each shard's slots are contiguous from 0."""
    shards = defaultdict(list)
    for row in sorted(records, key=lambda row: (row["shard"], row["slot"])):
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    return shards


def assert_balanced(records: list[dict], num_shards: int, tolerance: float) -> None:
    target_size = sum(row["size"] for row in records) / num_shards
    max_row_size = max(row["size"] for row in records)
    for boundary in range(1, num_shards + 1):
        cumulative_size = sum(row["size"] for row in records if row["shard"] < boundary)
        assert (
            abs(cumulative_size - boundary * target_size)
            <= max(tolerance * target_size, max_row_size / 2) + 1e-6
        )


@pytest.mark.parametrize("tolerance", [0, 0.02])
def test_balances_shard_bytes_when_a_third_of_rows_are_duplicates(
    spark, monkeypatch, tolerance
):
    monkeypatch.setattr(sharding, "RANGE_BYTES", 9000)
    rows = [
        (n, random_text(n % 23, n) if n % 3 else random_text(12, 0))
        for n in range(3000)
    ]
    result = collect_records(
        assign_shards(create_df(spark, rows), 7, tolerance=tolerance)
    )
    assert (
        to_sorted_tuples(result, "doc_id", "text") == to_sorted_tuples(rows)
        and len(group_by_shard(result)) == 7
    )
    assert_balanced(result, 7, tolerance)


def test_colocates_small_duplicate_groups_regardless_of_partitioning(spark):
    documents = create_df(spark, [(n, random_text(10, n // 3)) for n in range(3000)])
    result = collect_records(assign_shards(documents, 5, tolerance=0.02))
    assert len({(row["text"], row["shard"]) for row in result}) == 1000
    assert group_by_shard(result) == group_by_shard(
        collect_records(assign_shards(documents.repartition(5), 5, tolerance=0.02))
    )


def test_writes_shards_sorted_by_skewed_key(spark, tmp_path):
    documents = create_df(spark, [(n, "x") for n in range(600)])
    sort_key = F.expr("if(doc_id < 590, -doc_id, shiftleft(1L, int(doc_id) - 537))")
    write_shards(
        assign_shards(documents, 3, sort_key, size=F.lit(1), tolerance=0),
        f"{tmp_path}/out",
    )
    files_by_shard = [
        sorted(tmp_path.glob(f"out/shard={shard}/*.parquet")) for shard in range(3)
    ]
    ids_by_shard = [
        [
            doc_id
            for path in shard_files
            for doc_id in pq.ParquetFile(path).read()["doc_id"].to_pylist()
        ]
        for shard_files in files_by_shard
    ]
    assert list(map(len, ids_by_shard)) == [200] * 3 and sum(ids_by_shard, []) == [
        *range(589, -1, -1),
        *range(590, 600),
    ]


@pytest.mark.parametrize("shards", [1, 40])
def test_assigns_shard_and_slot_to_every_edge_case_row(spark, shards):
    result = collect_records(
        assign_shards(
            with_conflicting_columns(create_df(spark, EDGE_CASE_ROWS), "size", "Shard"),
            shards,
        )
    )
    assert to_sorted_tuples(result, "doc_id", "text", "size") == to_sorted_tuples(
        (*row, len((row[1] or "").encode()) + 16) for row in EDGE_CASE_ROWS
    )
    assert group_by_shard(result).keys() <= set(range(shards))
    assert_conflicting_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert collect_records(assign_shards(create_df(spark, []), 4)) == []


def test_job_preserves_texts_with_one_shuffle_and_no_python_udfs(
    spark, small_dir, capsys
):
    sharded_df = jobs.balanced_shards(spark, small_dir)
    sharded_df.explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"\) Exchange", plan)) == 1 and not re.search(
        "Python|Arrow|Pandas", plan
    )
    result = collect_records(sharded_df)
    documents = jobs.read_corpus(spark, small_dir).collect()
    assert to_sorted_tuples(result, "doc_id", "text_crc32") == to_sorted_tuples(
        (row.doc_id, zlib.crc32(row.text.encode())) for row in documents
    )
    assert group_by_shard(result)
    assert_balanced(result, 40, 0.005)
