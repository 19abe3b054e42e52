"""Tests for distributed row numbering and skew-safe joins, with size thresholds lowered to cover every code path."""

import pytest
from pyspark.sql import functions as F

from tillwise.operators import joins, ordering
from tillwise.scratch import materialize


@pytest.fixture(scope="module")
def rows(spark):
    """Return 600 rows with permuted IDs, skewed so that about a third have key 0."""
    return spark.range(600, numPartitions=6).selectExpr(
        "id * 77 % 600 AS id", "if(id % 3 = 0, 0, id % 40) AS key"
    )


def group_by_key(df) -> dict[int, list[int]]:
    groups = {}
    for row in sorted(df.collect()):
        groups.setdefault(row.key, []).append(row.id)
    return groups


@pytest.fixture
def uncoalesced(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_global_positions_are_contiguous_across_partitions(rows, uncoalesced):
    numbered = ordering.with_global_position(
        rows, [F.desc("id")], "place", start=1
    ).collect()
    assert sorted((row.place, row.id) for row in numbered) == [
        (pos, 600 - pos) for pos in range(1, 601)
    ]


def test_positions_restart_in_each_group(rows, uncoalesced):
    groups = group_by_key(rows)
    for row in ordering.with_group_position(rows, ["key"], ["id"]).collect():
        assert (row.position, row.group_size) == (
            groups[row.key].index(row.id),
            len(groups[row.key]),
        )


def test_lag_columns_are_correct_across_block_boundaries(
    rows, uncoalesced, monkeypatch
):
    monkeypatch.setattr(ordering, "WINDOW_ROWS", 7)
    expected = sorted(
        pair for ids in group_by_key(rows).values() for pair in zip(ids, [None, *ids])
    )
    actual = ordering.with_lag_columns(rows, "key", ["id"], ["id"]).collect()
    assert sorted((row.id, row.previous_id) for row in actual) == expected


def test_pagination_returns_each_row_once_across_small_and_large_offsets(
    rows, monkeypatch
):
    monkeypatch.setattr(ordering, "WINDOW_ROWS", 300)
    paged_rows = [
        row
        for page in (1, 2, 3, 4)
        for row in ordering.get_page(rows, ["id"], page, 250).collect()
    ]
    assert sorted((row.row_pos, row.id) for row in paged_rows) == [
        (i + 1, i) for i in range(600)
    ]


def test_sample_ignores_partitioning_and_returns_all_rows_of_small_input(rows):
    sample = ordering.sample_rows(rows, 50, ["id"]).collect()
    assert len(set(sample)) == 50
    assert sample == ordering.sample_rows(rows.repartition(3), 50, ["id"]).collect()
    assert ordering.sample_rows(rows, 1000, ["id"]).count() == 600


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_uses_salted_join_above_broadcast_threshold(
    spark, rows, monkeypatch, how
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    monkeypatch.setattr(joins, "SAMPLED_PER_SALT", 25)
    fact_df = rows.unionByName(
        spark.sql("SELECT -1L AS id, CAST(NULL AS bigint) AS key")
    )
    lookup_df = spark.range(45).selectExpr("id % 30 AS key", "id AS payload")
    joined_df = joins.lookup(fact_df, lookup_df, ["key"], how)
    assert sorted(joined_df.collect(), key=str) == sorted(
        fact_df.join(lookup_df, "key", how).collect(), key=str
    )
    assert "_salt" in joined_df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("wrap", ["{}", "struct(array({}))", "map(1, {})"])
def test_can_broadcast_rejects_few_rows_with_large_compressible_values(spark, wrap):
    def make_df(length):
        return materialize(
            spark.range(2000).selectExpr(
                wrap.format(f"concat(repeat('x', {length}), id)") + " AS key"
            )
        )

    assert joins.can_broadcast(make_df(10)) and joins.can_broadcast(make_df(10_000))
    assert not joins.can_broadcast(make_df(30_000))
