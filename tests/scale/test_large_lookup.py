"""Tests for joining a lookup table that exceeds the broadcast threshold."""

from tillwise.operators import joins
from tillwise.scratch import checkpoint, materialize


def test_large_lookup_uses_sort_merge_join_without_broadcast(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    vectors_df = checkpoint(
        spark.range(50).selectExpr("id", "array_repeat(double(id), 111) AS vector")
    )
    joined_df = joins.lookup(
        vectors_df,
        materialize(spark.range(50).selectExpr("id", "id % 3 AS label")),
        ["id"],
    )
    assert sorted((row.vector[0], row.label) for row in joined_df.collect()) == [
        (n, n % 3) for n in range(50)
    ]
    joined_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert "SortMergeJoin" in final_plan and "BroadcastHashJoin" not in final_plan
