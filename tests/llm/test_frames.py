import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    random_text,
    collect_records,
    create_df,
)
from tillwise.llm import frames
from tillwise.operators import joins
from tillwise.scratch import materialize

ROWS = [(n, random_text(5, n)) for n in range(3000)] + EDGE_CASE_ROWS


def has_finding(doc_id: int | None, one_in: int) -> bool:
    return doc_id in (None, 9007) or doc_id % one_in == 0


@pytest.fixture(scope="module")
def working(spark):
    return materialize(frames.prepare_documents(create_df(spark, ROWS)))


def build_findings(prepared_df, one_in: int):
    sampled_df = prepared_df.filter(
        f"doc_id IS NULL OR doc_id = 9007 OR doc_id % {one_in} = 0"
    )
    return materialize(
        sampled_df.selectExpr(frames.DOCUMENT_KEY_EXPR, "array(1) AS found").distinct()
    )


@pytest.mark.parametrize(
    ("broadcast_bytes", "one_in"), [(joins.BROADCAST_BYTES, 10), (-1, 10), (-1, 1)]
)
def test_all_join_strategies_return_same_rows(
    working, monkeypatch, broadcast_bytes, one_in
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    findings_df = build_findings(working, one_in)
    joined_rows = to_sorted_tuples(
        collect_records(frames.join_findings(working, findings_df)), "_0", "_1", "found"
    )
    assert joined_rows == to_sorted_tuples(
        (*row, [1] if has_finding(row[0], one_in) else None) for row in ROWS
    )
    for how, expect_match in [("left_semi", True), ("left_anti", False)]:
        filtered_rows = to_sorted_tuples(
            collect_records(frames.join_findings(working, findings_df, how)), "_0", "_1"
        )
        assert filtered_rows == to_sorted_tuples(
            row for row in ROWS if has_finding(row[0], one_in) == expect_match
        )


def test_documents_without_findings_are_not_shuffled(working, monkeypatch):
    shuffled_dfs = []
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(
        frames,
        "lookup",
        lambda df, *args: shuffled_dfs.append(df) or joins.lookup(df, *args),
    )
    assert frames.join_findings(working, build_findings(working, 10)).count() == len(
        ROWS
    )
    assert [df.count() < 0.11 * len(ROWS) for df in shuffled_dfs] == [True]
