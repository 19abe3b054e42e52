"""Tests of the exact deduplication jobs against their reference SQL, and end-to-end pipeline tests."""

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    to_sorted_tuples,
    random_text,
    collect_records,
    create_df,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import EXAMPLES, LABELS, random_toxic_text
from tillwise.llm import jobs, jobs_sql
from tillwise.operators import joins
from tillwise.scratch import materialize

# A synthetic benchmark item and boilerplate footer.
ITEM = f"{random_text(25, 700)}? {random_text(9, 701)}."
FOOTER = "Subscribe to our newsletter today"


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.substring_dedup, jobs_sql.WORDS_OUTSIDE_REPEATED_WINDOWS),
        (jobs.line_dedup, jobs_sql.LINES_WITHOUT_BOILERPLATE),
    ],
    ids=["substrings", "lines"],
)
def test_exact_dedup_jobs_match_reference_sql(
    spark, medium_dir, monkeypatch, job, sql, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
        )
        assert_same_rows(
            job(spark, medium_dir).toArrow(), pa.table(connection.sql(sql).arrow())
        )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write labels, a benchmark and an empty documents table to a temporary directory and return its path."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    create_df(spark, LABELS, doc_id="int64", toxic="int32").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_df(spark, [(1, ITEM)], item_id="int64", text="string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    with_metadata_columns(create_df(spark, [])).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    return str(corpus_dir)


def with_metadata_columns(documents):
    return documents.selectExpr(
        "*",
        "string(NULL) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )


def test_each_stage_drops_only_expected_documents(spark, data_dir):
    footer_rows = [
        (400, f"{random_text(90, 400)}\n{FOOTER}"),
        (401, f"{FOOTER}\n{random_text(90, 401)}"),
        (402, f"own\n{FOOTER}"),
    ]
    filter_cases = [
        (500, random_toxic_text(300, 500)),
        (501, random_text(3000, 501)),
        (502, f"{random_text(3000, 501)} more"),
        (503, f"{random_text(200, 503)} {ITEM} {random_text(200, 504)}"),
    ]
    docs = with_conflicting_columns(
        with_metadata_columns(
            create_df(spark, EXAMPLES + footer_rows + filter_cases + EDGE_CASE_ROWS)
        ),
        "score",
        "n_lines",
        "item_id",
    )
    columns = docs.columns
    snapshots = [collect_records(docs)]
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        snapshots.append(collect_records(docs))

    ids = [{row["doc_id"] for row in snapshot} for snapshot in snapshots]
    dropped_ids = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped_ids == [
        {500, *range(0, 300, 5)},
        set(),
        {502, 9002, 9003},
        {503},
        set(),
    ]
    for snapshot in snapshots[1:-1]:
        assert (
            list(snapshot[0]) == columns
            and snapshot[0]["score"] == "score"
            and snapshot[0]["n_lines"] == "n_lines"
        )
        assert_conflicting_columns_preserved(snapshot)
    expected_rows = [
        (400, random_text(90, 400)),
        (401, random_text(90, 401)),
        footer_rows[2],
    ]
    actual_rows = [row for row in snapshots[-2] if row["doc_id"] in (400, 401, 402)]
    assert to_sorted_tuples(actual_rows, "doc_id", "text", "n_chars") == [
        (*row, len(row[1])) for row in expected_rows
    ]


def test_decontamination_detects_quotes_partially_removed_by_line_dedup(
    spark, tmp_path
):
    # A synthetic three-line benchmark item.
    first = random_text(9, 710)
    middle = random_text(30, 711)
    last = f"{random_text(5, 712)}? {random_text(5, 713)}."
    item = f"{first}\n{middle}\n{last}"
    create_df(spark, [(1, item)], item_id="int64", text="string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    contaminated_rows = [
        (n, f"{random_text(80, 720 + n)} {item} {random_text(80, 730 + n)}")
        for n in range(3)
    ]
    docs = with_metadata_columns(
        create_df(spark, [*contaminated_rows, (3, random_text(200, 740))])
    )
    for stage in (corpus_pipeline.dedup_lines, corpus_pipeline.dedup_documents):
        docs = materialize(stage(spark, docs, str(tmp_path)))
    assert [middle in row.text for row in sorted(docs.collect())] == [
        False,
        False,
        True,
        False,
    ]
    assert to_sorted_tuples(
        collect_records(
            corpus_pipeline.remove_benchmark_leaks(spark, docs, str(tmp_path))
        ),
        "doc_id",
    ) == [(3,)]


def test_pipeline_handles_empty_input(spark, data_dir):
    assert collect_records(corpus_pipeline.run(spark, data_dir)) == []
