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
from tillwise.llm.fingerprints import (
    compare_texts,
    build_corpus_sketch,
    merge,
    downsample_sketch,
    compute_sketch,
    to_hex,
    with_containment,
)


def byte_shingles(text: str | None) -> set[bytes]:
    data = (text or "").encode()
    return {data[start : start + 16] for start in range(max(1, len(data) - 15))} - {b""}


def create_text_pairs_df(spark, rows):
    return create_df(spark, rows, text="string", other="string")


def test_unscaled_sketches_give_exact_resemblance_and_containment(spark):
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        random_text(300, 1),
        random_text(200, 1),
        f"{random_text(100, 2)} {random_text(250, 1)}",
    ]
    rows = [*zip(texts, texts[1:]), *zip(texts, texts)]
    result = collect_records(
        compare_texts(
            with_conflicting_columns(create_text_pairs_df(spark, rows), "text_sketch"),
            "text",
            ["other"],
            scale=1,
        )
    )
    assert to_sorted_tuples(result, "text", "other") == to_sorted_tuples(rows)
    assert_conflicting_columns_preserved(result)
    for row in result:
        shingles = byte_shingles(row["text"])
        other_shingles = byte_shingles(row["other"])
        assert len(row["text_sketch"]) == len(shingles)
        assert row["other_resemblance"] == (
            len(shingles & other_shingles) / len(shingles | other_shingles)
            if shingles | other_shingles
            else 1
        )
        assert row["other_containment"] == (
            len(shingles & other_shingles) / len(shingles) if shingles else None
        )


def test_sketch_contains_exactly_the_hashes_below_threshold(spark):
    sketches_df = create_df(spark, EDGE_CASE_ROWS).select(
        compute_sketch("text", 1).alias("all"), compute_sketch("text", 32).alias("few")
    )
    for (
        full_sketch,
        scaled_sketch,
        downsampled_sketch,
        hex_string,
    ) in sketches_df.select("*", downsample_sketch("all", 32), to_hex("few")).collect():
        assert (
            scaled_sketch
            == downsampled_sketch
            == sorted(value for value in full_sketch if value < 2**63 // 32)
        )
        assert hex_string == "".join(f"{value:016x}" for value in scaled_sketch)


def test_resemblance_of_empty_sketches_falls_back_to_text_equality(spark):
    expected = [
        ("one", "two", 0.0),
        ("one", "one", 1.0),
        ("one", None, 0.0),
        (None, "", 1.0),
    ]
    result = collect_records(
        compare_texts(
            create_text_pairs_df(spark, [row[:2] for row in expected]),
            "text",
            ["other"],
            scale=2**40,
        )
    )
    assert all(row["text_sketch"] == row["other_sketch"] == [] for row in result)
    assert to_sorted_tuples(
        result, "text", "other", "other_resemblance"
    ) == to_sorted_tuples(expected)


def test_single_line_texts_rarely_have_empty_sketches(spark):
    lines_df = create_df(spark, [(n, random_text(8, n)) for n in range(300)])
    assert (
        sum(
            not row.hashes
            for row in lines_df.select(compute_sketch("text").alias("hashes")).collect()
        )
        <= 6
    )


def test_estimates_containment_between_documents_of_very_different_sizes(spark):
    excerpt = random_text(400, 1)
    long_text = (
        f"{random_text(60_000, 2)} {random_text(400, 1)} {random_text(60_000, 3)}"
    )
    pairs_df = create_text_pairs_df(
        spark,
        [
            (excerpt, long_text),
            (f"{excerpt} {random_text(400, 4)}", long_text),
            (random_text(1200, 5), long_text),
        ],
    )
    result = (
        compare_texts(pairs_df, "text", ["other"]).orderBy(F.length("text")).collect()
    )
    assert [row.other_containment for row in result] == [
        1,
        pytest.approx(0.5, abs=0.15),
        pytest.approx(0, abs=0.1),
    ]
    assert all(row.other_resemblance < 0.01 for row in result)


def test_merged_sketches_equal_sketch_of_union(spark):
    doc_rows = [(1, random_text(500, 1)), (2, random_text(500, 2))]
    corpus_sketch_df = build_corpus_sketch(create_df(spark, doc_rows + doc_rows))
    sketches_df = compare_texts(
        create_text_pairs_df(spark, [(doc_rows[0][1], doc_rows[1][1])]),
        "text",
        ["other"],
    )
    (merged_sketch,) = sketches_df.select(merge("text_sketch", "other_sketch")).first()
    assert merged_sketch == sorted(row.hash for row in corpus_sketch_df.collect())
    query_rows = [
        (1, random_text(200, 1)),
        (1, random_text(200, 1)),
        (None, random_text(200, 2)),
        (3, random_text(200, 3)),
        (4, None),
    ]
    result = collect_records(
        with_containment(
            with_conflicting_columns(create_df(spark, query_rows)), corpus_sketch_df
        )
    )
    assert to_sorted_tuples(result, "doc_id", "containment") == to_sorted_tuples(
        [(1, 1.0), (1, 1.0), (None, 1.0), (3, 0.0), (4, None)]
    )
    assert_conflicting_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_records(
            compare_texts(create_text_pairs_df(spark, []), "text", ["other"])
        )
        == []
    )
    assert (
        collect_records(
            with_containment(
                create_df(spark, []), build_corpus_sketch(create_df(spark, []))
            )
        )
        == []
    )
