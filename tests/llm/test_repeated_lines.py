from collections import defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    to_sorted_tuples,
    lower_ascii,
    random_text,
    collect_records,
    create_df,
    with_conflicting_columns,
)
from tillwise.llm.repeated_lines import drop_repeated_lines, find_candidate_lines

COPYRIGHT_NOTICE = "All rights reserved by Nobody"
ROWS = [
    *(
        (
            n,
            f"{random_text(8, n)}\n{random_text(8, 500 + n // (1 + n % 4))}\n\n{COPYRIGHT_NOTICE}",
        )
        for n in range(60)
    ),
    (100, f" \t{COPYRIGHT_NOTICE.upper()}\r\n{COPYRIGHT_NOTICE}\nown line\n"),
    *(
        (
            110 + n,
            f"{'é' * 19}\n{'é' * 20}\n{'É' * 20 if n else 'x'}\n {COPYRIGHT_NOTICE}",
        )
        for n in range(3)
    ),
    (120, "only here, but three times\n" * 3),
    *[(None, "a line of rows that have no id")] * 3,
    *[(130, "a line of a repeated row, and one more")] * 2,
    (131, "a line of a repeated row, and one more"),
    (None, COPYRIGHT_NOTICE),
    *EDGE_CASE_ROWS,
]


def brute_force_line_dedup(rows: list[tuple], choose) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return lower_ascii(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(list)
    for doc_id, text in rows:
        for line_key in set(map(normalize_line, (text or "").split("\n"))):
            doc_ids_by_line[line_key].append(doc_id)
    retained_id_by_line = {
        line_key: choose(set(ids) - {None}, default=None)
        for line_key, ids in doc_ids_by_line.items()
        if len(line_key) >= 20 and len(ids) >= 3
    }
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        dropped_indices = [
            i
            for i, line in enumerate(lines)
            if retained_id_by_line.get(normalize_line(line), doc_id) != doc_id
        ]
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in dropped_indices
        )
        expected.append(
            (doc_id, cleaned_text, len(lines), len(dropped_indices), dropped_indices)
        )
    return to_sorted_tuples(expected)


@pytest.mark.parametrize(("keep", "choose"), [("first", min), ("last", max)])
def test_keeps_duplicate_lines_in_only_one_document(spark, keep, choose):
    result = collect_records(
        drop_repeated_lines(
            with_conflicting_columns(create_df(spark, ROWS), "n_lines"), keep=keep
        )
    )
    assert to_sorted_tuples(
        result, "doc_id", "text", "n_lines", "n_dropped", "dropped_lines"
    ) == brute_force_line_dedup(ROWS, choose)
    assert_conflicting_columns_preserved(result)


def test_bloom_filter_has_few_false_positives_and_saturation_does_not_change_output(
    spark,
):
    unique_rows = [
        (
            1000 + n,
            "\n".join(f"line {line} of document number {n}" for line in range(400)),
        )
        for n in range(99)
    ]
    duplicate_pairs = [
        (2000 + n, f"a line that only two documents have: {n // 2}") for n in range(200)
    ]
    candidate_keys = [
        row.key
        for row in find_candidate_lines(
            create_df(spark, unique_rows + duplicate_pairs), 20, 2**27
        ).collect()
    ]
    assert (
        sum(key.startswith("a line") for key in candidate_keys) == 200
        and len(candidate_keys) < 200 + 0.01 * 99 * 400
    )
    result = collect_records(
        drop_repeated_lines(create_df(spark, unique_rows + ROWS), max_filter_bytes=1)
    )
    assert to_sorted_tuples(
        result, "doc_id", "text", "n_lines", "n_dropped", "dropped_lines"
    ) == brute_force_line_dedup(unique_rows + ROWS, min)


def test_handles_empty_input_and_keeps_short_lines(spark):
    assert collect_records(drop_repeated_lines(create_df(spark, []))) == []
    short_lines_df = create_df(spark, [(n, "short") for n in range(5)])
    assert {row.text for row in drop_repeated_lines(short_lines_df).collect()} == {
        "short"
    }
