import random
from collections import Counter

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
    split_words,
)
from tillwise.llm import substrings
from tillwise.llm.frames import DOCUMENT_KEY_EXPR
from tillwise.llm.substrings import remove_repeated_passages, super_kmers


def brute_force_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    tokenized = [split_words(text) for _, text in rows]
    ngrams = [
        list(zip(*(words[offset:] for offset in range(window)))) for words in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    expected = []
    for (doc_id, _), words, doc_ngrams in zip(rows, tokenized, ngrams):
        removed = {
            start + offset
            for start, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        expected.append(
            (
                doc_id,
                len(words),
                sorted(removed),
                [word for pos, word in enumerate(words) if pos not in removed],
            )
        )
    return to_sorted_tuples(expected)


def digest(records: list[dict]) -> list[tuple]:
    removed = [
        [pos for span in row["removed"] for pos in range(span["start"], span["end"])]
        for row in records
    ]
    assert [row["n_removed"] for row in records] == list(map(len, removed))
    return to_sorted_tuples(
        (row["doc_id"], row["n_words"], positions, split_words(row["text"]))
        for row, positions in zip(records, removed)
    )


def test_removes_exactly_the_words_in_repeated_windows(spark):
    rows = [
        *(
            (
                n,
                f"{random_text(n, n)} {random_text(30 + n % 9, 1000 + n // 2)}\n{random_text(40, 2000 + n)}",
            )
            for n in range(60)
        ),
        *((100 + n, random_text(200, 100)) for n in range(9)),
        (200, f"{random_text(35, 200)} between {random_text(35, 200)}"),
        (201, "la " * 35),
        (202, "li " * 36),
        (203, "tick tock " * 700),
        (204, random_text(50, 204).replace(" ", " \t\n")),
        (205, random_text(50, 204)),
        (206, random_text(50, 204).upper()),
        *EDGE_CASE_ROWS,
    ]
    actual = collect_records(
        remove_repeated_passages(
            with_conflicting_columns(create_df(spark, rows), "n_words")
        )
    )
    assert digest(actual) == brute_force_substring_dedup(rows, 35)
    assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize(("window", "coded_words"), [(1, 0), (4, 2), (11, 100)])
def test_matches_brute_force_across_window_and_vocabulary_sizes(
    spark, monkeypatch, window, coded_words
):
    monkeypatch.setattr(substrings, "CODED_WORDS", coded_words)
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices(["a", "b", "\x00", f"c{n}"], [30, 30, 2, 1], k=n)))
        for n in range(80)
    ]
    assert digest(
        collect_records(remove_repeated_passages(create_df(spark, rows), window))
    ) == brute_force_substring_dedup(rows, window)


def test_preserves_text_around_removed_passage(spark):
    rows = [(1, " Keep\tthis\n\na b c\nand this. "), (2, "a  b c")]
    actual = (
        remove_repeated_passages(create_df(spark, rows), window=3)
        .select("doc_id", "text")
        .collect()
    )
    assert to_sorted_tuples(actual) == [(1, " Keep\tthis\n\n\nand this. "), (2, "")]


def test_super_kmers_batch_windows_without_bucket_skew(spark):
    rows = [
        (n, f"{random_text(60, n)} {random_text(20, -1)} {random_text(60, 5000 + n)}")
        for n in range(2, 600)
    ]
    rows += [(1000 + n, random_text(140, 0)) for n in range(300)]
    super_kmers_df = super_kmers(
        create_df(spark, rows).selectExpr(DOCUMENT_KEY_EXPR, "text"), 35
    )
    buckets = (
        super_kmers_df.groupBy("bucket")
        .agg(F.count("*").alias("runs"), F.sum("windows").alias("windows"))
        .collect()
    )
    assert (
        sum(row.windows for row in buckets)
        == len(rows) * (140 - 34)
        > 8 * sum(row.runs for row in buckets)
    )
    assert max(row.runs for row in buckets) <= 6


def test_empty_input_returns_no_rows(spark):
    assert collect_records(remove_repeated_passages(create_df(spark, []))) == []
