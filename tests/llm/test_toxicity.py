import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    to_sorted_tuples,
    random_text,
    collect_records,
    create_df,
    with_conflicting_columns,
)
from tillwise.llm import jobs
from tillwise.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
)

# Synthetic insults, invented for these tests.
TOXIC_WORDS = ["grobnik", "snarfel", "dulwit", "pflurk"]


def random_toxic_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    words = random_text(num_words, seed).split()
    for pos in rng.sample(range(num_words), 2 + num_words // 50):
        words[pos] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


EXAMPLES = [
    (n, random_toxic_text(120, n) if n % 5 == 0 else random_text(120, n))
    for n in range(300)
]
LABELS = [(n, int(n % 5 == 0)) for n in range(300)]


def fit(spark, documents, labels, **options):
    return fit_toxicity(
        create_df(spark, documents),
        create_df(spark, labels, doc_id="int64", toxic="int32"),
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    # Many near-duplicates of one toxic document must not cause its benign words to be learned as toxic.
    near_duplicates = [
        (1000 + n, f"{random_toxic_text(120, 1000)} harmless {random_text(1, n)}")
        for n in range(40)
    ]
    edge_case_labels = [
        (9001, 1),
        (9002, 0),
        (9003, None),
        (None, 1),
        (9007, 0),
        (9007, 0),
        (12345, 1),
    ]
    return fit(
        spark,
        EXAMPLES + near_duplicates + EDGE_CASE_ROWS,
        LABELS + [(n, 1) for n, _ in near_duplicates] + edge_case_labels,
    )


def reference_maximal_segments(scores: list[int], low: int, high: int) -> list[tuple]:
    """Find the highest-scoring segment (the shortest on ties), then recurse on both sides of it."""
    candidates = [
        (sum(scores[start:end]), start - end, start)
        for end in range(low, high + 1)
        for start in range(low, end)
    ]
    total, neg_length, start = max(candidates, default=(0, 0, 0))
    if total <= 0:
        return []
    end = start - neg_length
    return [
        *reference_maximal_segments(scores, low, start),
        (start, end, total),
        *reference_maximal_segments(scores, end, high),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
@settings(deadline=None, max_examples=400)
def test_finds_all_maximal_segments(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_maximal_segments(
        scores, 0, len(scores)
    )


def test_classifies_unseen_documents(spark, model):
    unseen = [
        (
            n,
            (
                random_toxic_text(20 + n % 900, n)
                if n % 2
                else random_text(20 + n % 900, n)
            ),
        )
        for n in range(2000, 4000, 19)
    ]
    unseen.append((0, "harmless " * 30))
    assert to_sorted_tuples(
        score_toxicity(create_df(spark, unseen), model)
        .select("doc_id", "predicted")
        .collect()
    ) == to_sorted_tuples((n, n % 2) for n, _ in unseen)


def test_returns_character_offsets_of_all_toxic_passages_in_long_text(spark, model):
    first = "Grobnik, you SNARFEL and dulwit"
    second = "pflurk — grobnik! Dulwit"
    text = f"İ {random_text(30_000, 1)} {first}. {random_text(30_000, 2)} {second}"
    (record,) = collect_records(score_toxicity(create_df(spark, [(1, text)]), model))
    assert [
        text[passage["start"] : passage["end"]] for passage in record["passages"]
    ] == [first, second]
    assert record["predicted"] == 1


def test_same_toxic_word_scores_lower_in_longer_text(spark, model):
    rows = [
        (num_words, f"grobnik {random_text(num_words, 3)}")
        for num_words in (10, 1000, 100_000)
    ]
    short, medium, long = (
        row.score
        for row in score_toxicity(create_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert short > medium > long and long < 0.7


def test_edge_case_rows_are_scored_and_retained(spark, model):
    scored = collect_records(
        score_toxicity(
            with_conflicting_columns(
                create_df(spark, EDGE_CASE_ROWS), "score", "Predicted"
            ),
            model,
        )
    )
    assert to_sorted_tuples(scored, "doc_id", "text") == to_sorted_tuples(
        EDGE_CASE_ROWS
    )
    assert all(
        0 <= row["score"] < 0.1 and row["predicted"] == 0 and row["passages"] == []
        for row in scored
    )
    assert_conflicting_columns_preserved(scored)
    non_toxic = collect_records(
        drop_toxic(
            with_conflicting_columns(
                create_df(spark, [*EDGE_CASE_ROWS, (1, random_toxic_text(50, 1))]),
                "predicted",
            ),
            model,
        )
    )
    assert to_sorted_tuples(
        non_toxic, "doc_id", "text", "predicted"
    ) == to_sorted_tuples((*row, "predicted") for row in EDGE_CASE_ROWS)


def test_label_noise_raises_calibration_floor_and_keeps_classes_separated(spark):
    # Every eighth non-toxic document is deliberately mislabelled.
    non_toxic_ids = [n for n, toxic in LABELS if not toxic]
    noisy_model = fit(spark, EXAMPLES, LABELS + [(n, 1) for n in non_toxic_ids[::8]])
    assert noisy_model.calibration.floor == pytest.approx(1 / 8, abs=0.08)
    unseen = [
        (n, random_toxic_text(40, n) if n % 2 else random_text(40, n))
        for n in range(2000, 2040)
    ]
    scored = score_toxicity(create_df(spark, unseen), noisy_model).collect()
    assert all(row.score > 0.8 if row.doc_id % 2 else row.score < 0.2 for row in scored)


def test_empty_training_set_flags_nothing_as_toxic(spark):
    untrained_model = fit(spark, [], [])
    assert collect_records(score_toxicity(create_df(spark, []), untrained_model)) == []
    assert drop_toxic(create_df(spark, EXAMPLES), untrained_model).count() == len(
        EXAMPLES
    )


def test_job_holdout_accuracy(spark, medium_dir):
    scores_df = jobs.toxicity_scores(spark, medium_dir)
    holdout_rows = (
        scores_df.filter("held_out")
        .join(jobs.read_corpus(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    toxic_preds, non_toxic_preds = (
        [row.predicted for row in holdout_rows if row.toxic == label]
        for label in (1, 0)
    )
    assert np.mean(toxic_preds) >= 0.75 and np.mean(non_toxic_preds) <= 0.03
    assert jobs.training_labels(spark, medium_dir).filter(jobs.is_holdout()).isEmpty()
