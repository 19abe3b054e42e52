import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    to_sorted_tuples,
    random_text,
    collect_records,
    create_df,
    with_conflicting_columns,
)
from tillwise.llm import decontamination, jobs
from tillwise.llm.decontamination import (
    ContaminationRules,
    decontaminate,
    find_contamination,
    flag_contamination,
    split_question_answer,
)
from tillwise.llm.repeated_lines import drop_repeated_lines
from tillwise.llm.wand import IMPACT_SCALE, BlockMaxIndex
from tillwise.llm.words import mix64

# Synthetic benchmark items.
ITEMS = [(n, random_text(30, n), random_text(12, 100 + n)) for n in range(20)]
EDGE_CASE_ITEMS = [
    (20, random_text(500, 20), "7"),
    (21, None, None),
    (22, "one", "two"),
    (None, random_text(15, 23), None),
    ITEMS[1],
]


def items(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, item_id="int64", question="string", answer="string"),
        "item",
        "text",
    )


def perturb_words(text: str) -> str:
    return " ".join(
        "other" if i % 9 == 4 else word for i, word in enumerate(text.split())
    )


def slice_words(text: str, start: int, stop: int | None = None) -> str:
    return " ".join(text.split()[start:stop])


def brute_force_matches(
    rows: list[tuple], benchmark_df, rules: ContaminationRules
) -> list[tuple]:
    hashed_df = decontamination._hash_items(benchmark_df, rules)
    index = decontamination._ItemIndex(
        hashed_df.toArrow(),
        decontamination._build_postings(hashed_df, 100, 100).toArrow(),
        rules,
    )
    matches = []
    for doc_id, text in rows:
        (word_hashes,) = decontamination._word_hashes(pa.array([text]))
        ngram_hashes = {
            n: np.sort(decontamination._runs(word_hashes, n))
            for n in range(1, rules.run_words + 1)
        }
        for item_index, item_id in enumerate(index.items["item_id"].to_pylist()):
            if match := index.verify(item_index, ngram_hashes):
                matches.append((doc_id, item_id, *match))
    return matches


@pytest.mark.parametrize("threshold", [0.05, 0.6, 1.2, 50])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(1)
    term_probabilities = 0.6 / np.arange(1, 61) ** 0.7
    impacts = (rng.random((150, 60)) < term_probabilities) * rng.integers(
        1, IMPACT_SCALE // 3, (150, 60)
    )
    query_term_mask = rng.random((80, 60)) < 2 * term_probabilities
    hashes = mix64(np.arange(60, dtype=np.uint64))
    entries, terms = np.nonzero(impacts)
    index = BlockMaxIndex(
        hashes[terms], entries, impacts[entries, terms] / IMPACT_SCALE
    )
    queries, terms = np.tile(np.nonzero(query_term_mask), 2)
    scores = query_term_mask @ impacts.T
    expected = [
        (*pair, scores[*pair] / IMPACT_SCALE)
        for pair in np.argwhere(scores >= int(threshold * IMPACT_SCALE))
    ]
    assert (
        sorted(zip(*index.search(queries, index.terms(hashes[terms]), threshold)))
        == expected
    )
    assert bool(expected) == (threshold < 50)


@pytest.mark.parametrize("index_words", [decontamination.INDEX_WORDS, 700])
def test_detects_contamination_regardless_of_offset_or_formatting(
    spark, monkeypatch, index_words
):
    monkeypatch.setattr(decontamination, "INDEX_WORDS", index_words)
    offset_rows = [
        (
            100 + n,
            f"{random_text(n, 900)} {ITEMS[0][1]} {ITEMS[0][2]} {random_text(n % 7, 901)}",
        )
        for n in range(140)
    ]
    quote_rows = [
        (
            1,
            f"{random_text(90_000, 902)}\nQ: {ITEMS[1][1].upper()}?\n{random_text(200, 903)}\nA: {ITEMS[1][2].replace(' ', ', ')}",
        ),
        (2, f"{random_text(50, 904)} {ITEMS[2][1]}"),
        (3, f"{perturb_words(ITEMS[3][1])} {ITEMS[3][2]} {ITEMS[4][1]}"),
        (4, f"{EDGE_CASE_ITEMS[0][1]} is 7"),
        (5, EDGE_CASE_ITEMS[3][1]),
        (6, " ".join(reversed(f"{ITEMS[5][1]} {ITEMS[5][2]}".split()))),
        (7, " ".join(ITEMS[6][1].split()[:7])),
    ]
    matches_df = find_contamination(
        create_df(spark, offset_rows + quote_rows + EDGE_CASE_ROWS),
        items(spark, ITEMS + EDGE_CASE_ITEMS),
    )
    expected = [
        (1, 1, "both"),
        (2, 2, "question"),
        (3, 3, "both"),
        (3, 4, "question"),
        (4, 20, "both"),
    ]
    expected += [(5, None, "question"), *((n, 0, "both") for n, _ in offset_rows)]
    assert to_sorted_tuples(
        matches_df.select("document.doc_id", "item_id", "leaked").collect()
    ) == to_sorted_tuples(expected)
    verbatim_scores_df = (
        matches_df.filter("item_id = 0")
        .select("bm25", "question_overlap", "answer_overlap")
        .distinct()
    )
    assert to_sorted_tuples(verbatim_scores_df.collect()) == [(1, 1, 1)]


def test_detects_shorter_of_question_and_answer_quoted_alone(spark):
    # Synthetic benchmark items and quotes.
    unbalanced_items = [
        (1, random_text(60, 1), random_text(9, 2)),
        (2, random_text(6, 3), random_text(55, 4)),
    ]
    quotes = [
        (1, f"{random_text(80, 5)} {random_text(9, 2)}"),
        (2, f"{random_text(6, 3)} {random_text(80, 6)}"),
    ]
    matches_df = find_contamination(
        create_df(spark, quotes), items(spark, unbalanced_items)
    )
    expected = [(1, 1, "answer", 1), (2, 2, "question", 1)]
    assert (
        to_sorted_tuples(
            matches_df.select("document.doc_id", "item_id", "leaked", "bm25").collect()
        )
        == expected
    )


def test_copied_word_threshold_applies_regardless_of_item_length(spark):
    # Synthetic benchmark items and quotes.
    question = random_text(100, 1)
    answer = random_text(40, 2)
    other_question = random_text(60, 3)
    short_answer = random_text(2, 4)
    quotes = [
        (1, slice_words(question, 20, 33)),
        (2, slice_words(question, 20, 32)),
        (
            3,
            f"{slice_words(question, 0, 7)} {random_text(300, 5)} {slice_words(question, 80, 86)}",
        ),
        (4, slice_words(answer, 5, 18)),
        (5, f"{slice_words(question, 89)} {slice_words(answer, 0, 2)}"),
        (6, f"{slice_words(other_question, 0, 8)} is {short_answer}"),
        (7, f"{slice_words(other_question, 0, 7)} is {short_answer}"),
        (8, slice_words(other_question, 0, 8)),
    ]
    matches_df = find_contamination(
        create_df(spark, quotes),
        items(spark, [(1, question, answer), (2, other_question, short_answer)]),
    )
    expected = [
        (1, 1, "question"),
        (3, 1, "question"),
        (4, 1, "answer"),
        (5, 1, "question"),
        (6, 2, "both"),
    ]
    assert (
        to_sorted_tuples(
            matches_df.select("document.doc_id", "item_id", "leaked").collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "rules",
    [
        ContaminationRules(),
        ContaminationRules(min_overlap=0.2, min_words=3, run_words=8),
    ],
)
def test_retrieval_matches_brute_force_verification(spark, rules):
    # Synthetic benchmark items of varying lengths, with full, partial and fragmented quotes of each.
    item_lengths = [
        (question_len, answer_len)
        for question_len in (0, 1, 3, 5, 16, 150)
        for answer_len in (0, 1, 3, 9, 70)
    ]
    item_rows = [
        (n, random_text(question_len, 200 + n), random_text(answer_len, 300 + n))
        for n, (question_len, answer_len) in enumerate(item_lengths)
    ]
    quotes = []
    for n, question, answer in item_rows:
        full_text, answer_start = f"{question} {answer}", len(question.split())
        fragments = [
            slice_words(full_text, start, start + 4)
            for start in range(0, len(full_text.split()), 4)
        ]
        quotes += [
            question,
            answer,
            f"{answer} and {question}",
            f" {random_text(140, 400 + n)} ".join(fragments),
        ]
        quotes += [slice_words(full_text, max(0, answer_start - 7), answer_start + 7)]
        quotes += [
            f"{slice_words(question, 0, 4)}\n{slice_words(question, 4)}\n{answer}"
        ] * 3
    doc_rows = [
        (n, f"{random_text(n % 90, 1000 + n)} {quote} {random_text(9, 2000 + n)}")
        for n, quote in enumerate(quotes)
    ]
    cleaned_rows = to_sorted_tuples(
        collect_records(
            drop_repeated_lines(
                create_df(spark, doc_rows), min_chars=20, min_documents=3
            )
        ),
        "doc_id",
        "text",
    )
    assert cleaned_rows != to_sorted_tuples(doc_rows)
    expected = brute_force_matches(cleaned_rows, items(spark, item_rows), rules)
    matches_df = find_contamination(
        create_df(spark, cleaned_rows), items(spark, item_rows), rules
    )
    actual_df = matches_df.select(
        "document.doc_id", "item_id", "question_overlap", "answer_overlap", "leaked"
    )
    assert expected and to_sorted_tuples(actual_df.collect()) == to_sorted_tuples(
        expected
    )


def test_flagging_and_dropping_handle_edge_case_rows(spark):
    contaminated_rows = [
        (None, ITEMS[0][1]),
        (9008, ITEMS[1][1]),
        (5, ITEMS[2][1]),
        (5, ITEMS[2][1]),
    ]
    documents = with_conflicting_columns(
        create_df(spark, EDGE_CASE_ROWS + contaminated_rows), "item_id"
    )
    result = collect_records(
        flag_contamination(documents, items(spark, ITEMS + [(-1, *ITEMS[2][1:])]))
    )
    expected = [(doc_id, False, 0, None) for doc_id, _ in EDGE_CASE_ROWS]
    expected += [
        (None, True, 1, 0),
        (9008, True, 1, 1),
        (5, True, 2, -1),
        (5, True, 2, -1),
    ]
    assert to_sorted_tuples(
        result, "doc_id", "contaminated", "n_items", "item_id"
    ) == to_sorted_tuples(expected)
    assert_conflicting_columns_preserved(result)
    clean_rows = collect_records(decontaminate(documents, items(spark, ITEMS)))
    assert to_sorted_tuples(
        clean_rows, "doc_id", "text", "item_id"
    ) == to_sorted_tuples((*row, "item_id") for row in EDGE_CASE_ROWS)


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        collect_records(flag_contamination(create_df(spark, []), items(spark, ITEMS)))
        == []
    )
    assert decontaminate(
        create_df(spark, EDGE_CASE_ROWS), items(spark, [])
    ).count() == len(EDGE_CASE_ROWS)


def test_split_question_answer_uses_last_sentence_as_answer(spark):
    items_df = create_df(
        spark,
        [(1, "One. Two?\nIt is 2.5."), (2, "Only one."), (3, None)],
        item_id="int64",
        text="string",
    )
    assert to_sorted_tuples(split_question_answer(items_df).collect()) == [
        (1, "One. Two?\n", "It is 2.5."),
        (2, "Only one.", ""),
        (3, "", ""),
    ]


def test_job_flags_all_verbatim_quotes_with_few_false_positives(spark, medium_dir):
    benchmark_texts = [
        row.text for row in jobs.read_corpus(spark, medium_dir, "benchmark").collect()
    ]
    documents = jobs.read_corpus(spark, medium_dir).collect()
    verbatim_ids = {
        row.doc_id
        for row in documents
        if any(item_text in row.text for item_text in benchmark_texts)
    }
    result = jobs.benchmark_contamination(spark, medium_dir).collect()
    flagged_ids = {row.doc_id for row in result if row.contaminated}
    assert (
        len(result) == len(documents)
        and verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
