"""Detect benchmark items in training documents using BM25 retrieval and question/answer overlap verification.

The items form the inverted index and every passage of every document is a query, so the corpus is
scanned without a shuffle. The index terms are the same word n-grams that verification counts, so
retrieval never misses a match that verification would accept. Case, punctuation and spacing are ignored throughout.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.frames import (
    DOCUMENT_KEY_EXPR,
    DOCUMENT_KEY_FIELD,
    broadcast_model,
    join_findings,
    apply_text_udf,
    restore_columns,
    to_struct_array,
    sanitize_text,
    prepare_documents,
)
from tillwise.llm.wand import BlockMaxIndex
from tillwise.llm.words import (
    Words,
    chunk_batches,
    lengths_to_offsets,
    hash_spans,
    windows,
)
from tillwise.operators.joins import lookup
from tillwise.schemas import to_ddl
from tillwise.scratch import materialize

K1, B = 1.2, 0.75
# Questions and answers are indexed separately, in entries of at most this many terms. Passages are twice as long
# and overlap by half, so any quoted entry is fully contained in one passage.
TERMS_PER_ENTRY = 64
# Item words per broadcast index shard, at about 100 bytes each. Each additional shard costs another corpus scan.
INDEX_WORDS = 2_000_000

_MATCH_COLUMN_TYPES = {
    "item_id": "bigint",
    "passage_start": "bigint",
    "bm25": "double",
    "question_overlap": "double",
    "answer_overlap": "double",
    "leaked": "string",
}


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds that determine whether a document matches a benchmark item.

    The overlap of a question or answer is the fraction of its words covered by ``run_words``-word n-grams that
    also occur in the document. It counts as leaked at ``min_overlap`` or above. A match requires ``min_words``
    matched words or the entire question; an answer without its question must reach ``min_words`` on its own.
    Items shorter than one n-gram never match.

    Regardless of overlap, a document also matches if shared n-grams cover ``copied_words`` words of the item
    (these may span the question/answer boundary), or if it contains the entire answer and ``min_words`` words
    of the question.
    """

    min_overlap: float = 0.5
    min_words: int = 8
    run_words: int = 4
    copied_words: int = 13


def split_question_answer(items: DataFrame) -> DataFrame:
    """Split each item's ``text`` into ``question`` and ``answer``; the last of multiple sentences is the answer."""
    answer = F.regexp_extract(sanitize_text("text"), r"(?s)\A.*[.?!]\s+(\S.*)", 1)
    question = F.left(
        sanitize_text("text"), F.length(sanitize_text("text")) - F.length(answer)
    )
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return a materialized DataFrame with one row per document and matching item.

    ``items`` must have ``item_id``, ``question`` and ``answer`` columns. In the result, ``document`` is a struct
    containing the ``doc_id``, ``passage_start`` is the word offset of the best passage, ``bm25`` is that passage's
    score normalized by the matched index entry's self-score, and ``leaked`` is "question", "answer" or "both".
    An empty question or answer has a null overlap.

    Null texts, questions and answers are treated as empty, and texts are never truncated. Duplicate items
    count once; duplicate documents produce duplicate rows. Either input may be empty or have extra columns.
    """
    texts_df = prepare_documents(documents).selectExpr(DOCUMENT_KEY_EXPR, "text")
    items = _hash_items(items, rules)
    num_entries, num_terms = items.selectExpr(
        "sum(size(entries))", "sum(size(flatten(entries)))"
    ).first()
    postings_df = _build_postings(items, num_entries or 1, num_terms or 1)
    num_shards = math.ceil((num_terms or 1) / INDEX_WORDS)
    match_dfs = []
    for shard in range(num_shards):
        in_shard = F.pmod(F.xxhash64("item"), F.lit(num_shards)) == shard
        index = _ItemIndex(
            items.filter(in_shard).drop("entries").toArrow(),
            postings_df.filter(in_shard).toArrow(),
            rules,
        )
        match_dfs.append(_scan_documents(texts_df, index))
    return reduce(DataFrame.unionByName, match_dfs)


def flag_contamination(
    documents: DataFrame,
    items: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the ``find_contamination`` columns of the best match (null if none).

    Ties are broken by lowest item ID. Input columns are preserved unless an output column has the same name.
    """
    best_match = F.min(
        F.struct((-F.col("bm25")).alias("rank"), *_MATCH_COLUMN_TYPES)
    ).alias("best")
    matches_df = (
        find_contamination(documents, items, rules)
        .distinct()
        .groupBy("document")
        .agg(F.count("*").alias("n_items"), best_match)
    )
    flagged_df = join_findings(
        prepare_documents(documents),
        materialize(matches_df.select("document", "n_items", "best.*")),
    )
    flagged_df = flagged_df.withColumns(
        {"contaminated": F.isnotnull("n_items"), "n_items": F.zeroifnull("n_items")}
    )
    return restore_columns(
        flagged_df, documents, "contaminated", "n_items", *_MATCH_COLUMN_TYPES
    )


def decontaminate(
    documents: DataFrame,
    items: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the documents matched by ``find_contamination``, leaving all columns unchanged."""
    contaminated_df = find_contamination(documents, items, rules).select("document")
    return restore_columns(
        join_findings(prepare_documents(documents), contaminated_df, "left_anti"),
        documents,
    )


def _runs(words: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` words in a single text."""
    return hash_spans(
        words, slice(max(0, len(words) - ngram_size + 1)), slice(ngram_size, None)
    )


def _word_hashes(texts: pa.Array) -> list[np.ndarray]:
    words = Words.terms(texts)
    return np.split(words.hashes(), words.offsets[1:-1])


def _select_parts_to_index(
    question: np.ndarray, answer: np.ndarray, rules: ContaminationRules
) -> list[tuple[np.ndarray, int]]:
    """Return the (part, n-gram size) pairs to index, such that every match contains at least one indexed term.

    A question or answer shorter than an n-gram, such as "yes", occurs in many documents. It is indexed only if
    it can match without an n-gram from the other side. Likewise, n-grams spanning the question/answer boundary
    are indexed only if they can produce a match on their own.
    """
    both_short = max(len(question), len(answer)) < rules.run_words
    min_length = 1 if both_short else max(1, min(rules.run_words, rules.min_words))
    parts = [side for side in (question, answer) if len(side) >= min_length]
    boundary_words = np.append(
        question[max(0, len(question) - rules.run_words + 1) :],
        answer[: rules.run_words - 1],
    )
    if len(boundary_words) >= max(rules.run_words, rules.copied_words):
        parts.append(boundary_words)
    return [(part, min(len(part), rules.run_words)) for part in parts]


def _entries(part: np.ndarray, ngram_size: int) -> list[np.ndarray]:
    terms = _runs(part, ngram_size).view(np.int64)
    return np.array_split(terms, math.ceil(len(terms) / TERMS_PER_ENTRY))


def _hash_items(items: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Deduplicate items and compute a surrogate key (``item``), word and term hashes, and n-gram sizes (``widths``)."""
    hash_list_type = pa.list_(pa.int64())

    def hash_batch(questions: pa.Array, answers: pa.Array) -> pa.Array:
        questions, answers = _word_hashes(questions), _word_hashes(answers)
        words = [
            np.append(question, answer) for question, answer in zip(questions, answers)
        ]
        parts = [
            _select_parts_to_index(question, answer, rules)
            for question, answer in zip(questions, answers)
        ]
        entries = [
            [entry for part in item for entry in _entries(*part)] for item in parts
        ]
        return to_struct_array(
            words=pa.array([item.view(np.int64) for item in words], hash_list_type),
            question_words=pa.array(map(len, questions), pa.int32()),
            widths=pa.array(
                [[ngram_size for _, ngram_size in item] for item in parts],
                pa.list_(pa.int32()),
            ),
            entries=pa.array(entries, pa.list_(hash_list_type)),
        )

    text_columns = [sanitize_text(name).alias(name) for name in ("question", "answer")]
    return_type = "words array<bigint>, question_words int, widths array<int>, entries array<array<bigint>>"
    distinct_df = items.select(
        F.col("item_id").cast("bigint"), *text_columns
    ).distinct()
    hashed_df = distinct_df.select(
        "item_id",
        apply_text_udf(hash_batch, return_type, "question", "answer").alias("hashed"),
    )
    keyed_df = hashed_df.selectExpr(
        "monotonically_increasing_id() AS item", "item_id", "hashed.*"
    )
    return materialize(keyed_df.filter(F.size("words") >= rules.run_words))


def _build_postings(items: DataFrame, entries: int, terms: int) -> DataFrame:
    """Compute the BM25 weight of each term in each entry, using statistics over all items."""
    occurrences_df = items.selectExpr(
        "item", "posexplode(entries) AS (entry, terms)"
    ).selectExpr("item", "entry", "size(terms) AS length", "explode(terms) AS term")
    term_counts_df = occurrences_df.groupBy("item", "entry", "length", "term").agg(
        F.count("*").alias("tf")
    )
    idf_df = term_counts_df.groupBy("term").agg(
        F.expr(f"ln(1 + ({entries} - count(*) + 0.5D) / (count(*) + 0.5D)) AS idf")
    )
    tf_saturation = (
        F.col("tf")
        * (K1 + 1)
        / (F.col("tf") + K1 * (1 - B + B * F.col("length") / (terms / entries)))
    )
    tf_idf_df = lookup(term_counts_df, materialize(idf_df), ["term"])
    return tf_idf_df.select(
        "item", "entry", "term", (F.col("idf") * tf_saturation).alias("weight")
    )


class _ItemIndex:
    """In-memory inverted index over one shard of items, broadcast to the executors."""

    def __init__(self, items: pa.Table, postings: pa.Table, rules: ContaminationRules):
        self.items = items.sort_by("item").combine_chunks()
        self.rules = rules
        postings = postings.sort_by("term")
        item_indices = np.searchsorted(
            self.items["item"].to_numpy(), postings["item"].to_numpy()
        )
        entry_keys, entry_indices = np.unique(
            item_indices << 32 | postings["entry"].to_numpy(), return_inverse=True
        )
        weights = postings["weight"].to_numpy()
        impacts = weights / np.bincount(entry_indices, weights)[entry_indices]
        self.item_of = entry_keys >> 32
        self.index = BlockMaxIndex(
            postings["term"].to_numpy().view(np.uint64), entry_indices, impacts
        )
        self.widths = {rules.run_words}.union(*items["widths"].to_pylist())
        # Each n-gram of a match may fall in a different passage, so the lowest-impact term must pass the threshold.
        self.min_score = impacts.min(initial=1)

    def retrieve(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> dict[int, dict[int, tuple[int, float]]]:
        """Return ``{text_index: {item_index: (start, score)}}`` for each candidate's earliest top-scoring passage."""
        text_indices, starts, ends = map(
            np.concatenate,
            zip(*(windows(offsets, ngram_size) for ngram_size in self.widths)),
        )
        term_ids = self.index.terms(hash_spans(words, starts, ends))
        text_indices, starts, term_ids = (
            text_indices[term_ids >= 0],
            starts[term_ids >= 0],
            term_ids[term_ids >= 0],
        )
        passage_counts = np.maximum(1, (np.diff(offsets) - 1) // TERMS_PER_ENTRY)
        passage_offsets = lengths_to_offsets(passage_counts)
        stride_indices = (starts - offsets[text_indices]) // TERMS_PER_ENTRY
        passages = [
            passage_offsets[text_indices]
            + np.clip(stride_indices - lag, 0, passage_counts[text_indices] - 1)
            for lag in (0, 1)
        ]
        passages, entries, scores = self.index.search(
            np.concatenate(passages), np.tile(term_ids, 2), self.min_score
        )
        text_indices, scores = np.searchsorted(
            passage_offsets, passages, side="right"
        ) - 1, np.minimum(scores, 1)
        candidates = {}
        for hit in np.lexsort((passages, -scores)):
            start = (
                passages[hit] - passage_offsets[text_indices[hit]]
            ) * TERMS_PER_ENTRY
            candidates.setdefault(text_indices[hit], {}).setdefault(
                self.item_of[entries[hit]], (start, scores[hit])
            )
        return candidates

    def verify(
        self, item: int, ngrams_by_size: dict[int, np.ndarray]
    ) -> tuple[float | None, float | None, str] | None:
        """Check an item against a text's sorted n-gram hashes; return both overlaps and the leak type, or None."""
        words = self.items["words"][item].values.to_numpy().view(np.uint64)
        sides = np.split(words, [self.items["question_words"][item].as_py()])
        matched_counts = [_count_matched_words(side, ngrams_by_size) for side in sides]
        overlaps = [
            count / len(side) if len(side) else None
            for count, side in zip(matched_counts, sides)
        ]
        question_leaked, answer_leaked = (
            overlap is not None and overlap >= self.rules.min_overlap
            for overlap in overlaps
        )
        if question_leaked and sum(matched_counts) >= max(
            self.rules.run_words, min(self.rules.min_words, len(sides[0]))
        ):
            return *overlaps, "both" if answer_leaked else "question"
        if overlaps[1] == 1 and matched_counts[0] >= self.rules.min_words:
            return *overlaps, "both"
        if answer_leaked and matched_counts[1] >= self.rules.min_words:
            return *overlaps, "answer"
        if _count_matched_words(words, ngrams_by_size) >= self.rules.copied_words:
            return *overlaps, (
                "both"
                if bool(matched_counts[0]) == bool(matched_counts[1])
                else "question" if matched_counts[0] else "answer"
            )
        return None

    def matches(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield verified matches as tuples that start with the text index and the item index."""
        tokens = Words.terms(texts)
        word_hashes = tokens.hashes()
        for text_index, candidates in self.retrieve(
            word_hashes, tokens.offsets
        ).items():
            text_words = word_hashes[
                tokens.offsets[text_index] : tokens.offsets[text_index + 1]
            ]
            ngrams_by_size = {
                size: np.sort(_runs(text_words, size))
                for size in range(1, self.rules.run_words + 1)
            }
            for item_index, passage in candidates.items():
                if match := self.verify(item_index, ngrams_by_size):
                    yield text_index, item_index, *passage, *match


def _count_matched_words(
    side: np.ndarray, ngrams_by_size: dict[int, np.ndarray]
) -> int:
    """Count the words of an item, question or answer covered by n-grams in the text. A short input is one n-gram."""
    if not len(side):
        return 0
    ngram_size = min(len(side), max(ngrams_by_size))
    item_ngrams = _runs(side, ngram_size)
    is_matched = np.searchsorted(
        ngrams_by_size[ngram_size], item_ngrams, side="right"
    ) > np.searchsorted(ngrams_by_size[ngram_size], item_ngrams)
    return np.count_nonzero(np.convolve(is_matched, np.ones(ngram_size)))


def _scan_documents(texts_df: DataFrame, index: _ItemIndex) -> DataFrame:
    broadcast_index = broadcast_model(texts_df.sparkSession, index)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            if matches := list(broadcast_index.value.matches(chunk["text"])):
                row_indices, item_indices, starts, *scores, leak_types = map(
                    list, zip(*matches)
                )
                item_ids = (
                    broadcast_index.value.items["item_id"]
                    .take(item_indices)
                    .combine_chunks()
                )
                match_columns = [
                    item_ids,
                    starts,
                    *(pa.array(score, pa.float64()) for score in scores),
                    leak_types,
                ]
                yield pa.record_batch(
                    [chunk["document"].take(row_indices), *match_columns],
                    names=["document", *_MATCH_COLUMN_TYPES],
                )

    matches_df = materialize(
        texts_df.mapInArrow(
            search_partition, f"{DOCUMENT_KEY_FIELD}, {to_ddl(_MATCH_COLUMN_TYPES)}"
        )
    )
    broadcast_index.unpersist()
    return matches_df
