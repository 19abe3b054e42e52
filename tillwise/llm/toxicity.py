"""Detect toxic passages as maximal-scoring segments, with significance from extreme-value statistics.

Each term is scored by its log-odds of toxic versus clean text under a Dirichlet prior, and neutral terms
get a small penalty. A linear scan finds all maximal-scoring segments (Ruzzo and Tompa, 1999). In clean text
the number of segments above a score grows with the length and falls exponentially with the score
(Karlin and Altschul, 1990), so each segment gets an E-value. A long text therefore neither dilutes a
toxic passage nor gets flagged because of a few chance matches.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.frames import (
    broadcast_model,
    apply_text_udf,
    restore_columns,
    isolate_columns,
    sanitize_text,
    prepare_documents,
)
from tillwise.llm.words import (
    HashIndex,
    Words,
    chunk_batches,
    mix64,
    mark_run_starts,
    hash_spans,
    windows,
)
from tillwise.operators.joins import lookup
from tillwise.operators.ordering import sample_rows
from tillwise.scratch import materialize

# A term missing from the lexicon falls back to its six-byte prefix, then its four-byte prefix.
STEM_BYTES = (4, 6)
# Pseudo-count for the prior that a token is equally likely in both classes.
PRIOR_COUNT = 1.0
# Minimum log-odds and G statistic (p < 0.001) for a token to count as toxic.
MIN_LOG_ODDS, MIN_G = 3.0, 10.83
# Score for all other terms. A few hundred of them end a passage.
DEFAULT_TERM_SCORE = -0.02
# A passage is significant if the expected number of such passages in clean text of the same length is below this.
MAX_E_VALUE = 0.05
NO_EVIDENCE_SCORE = -10.0
# The prior is that one in FLOOR_PRIOR texts is toxic without evidence. The score of such a text is capped at MAX_FLOOR.
FLOOR_PRIOR, MAX_FLOOR = 200, 0.5
FOLDS, SIGNATURES = 5, 3

_PASSAGES_SCHEMA = (
    "array<struct<start: int, end: int, log_odds: double, e_value: double>>"
)
_PASSAGE_ARROW_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "log_odds": pa.float64(),
        "e_value": pa.float64(),
    }
)

Segment = tuple[int, int, float]


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return the start, end and sum of every maximal-scoring segment, in linear time. Ties go to the shorter one."""
    prefix_sums = np.append(0, np.cumsum(scores))
    positive_idx = np.flatnonzero(scores > 0)
    # Each entry also links to the nearest earlier entry that starts at a lower prefix sum.
    stack = []
    for start, low, high in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    ):
        end, prev_idx = start + 1, len(stack) - 1
        while prev_idx >= 0:
            prev_start, _, prev_low, prev_high, prev_link = stack[prev_idx]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del stack[prev_idx:]
            prev_idx = prev_link
        stack.append((start, end, low, high, prev_idx))
    return [(start, end, high - low) for start, end, low, high, _ in stack]


def _token_hashes(terms: Words) -> np.ndarray:
    """Return one row of hashes per stem length, plus a final row for the full terms."""
    ends = np.stack(
        [
            *(np.minimum(terms.ends, terms.starts + size) for size in STEM_BYTES),
            terms.ends,
        ]
    )
    return (
        hash_spans(terms.data, terms.starts, ends)
        + np.arange(len(ends), dtype=np.uint64)[:, None]
    )


class Lexicon:
    """Log-odds of the toxic tokens, keyed by token hash."""

    def __init__(self, tokens: np.ndarray, log_odds: np.ndarray):
        order = np.argsort(tokens)
        self._index = HashIndex(tokens[order])
        self._scores = np.append(log_odds[order], DEFAULT_TERM_SCORE)

    def segments(self, terms: Words) -> list[list[Segment]]:
        """Return the maximal-scoring segments of each text, as term offsets within that text."""
        lexicon_idx = np.full(len(terms.starts), -1)
        for positions in map(self._index.find, _token_hashes(terms)):
            np.copyto(lexicon_idx, positions, where=positions >= 0)
        segments = [[] for _ in terms.offsets[1:]]
        for text_idx in np.unique(terms.owners()[lexicon_idx >= 0]):
            segments[text_idx] = find_maximal_segments(
                self._scores[
                    lexicon_idx[terms.offsets[text_idx] : terms.offsets[text_idx + 1]]
                ]
            )
        return segments


@dataclass(frozen=True)
class Calibration:
    """Maps segment scores to a probability using a null model of clean text and a logistic curve.

    Clean text has ``rate`` segments per term, whose scores fall off exponentially at rate ``decay``.
    The curve's lower bound is ``floor``, the fraction of texts labelled toxic without any term-level evidence.
    """

    rate: float
    decay: float
    intercept: float = -5.0
    slope: float = 1.0
    floor: float = 0.0

    def surprise(self, score: float, num_terms: int) -> float:
        """Return a segment's negative log E-value, which is Gumbel-distributed for a clean text's best segment."""
        return self.decay * (score - MIN_LOG_ODDS) - math.log(self.rate * num_terms)

    def evidence(self, scores: Sequence[float], num_terms: int) -> float:
        """Sum the negative log E-values of a text's best segment and other significant ones, damping large totals."""
        best, *others = sorted(
            [NO_EVIDENCE_SCORE, *(self.surprise(score, num_terms) for score in scores)],
            reverse=True,
        )
        return 10 * math.asinh(
            (best + sum(other for other in others if other >= -math.log(MAX_E_VALUE)))
            / 10
        )

    def probability(self, scores: Sequence[float], num_terms: int) -> float:
        """Return the probability that a text is toxic, given its segment scores and term count."""
        logistic_prob = (
            1
            + math.tanh(
                (self.intercept + self.slope * self.evidence(scores, num_terms)) / 2
            )
        ) / 2
        return 1 - (1 - self.floor) * (1 - logistic_prob)


@dataclass(frozen=True)
class ToxicityModel:
    """The model trained by ``fit_toxicity`` and applied by ``score_toxicity``."""

    lexicon: Lexicon
    calibration: Calibration

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity score and significant passages of each text."""
        terms = Words.terms(texts)
        starts, ends = terms.character_spans(texts)
        results = []
        for offset, num_terms, segments in zip(
            terms.offsets, np.diff(terms.offsets), self.lexicon.segments(terms)
        ):
            passages = [
                (starts[offset + start], ends[offset + end - 1], score, e_value)
                for start, end, score in segments
                if (e_value := math.exp(-self.calibration.surprise(score, num_terms)))
                <= MAX_E_VALUE
            ]
            results.append(
                (
                    self.calibration.probability(
                        [score for *_, score in segments], num_terms
                    ),
                    passages,
                )
            )
        return pa.array(
            results,
            pa.struct(
                {"score": pa.float64(), "passages": pa.list_(_PASSAGE_ARROW_TYPE)}
            ),
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_tokens: int = 200_000,
) -> ToxicityModel:
    """Train a toxicity model on the documents that appear in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_examples`` labels are sampled by hash, and the ``max_tokens`` most frequent toxic
    tokens are kept. Calibration uses out-of-fold scores, from lexicons trained without the scored example.
    Null labels and empty texts are skipped, and an id with conflicting labels counts as toxic. With no
    examples the model predicts every text as clean.
    """
    examples_df = _sample_examples(documents, labels, max_examples)
    *fold_lexicons, lexicon = _build_lexicons(examples_df, max_tokens)
    return ToxicityModel(lexicon, _calibrate(examples_df, fold_lexicons))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 at or above ``threshold``) and ``passages``, without a shuffle.

    A passage covers the zero-based character range from ``start`` to ``end``, exclusive. Only ``text`` is
    read, and it is never truncated, so duplicate rows get identical results. A null or empty text gets the
    lowest score and no passages. Empty input gives empty output. Other columns are preserved unless an
    output column has the same name.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)
    result_col = apply_text_udf(
        lambda texts: model_broadcast.value.judge(texts),
        f"score double, passages {_PASSAGES_SCHEMA}",
        sanitize_text("text"),
    )
    scored_df = isolate_columns(documents, verdict=result_col).select("*", "verdict.*")
    scored_df = scored_df.withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
    return restore_columns(scored_df, documents, "score", "predicted", "passages")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts as toxic, leaving all columns unchanged."""
    scored_df = score_toxicity(
        isolate_columns(documents, text=F.col("text")), model, threshold
    )
    return restore_columns(scored_df.filter("predicted = 0"), documents)


def _minhash_signatures(texts: pa.Array) -> pa.Array:
    """Return the MinHash signatures of each text's five-term shingles, or an empty list if it has no terms."""
    terms = Words.terms(texts)
    text_idx, starts, ends = windows(terms.offsets, 5, keep_short=True)
    shingles = hash_spans(terms.hashes(), starts, ends)
    text_starts = np.flatnonzero(mark_run_starts(text_idx))
    min_hashes = [
        np.minimum.reduceat(mix64(shingles + np.uint64(seed)), text_starts)
        for seed in range(SIGNATURES)
    ]
    offsets = SIGNATURES * np.searchsorted(
        text_idx[text_starts], np.arange(len(texts) + 1)
    )
    return pa.ListArray.from_arrays(
        offsets, np.column_stack(min_hashes).ravel().view(np.int64)
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample labelled texts and assign folds. Near-duplicates are dropped, or their neutral words would look predictive."""
    valid_labels_df = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(int(toxic) > 0) AS toxic"
    ).dropna()
    sampled_labels_df = materialize(
        sample_rows(
            valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
            sample_size,
            ["doc_id"],
        )
    )
    labelled_df = lookup(
        prepare_documents(documents).select("doc_id", "text"),
        sampled_labels_df,
        ["doc_id"],
    )
    signatures_df = materialize(
        labelled_df.withColumn(
            "signatures", apply_text_udf(_minhash_signatures, "array<bigint>", "text")
        )
    )
    signature_groups = signatures_df.selectExpr(
        "doc_id", "toxic", "explode(signatures) AS signature"
    ).groupBy("toxic", "signature")
    canonical_ids_df = (
        signature_groups.agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .filter(f"count >= {SIGNATURES}")
    )
    deduplicated_df = lookup(
        signatures_df,
        materialize(canonical_ids_df.select("doc_id")),
        ["doc_id"],
        "left_semi",
    )
    return deduplicated_df.selectExpr(
        "text", "toxic", f"int(pmod(xxhash64(text), {FOLDS})) AS fold"
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count tokens by fold and class. A term counts once per text, so one repetitive text cannot skew the counts."""
    for chunk in chunk_batches(batches):
        terms = Words.terms(chunk["text"])
        tokens = _token_hashes(terms)
        text_idx = terms.owners()
        _, distinct_idx = np.unique(
            tokens[-1] + text_idx.astype(np.uint64), return_index=True
        )
        cells = (2 * chunk["fold"].to_numpy() + chunk["toxic"].to_numpy())[
            text_idx[distinct_idx]
        ]
        for cell in np.unique(cells):
            unique_tokens, counts = np.unique(
                tokens[:, distinct_idx[cells == cell]], return_counts=True
            )
            yield pa.record_batch(
                {
                    "token": unique_tokens.view(np.int64),
                    "cell": np.full(len(unique_tokens), cell),
                    "n": counts,
                }
            )


def _log_odds(
    clean_count: Column, toxic_count: Column, toxic_fraction: float
) -> Column:
    """Return a token's posterior log-odds, or null if it fails the ``MIN_LOG_ODDS`` or ``MIN_G`` threshold."""
    class_stats = [(clean_count, 1 - toxic_fraction), (toxic_count, toxic_fraction)]
    g_statistic = 2 * sum(
        F.when(
            n > 0, n * F.log(n / ((clean_count + toxic_count) * fraction))
        ).otherwise(0)
        for n, fraction in class_stats
    )
    log_odds = F.log(
        (toxic_count / toxic_fraction + PRIOR_COUNT)
        / (clean_count / (1 - toxic_fraction) + PRIOR_COUNT)
    )
    return F.when((log_odds >= MIN_LOG_ODDS) & (g_statistic >= MIN_G), log_odds)


def _build_lexicons(examples_df: DataFrame, max_tokens: int) -> list[Lexicon]:
    """Build one lexicon per held-out fold and a final one from all examples, in a single counting pass."""
    count_cols = [f"n{cell}" for cell in range(2 * FOLDS)]
    token_groups = examples_df.mapInArrow(
        _count_tokens, "token long, cell int, n long"
    ).groupBy("token")
    counts_df = materialize(
        token_groups.agg(
            *[
                F.expr(f"sum(if(cell = {name[1:]}, n, 0)) AS {name}")
                for name in count_cols
            ]
        )
    )
    totals = counts_df.agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in count_cols]
    ).first()
    score_cols = {}
    for held_out_fold in range(FOLDS + 1):
        clean_cols, toxic_cols = (
            [
                name
                for fold, name in enumerate(count_cols[label::2])
                if fold != held_out_fold
            ]
            for label in (0, 1)
        )
        toxic_fraction = (1 + sum(totals[name] for name in toxic_cols)) / (
            2 + sum(totals[name] for name in clean_cols + toxic_cols)
        )
        score_cols[f"without{held_out_fold}"] = _log_odds(
            F.expr("+".join(clean_cols)), F.expr("+".join(toxic_cols)), toxic_fraction
        )
    significant_df = counts_df.withColumns(score_cols).filter(
        F.coalesce(*score_cols).isNotNull()
    )
    top_tokens = (
        significant_df.orderBy(F.expr("+".join(count_cols[1::2])).desc(), "token")
        .limit(max_tokens)
        .toArrow()
    )
    lexicon_tables = [
        top_tokens.select(["token", name]).drop_null() for name in score_cols
    ]
    return [
        Lexicon(table[0].to_numpy().view(np.uint64), table[1].to_numpy())
        for table in lexicon_tables
    ]


def _calibrate(examples_df: DataFrame, lexicons: list[Lexicon]) -> Calibration:
    """Fit the tail of the clean examples' segment scores, then the logistic curve, both with weak priors."""
    lexicons_broadcast = broadcast_model(examples_df.sparkSession, lexicons)

    def score_out_of_fold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            for fold in np.unique(chunk["fold"]):
                fold_batch = chunk.filter(chunk["fold"].to_numpy() == fold)
                terms = Words.terms(fold_batch["text"])
                scores = [
                    [score for *_, score in segments]
                    for segments in lexicons_broadcast.value[fold].segments(terms)
                ]
                scores = pa.array(scores, pa.list_(pa.float64()))
                yield pa.record_batch(
                    {
                        "toxic": fold_batch["toxic"],
                        "terms": np.diff(terms.offsets),
                        "scores": scores,
                    }
                )

    scored_rows = sorted(
        examples_df.mapInArrow(
            score_out_of_fold, "toxic int, terms long, scores array<double>"
        ).collect()
    )
    excesses = [
        score - MIN_LOG_ODDS
        for row in scored_rows
        if not row.toxic
        for score in row.scores
    ]
    num_clean_terms = sum(row.terms for row in scored_rows if not row.toxic)
    tail_fit = Calibration(
        (len(excesses) + 1) / (num_clean_terms + 1000),
        (len(excesses) + 5) / (sum(excesses) + 5),
    )
    evidence = np.array(
        [tail_fit.evidence(row.scores, row.terms) for row in scored_rows]
    )
    logistic_fit = _fit_logistic_curve(
        tail_fit, evidence, np.array([row.toxic for row in scored_rows])
    )
    return logistic_fit if logistic_fit.slope > 0 else tail_fit


def _fit_logistic_curve(
    prior: Calibration, evidence: np.ndarray, labels: np.ndarray
) -> Calibration:
    """Find the MAP estimate of the intercept, slope and floor by expectation-maximisation with Newton steps.

    Toxic labels without evidence are attributed to the floor. Otherwise a few of them would flatten the whole curve.
    """
    design_matrix = np.column_stack([np.ones(len(evidence)), evidence])
    prior_precision = np.diag([0.02, 0.5])
    prior_mean = np.array([prior.intercept, prior.slope])
    weights = prior_mean.copy()
    floor = 1 / (len(labels) + FLOOR_PRIOR)
    for _ in range(200):
        fitted = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        responsibilities = labels * fitted / (fitted + floor * (1 - fitted))
        floor = min(
            MAX_FLOOR,
            (np.sum(labels - responsibilities) + 1)
            / (np.sum(1 - responsibilities) + FLOOR_PRIOR),
        )
        gradient = design_matrix.T @ (responsibilities - fitted) - prior_precision @ (
            weights - prior_mean
        )
        step = np.linalg.solve(
            (design_matrix.T * fitted * (1 - fitted)) @ design_matrix + prior_precision,
            gradient,
        )
        weights += step / max(1, np.abs(step).max())
    return replace(
        prior, intercept=float(weights[0]), slope=float(weights[1]), floor=float(floor)
    )
