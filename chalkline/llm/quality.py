"""Filter out low-quality documents using two fixed rules and an isolation forest over rule statistics.

Computing statistics and scores needs no shuffle. Only the statistics, never the texts, are joined to the labels.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from chalkline.llm.arrays import (
    UTF8_CONTINUATION,
    TextBuffer,
    WordSpans,
    byte_class,
    mix64,
)
from chalkline.llm.isolation_forest import IsolationForest
from chalkline.llm.tasks import Columns, add_text_columns, temp_column_name
from chalkline.scratch import materialize, materialize_and_aggregate, scratch_scope

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

_STATISTICS = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_echoes n_capitals n_marks n_stops".split()
_STATISTICS_SCHEMA = ", ".join(f"{name} bigint" for name in _STATISTICS)
_SYMBOLS = byte_class(b"#*$%&|<>")
_UPPERCASE = byte_class(string.ascii_uppercase.encode())
_PUNCTUATION = byte_class(string.punctuation.encode())
_SENTENCE_TERMINATORS = byte_class(b".!?")
_NOT_LINE_BREAK = byte_class(b"\n", negated=True)
# Scores are quantized to this many steps to bound the size of the histogram used for threshold selection.
_SCORE_STEPS = 10_000


def add_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add statistics computed over each document's full text, with words delimited by ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total code points
    - ``n_symbols``: characters in ``#*$%&|<>``
    - ``n_capitals``, ``n_marks`` and ``n_stops``: ASCII uppercase letters, ASCII punctuation and ``.!?``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_echoes``: words equal to the previous word
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text
    - ``base_failed``: true if there are fewer than ten words, or more than 20% of them are in repeated 5-grams

    A null or empty text gets zero counts and fails. Lines and n-grams are compared by 64-bit hashes.
    """
    return add_text_columns(docs, _count, _STATISTICS_SCHEMA).withColumn(
        "base_failed", _fails_fixed_rules()
    )


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the anomaly score threshold above which a document is rejected."""

    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        n_trees: int = 100,
        rows_per_tree: int = 256,
        seed: int = 42,
    ) -> QualityModel:
        """Fit the model on the labelled rows of :func:`add_rule_statistics` that pass the fixed rules.

        ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Rows with a null in either are ignored,
        and conflicting labels resolve to bad. The trees are trained unsupervised on a uniform sample of at most
        ``n_trees * rows_per_tree`` of these rows. The threshold minimizes misclassifications over all of them.
        If there are no bad labels, the forest rejects nothing. Rows are deduplicated so that duplicates
        cannot dominate the sample or bias the threshold.
        """
        doc_labels = (
            labels.dropna(subset=["doc_id", "quality"])
            .groupBy("doc_id")
            .agg(F.min("quality").alias("quality"))
        )
        passed = statistics.where(~col("base_failed")).select(
            "doc_id", struct(*_STATISTICS).alias("counts")
        )
        with scratch_scope():
            labelled, metrics = materialize_and_aggregate(
                passed.distinct().join(doc_labels, "doc_id"), n=count("*")
            )
            sample_key = pmod(xxhash64("doc_id", lit(seed)), lit(metrics["n"] + 1))
            sample_size = n_trees * rows_per_tree
            sample = (
                labelled.where(sample_key < 2 * sample_size)
                .orderBy(sample_key, "counts")
                .limit(sample_size)
            )
            features = _features(sample.select("counts.*").toArrow().columns)
            forest = IsolationForest.fit(features, n_trees, rows_per_tree, seed)
            gain = F.sum(when(col("quality") == 0, 1).otherwise(-1))
            histogram = (
                labelled.groupBy(_anomaly_score(forest, col("counts")))
                .agg(gain)
                .collect()
            )
        return cls(forest, _find_best_threshold(histogram))

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``kept``, which is true if neither the fixed rules nor the forest reject a row."""
        score = _anomaly_score(self.forest, struct(*_STATISTICS))
        return statistics.withColumn("anomaly_score", score).withColumn(
            "kept", self._is_kept()
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the accepted documents unchanged, in one scan. Rows are scored independently, regardless of id."""

        def count_and_score(texts: TextBuffer) -> Columns:
            counts = _count(texts)
            return *counts, _compute_anomaly_scores(self.forest, counts)

        row_col = temp_column_name()
        wrapped = docs.select("text", struct("*").alias(row_col))
        scored = add_text_columns(
            wrapped, count_and_score, f"{_STATISTICS_SCHEMA}, anomaly_score double"
        )
        return scored.where(self._is_kept()).select(f"{row_col}.*")

    def _is_kept(self) -> Column:
        return ~_fails_fixed_rules() & (col("anomaly_score") <= self.threshold)


def classify_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each row's id, statistics, anomaly score and ``kept`` flag. Empty input gives an empty result."""
    statistics = materialize(
        add_rule_statistics(docs.select("doc_id", "text")).drop("text")
    )
    return QualityModel.fit(statistics, labels).judge(statistics)


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows :func:`classify_documents` accepts. Recomputing statistics is cheaper than shuffling texts."""
    return QualityModel.fit(
        add_rule_statistics(docs.select("doc_id", "text")), labels
    ).keep(docs)


def _count(texts: TextBuffer) -> Columns:
    words = WordSpans.of(texts)
    lines = WordSpans.of(texts, _NOT_LINE_BREAK)
    windows = words.windows(REPEAT_WINDOW)
    bigrams = words.windows(2)
    left_dups, right_dups = _find_duplicate_positions(
        words.hash_windows(windows, REPEAT_WINDOW), words.owners[windows]
    )
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_duplicate_line = lines.covered_by(
        _find_duplicate_positions(lines.hashes, lines.owners)[1], 1
    )
    return (
        words.counts,
        words.per_text(words.ends - words.starts) - texts.count(UTF8_CONTINUATION),
        texts.count(_SYMBOLS),
        lines.per_text(has_word & is_duplicate_line),
        words.per_text(
            words.covered_by(
                windows[np.concatenate([left_dups, right_dups])], REPEAT_WINDOW
            )
        ),
        words.per_text(
            words.covered_by(
                bigrams[words.hashes[bigrams] == words.hashes[bigrams + 1]], 1
            )
        ),
        *map(texts.count, (_UPPERCASE, _PUNCTUATION, _SENTENCE_TERMINATORS)),
    )


def _find_duplicate_positions(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return paired indices of equal hashes within a text. Each array omits a different member of each group."""
    keys = hashes + mix64(text_indices.view(np.uint64))
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[duplicates], order[duplicates + 1]


def _fails_fixed_rules() -> Column:
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    )


def _features(counts: Columns) -> np.ndarray:
    """Compute each rate's excess over its limit for typical prose, so that trees do not split on normal variation.

    Rates are smoothed by adding about one sentence of text, so that noise does not make short texts anomalous.
    """
    statistics = dict(zip(_STATISTICS, map(np.asarray, counts)))
    words = statistics["n_words"] + 10
    chars = statistics["word_chars"] + 50
    rates_and_limits = [
        (abs(chars / words - 5.5), 2.0),
        (statistics["n_symbols"] / words, 0.02),
        (statistics["n_stops"] / words, 0.3),
        (statistics["n_echoes"] / words, 0.1),
        (statistics["n_capitals"] / chars, 0.15),
        (statistics["n_marks"] / chars, 0.1),
    ]
    return np.column_stack(
        [np.maximum(rate - limit, 0) for rate, limit in rates_and_limits]
    )


def _compute_anomaly_scores(forest: IsolationForest, counts: Columns) -> np.ndarray:
    """Return quantized scores. Typical texts share the same features, so each distinct vector is scored once."""
    unique_features, inverse = np.unique(_features(counts), axis=0, return_inverse=True)
    return (np.rint(forest.scores(unique_features) * _SCORE_STEPS) / _SCORE_STEPS)[
        inverse.ravel()
    ]


def _anomaly_score(forest: IsolationForest, counts: Column) -> Column:
    def anomaly_score(batch: pa.Array) -> pa.Array:
        return pa.array(_compute_anomaly_scores(forest, batch.flatten()))

    return arrow_udf(anomaly_score, "double")(counts)


def _find_best_threshold(histogram: list[tuple[float, int]]) -> float:
    """Return the midpoint between adjacent scores that minimizes misclassifications, preferring the highest on ties."""
    scores, gains = np.array([(1.0, 0), *sorted(histogram, reverse=True), (0.0, 0)]).T
    last_rejected = np.argmax(np.cumsum(gains))
    return (
        float(scores[last_rejected : last_rejected + 2].mean())
        if last_rejected
        else 1.0
    )
