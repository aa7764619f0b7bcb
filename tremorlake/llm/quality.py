"""Quality rules, and an isolation forest over their statistics with a threshold calibrated on labelled rows."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count_if, expr, lit, xxhash64

from tremorlake.llm.arrays import split_batches
from tremorlake.llm.frames import ROW_KEY, pack_row, row_key, checkpoint, unpack_row
from tremorlake.llm.isolation import IsolationForest
from tremorlake.llm.rules import STATISTICS, rule_statistics

BASE_RULES_FAILED_SQL = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Ratios and lengths, scaled to [0, 1]. Document size is excluded because long texts are not anomalies.
FEATURES = (
    "sqrt(n_symbols / greatest(word_chars, 1))",
    "n_symbols / greatest(n_words, 1)",
    "n_capitals / greatest(word_chars, 1)",
    "n_digits / greatest(word_chars, 1)",
    "n_punctuation / greatest(word_chars, 1)",
    "n_letterless_words / greatest(n_words, 1)",
    "word_chars / greatest(n_words, 1) / 20",
    "n_dup_lines / greatest(n_lines, 1)",
    "n_repeat_words / greatest(n_words, 1)",
    "n_distinct_pairs / greatest(n_words - 1, 1)",
)
# Round scores to this many decimal places so that their exact histogram stays small for any number of labels.
SCORE_DIGITS = 4


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the maximum anomaly score at which a document is kept."""

    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(
        cls,
        stats_df: DataFrame,
        labels: DataFrame,
        sample_rows: int = 8192,
        trees: int = 200,
        subsample: int = 256,
        depth: int = 10,
        seed: int = 0,
    ) -> "QualityModel":
        """Fit to :func:`document_statistics` and ``labels`` ``(doc_id, quality)``, where 1 is good and 0 is bad.

        The forest is trained on up to ``sample_rows`` good documents, selected by lowest hash. The threshold
        is calibrated on all labelled documents that pass the base rules. Null labels and ids are ignored,
        and an id with several labels uses the lowest. Unless both classes are present, the forest rejects nothing.
        """
        doc_labels_df = (
            labels.where("quality IN (0, 1)")
            .groupBy("doc_id")
            .agg((F.min("quality") == 1).alias("good"))
        )
        labelled_df = checkpoint(
            stats_df.where(f"NOT ({BASE_RULES_FAILED_SQL})").join(
                doc_labels_df, "doc_id"
            )
        )
        sample_df = (
            labelled_df.where("good")
            .orderBy(xxhash64(lit(seed), *ROW_KEY))
            .limit(sample_rows)
        )
        feature_matrix = _to_feature_matrix(
            sample_df.select(_features()).toArrow()[0].combine_chunks()
        )
        forest = IsolationForest.fit(feature_matrix, trees, subsample, depth, seed)

        scored_df = labelled_df.select(_anomaly_score(forest).alias("score"), "good")
        histogram = (
            scored_df.groupBy("score")
            .agg(count_if("good"), count_if(~col("good")))
            .collect()
        )
        return cls(
            forest, calibrated_threshold(*np.array(sorted(histogram)).reshape(-1, 3).T)
        )

    def judge(self, stats_df: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``kept`` and ``anomaly_score`` to :func:`document_statistics`."""
        base_failed = expr(BASE_RULES_FAILED_SQL)
        score = _anomaly_score(self.forest)
        passed = ~base_failed & (score <= self.threshold)
        return stats_df.withColumns(
            {"base_failed": base_failed, "kept": passed, "anomaly_score": score}
        )


def evaluate_quality(docs: DataFrame, labels: DataFrame, **fit_options) -> DataFrame:
    """Return the statistics, ``base_failed``, ``anomaly_score`` and ``kept`` flag for each input row.

    A document fails the base rules if it has fewer than 20 words or over 30% of them are in repeated runs.
    Null and empty texts also fail. The rest are classified by a :class:`QualityModel` fitted to ``labels``;
    a score equal to the threshold passes. Each row is scored on its own untruncated text, so duplicate rows
    get the same result and null ids are allowed. Other columns are ignored. Empty input gives an empty result.
    """
    stats_df = checkpoint(document_statistics(docs))
    return QualityModel.fit(stats_df, labels, **fit_options).judge(stats_df)


def drop_low_quality(docs: DataFrame, labels: DataFrame, **fit_options) -> DataFrame:
    """Return the input rows that pass :func:`evaluate_quality`, with all columns unchanged."""
    rejected_df = (
        evaluate_quality(docs, labels, **fit_options).where("NOT kept").select(ROW_KEY)
    )
    return unpack_row(
        docs.select(pack_row(), *row_key()).join(rejected_df, ROW_KEY, "left_anti")
    )


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the row key and the rule statistics for each row."""

    @arrow_udf(", ".join(f"{name} long" for name in STATISTICS))
    def compute_statistics(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], "text")
        return pa.concat_batches(
            [pa.record_batch(rule_statistics(batch["text"])) for batch in batches]
        ).to_struct_array()

    return docs.select(
        "doc_id", *row_key(), compute_statistics("text").alias("counts")
    ).select("doc_id", *ROW_KEY, "counts.*")


def calibrated_threshold(
    scores: np.ndarray, good_counts: np.ndarray, bad_counts: np.ndarray
) -> float:
    """Return the threshold with the fewest misclassifications, given label counts at the ascending ``scores``.

    The threshold is the midpoint of two adjacent scores. Ties go to the threshold that keeps the most rows.
    """
    if not (good_counts.any() and bad_counts.any()):
        return 1.0
    errors = np.cumsum(bad_counts - good_counts)
    cutoff_index = np.flatnonzero(errors == errors.min())[-1]
    return float(np.append(scores, 1.0)[cutoff_index : cutoff_index + 2].mean())


def _features() -> Column:
    return array(*(expr(f"least(double({feature}), 1)") for feature in FEATURES))


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))


def _anomaly_score(forest: IsolationForest) -> Column:
    @arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        batches = np.array_split(_to_feature_matrix(features), 1 + len(features) // 512)
        return pa.array(
            np.concatenate([forest.scores(batch) for batch in batches]).round(
                SCORE_DIGITS
            )
        )

    return score(_features())
