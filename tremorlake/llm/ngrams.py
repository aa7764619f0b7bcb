"""A naive Bayes language model over hashed byte trigrams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lower

from tremorlake.llm.arrays import flatten_strings, split_batches
from tremorlake.llm.frames import checkpoint

ORDER = 3
BUCKET_BITS = 16
MAX_LANGUAGES = 256
PSEUDO_COUNT = 0.1

# Sentinel bucket, after the hash buckets, for positions too close to the end of a text to start a full trigram.
_NO_TRIGRAM_BUCKET = 2**BUCKET_BITS


@dataclass(frozen=True)
class TrigramModel:
    """Stores ``log_probabilities[language, bucket]``. The constants above bound its size for any corpus."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "TrigramModel":
        """Fit on trigram counts from untruncated ``(text, lang)`` rows, skipping rows where either is null."""
        labelled_df = docs.select(lower("lang").alias("lang"), "text").dropna()
        partial_counts_df = labelled_df.mapInArrow(
            _count_trigrams, "lang string, bucket long, count long"
        )
        counts_df = checkpoint(
            partial_counts_df.groupBy("lang", "bucket").agg(
                F.sum("count").alias("count")
            )
        )
        languages = sorted(
            row.lang
            for row in counts_df.select("lang")
            .distinct()
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"there are more than {MAX_LANGUAGES} languages")

        counts = counts_df.toArrow()
        matrix = np.zeros((len(languages), _NO_TRIGRAM_BUCKET + 1))
        language_indices = pc.index_in(
            counts["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        matrix[language_indices, counts["bucket"].to_numpy()] = counts[
            "count"
        ].to_numpy()
        seen = matrix.any(axis=0)
        smoothed = matrix[:, seen] + PSEUDO_COUNT
        # Trigrams unseen in every language keep a weight of 0, so they do not bias the scores.
        matrix[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
        return cls(tuple(languages), matrix.astype(np.float32))

    def log_likelihoods(self, text: Column) -> Column:
        """Return per-language log-likelihoods, divided by ``ORDER`` because each byte is in that many trigrams."""

        @arrow_udf("array<double>")
        def score(texts: pa.Array) -> pa.Array:
            batch_scores = [
                self._sums(batch["text"])
                for batch in split_batches([pa.record_batch({"text": texts})], "text")
            ]
            return pa.array(
                (np.concatenate(batch_scores) / ORDER).tolist(), pa.list_(pa.float64())
            )

        return score(text)

    def _sums(self, texts: pa.Array) -> np.ndarray:
        buckets, offsets = _trigram_buckets(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        non_empty = offsets[1:] > offsets[:-1]
        for language, weights in enumerate(self.log_probabilities):
            sums[non_empty, language] = np.add.reduceat(
                weights[buckets], offsets[:-1][non_empty], dtype=np.float64
            )
        return sums


def _trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram starting at each byte, and the text offsets."""
    data, offsets = flatten_strings(pc.ascii_lower(texts))
    byte_windows = np.ndarray(
        len(data), "<u4", np.concatenate([data, np.zeros(4, np.uint8)]), strides=(1,)
    )
    buckets = ((byte_windows & (2 ** (8 * ORDER) - 1)) * np.uint32(0x9E3779B1)) >> (
        32 - BUCKET_BITS
    )
    for distance in range(1, ORDER):
        buckets[offsets[offsets >= distance] - distance] = _NO_TRIGRAM_BUCKET
    return buckets.astype(np.intp), offsets


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_NO_TRIGRAM_BUCKET + 1, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            for chunk in split_batches(
                [batch.filter(pc.equal(batch["lang"], language))], "text"
            ):
                totals[language] += np.bincount(
                    _trigram_buckets(chunk["text"])[0], minlength=_NO_TRIGRAM_BUCKET + 1
                )
    for language, counts in totals.items():
        buckets = np.flatnonzero(counts[:_NO_TRIGRAM_BUCKET])
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "count": counts[buckets],
            }
        )
