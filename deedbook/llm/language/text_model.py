"""Naive Bayes language model over the character trigrams of each word."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, lit, pmod, xxhash64

from deedbook.llm import arrays
from deedbook.llm.tables import row_key, sanitize_text
from deedbook.llm.tasks import map_batches

UNKNOWN_LANGUAGE = "und"
MAX_LANGUAGES = 250
_NUM_BUCKETS = 1 << 16
# Fraction of each language's probability mass that is spread uniformly over all trigrams.
_SMOOTHING = 0.02
# Each letter appears in three trigrams, so log-likelihoods are scaled to avoid triple counting.
_TRIGRAM_OVERLAP = 3


def _hash_trigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of the trigram centred on each letter of each word."""
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", " ")
    padded = pc.binary_join_element_wise(" ", letters, " ", "")
    text = arrays.utf8_bytes(padded)[1].tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    word_indices = arrays.parent_indices(
        arrays.lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    )
    centres = np.flatnonzero(code_points != ord(" "))
    return word_indices[centres], arrays.window_hashes(code_points, 3)[centres - 1] & (
        _NUM_BUCKETS - 1
    )


@dataclass(frozen=True)
class TextModel:
    """Log-probabilities of hashed trigrams, with one row per entry in `languages`.

    The last language is `UNKNOWN_LANGUAGE`, which has a uniform trigram distribution. It scores
    highest when a text fits no other language, for example when it uses a different script.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's letter count and a text-by-language matrix of log-likelihoods."""
        words = arrays.Words.of(texts)
        word_indices, buckets = _hash_trigrams(words.vocabulary)
        text_indices = arrays.parent_indices(words.offsets)

        def sum_by_text(trigram_weights: np.ndarray | None) -> np.ndarray:
            word_totals = np.bincount(
                word_indices, trigram_weights, len(words.vocabulary)
            )
            return np.bincount(text_indices, word_totals[words.codes], len(texts))

        columns = [
            sum_by_text(log_probs[buckets]) / _TRIGRAM_OVERLAP
            for log_probs in self.log_probabilities
        ]
        return sum_by_text(None).astype(np.int64), np.column_stack(columns)


def _count_trigrams(batch: pa.RecordBatch) -> Sequence:
    flat_indices, counts = [], []
    for language in batch["language"].unique().to_pylist():
        words = arrays.Words.of(
            batch["text"].filter(pc.equal(batch["language"], language))
        )
        word_indices, buckets = _hash_trigrams(words.vocabulary)
        bucket_counts = np.bincount(buckets, np.bincount(words.codes)[word_indices])
        flat_indices.append(language * _NUM_BUCKETS + np.flatnonzero(bucket_counts))
        counts.append(bucket_counts[bucket_counts > 0].astype(np.int64))
    return np.concatenate(flat_indices), np.concatenate(counts)


def fit_text_model(docs: DataFrame, examples_per_language: int = 10_000) -> TextModel:
    """Fit a model using the `lang` column as labels, skipping null and unknown labels.

    Languages with more than `examples_per_language` rows are downsampled by row hash to roughly
    that size. If no rows are labelled, the model contains only `UNKNOWN_LANGUAGE`.
    """
    labelled_df = docs.select("doc_id", "text", "lang").filter(
        col("lang") != UNKNOWN_LANGUAGE
    )
    label_counts = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    languages = [language for language, _ in label_counts]
    counts = np.zeros((len(languages) + 1, _NUM_BUCKETS))
    if languages:
        language_index = (array_position(lit(languages), col("lang")) - 1).cast("int")
        sample_bucket = pmod(
            xxhash64(row_key()), get(lit([n for _, n in label_counts]), language_index)
        )
        sampled_df = labelled_df.filter(sample_bucket < examples_per_language).select(
            language_index.alias("language"), sanitize_text().alias("text")
        )
        partial_counts_df = map_batches(
            sampled_df, _count_trigrams, "cell BIGINT, count BIGINT"
        )
        flat_indices, totals = (
            partial_counts_df.groupBy("cell").sum("count").toArrow().columns
        )
        counts.ravel()[flat_indices.to_numpy()] = totals.to_numpy()
    totals = counts.sum(1, keepdims=True)
    frequencies = np.where(totals > 0, counts / np.maximum(totals, 1), 1 / _NUM_BUCKETS)
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING / _NUM_BUCKETS
    return TextModel(
        (*languages, UNKNOWN_LANGUAGE), np.log(smoothed).astype(np.float32)
    )
