"""Train the toxicity model on a labelled corpus: learn insult stems and calibrate the scores."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    log,
    xxhash64,
)

from deedbook.llm import arrays
from deedbook.llm.tables import select_texts
from deedbook.llm.tasks import map_batches
from deedbook.llm.toxicity.lexicon import WORD_END, WORD_PATTERN, Lexicon
from deedbook.llm.toxicity.scoring import (
    ToxicityModel,
    features,
    sigmoid,
    score_toxicity,
)
from deedbook.operators.grouping import first_row_per_group
from deedbook.sources.scratch import materialise, tidy_run

_STEM_LENGTHS = 4, 12
# Toxic-to-clean frequency ratios a stem needs to be selected and to get full weight, respectively.
_LEAST_RATIO, _FULL_RATIO = 15, 100
# Standard deviation of the Gaussian prior around each default coefficient.
_PRIOR_STDDEV = np.array([2.0, 2.0, 0.5])


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most `max_examples` labelled texts, deterministically by hash of `doc_id`."""
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return first_row_per_group(
        select_texts(docs).join(broadcast(sampled_labels), "doc_id"), ["doc_id"], "text"
    )


def _extract_first_occurrences(batch: pa.RecordBatch) -> Sequence:
    """Return each word's first occurrence per text, with the next word's hash and the label."""
    words = arrays.Words.of(pc.utf8_lower(batch["text"]))
    word_matches = pc.extract_regex(words.vocabulary, f"(?P<word>{WORD_PATTERN})")
    encoded = pc.struct_field(word_matches, "word").fill_null("").dictionary_encode()
    codes = encoded.indices.to_numpy()[words.codes]
    text_indices = arrays.parent_indices(words.offsets)
    next_hashes = np.roll(arrays.hash_strings(encoded.dictionary)[codes], -1).astype(
        np.int32
    )
    next_hashes[arrays.run_offsets(text_indices)[1:] - 1] = 0
    first_indices = np.unique(
        text_indices.astype(np.int64) << 32 | codes, return_index=True
    )[1]
    labels = batch["toxic"].take(text_indices[first_indices])
    return (
        encoded.dictionary.take(codes[first_indices]),
        next_hashes[first_indices],
        labels,
    )


def _count_stems(word_counts: DataFrame) -> DataFrame:
    min_length, max_length = _STEM_LENGTHS
    stems_expr = f"""array_append(
        IF(length(word) < {min_length}, array(),
            transform(sequence({min_length}, least(length(word), {max_length})), n -> left(word, n))),
        concat(word, '{WORD_END}'))"""
    return (
        word_counts.selectExpr(f"explode({stems_expr}) AS stem", "toxic", "clean")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )


def learn_stems(examples: DataFrame, max_stems: int) -> dict[str, float]:
    """Return weights for word prefixes that are significantly over-represented in toxic texts.

    A word is counted once per distinct following word, so neither duplicate texts nor repetition
    within a text inflates its significance. Among nested stems, only the most significant is kept.
    """
    occurrences = map_batches(
        examples,
        _extract_first_occurrences,
        "word STRING, following INT, toxic BOOLEAN",
    )
    word_counts = materialise(
        occurrences.filter("word <> ''")
        .distinct()
        .groupBy("word")
        .agg(count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean"))
    )
    n_words, total_toxic, total_clean = word_counts.agg(
        count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not total_toxic or not total_clean:
        return {}
    toxic = col("toxic")
    clean = col("clean")
    toxic_rate = total_toxic / (total_toxic + total_clean)
    ratio = (toxic / total_toxic) / ((clean + 0.5) / total_clean)
    log_likelihood_ratio = toxic * log(toxic / (toxic + clean) / toxic_rate) + coalesce(
        clean * log(clean / (toxic + clean) / (1 - toxic_rate)), lit(0)
    )
    significant_stems = (
        _count_stems(word_counts)
        .filter(
            (ratio >= _LEAST_RATIO) & (log_likelihood_ratio >= math.log(10 * n_words))
        )
        .orderBy(log_likelihood_ratio.desc(), length("stem").desc(), "stem")
        .limit(max_stems)
    )
    stems = {}
    for stem, stem_ratio in significant_stems.select("stem", ratio).collect():
        if not any(stem.startswith(other) or other.startswith(stem) for other in stems):
            stems[stem] = min(1.0, math.log(stem_ratio) / math.log(_FULL_RATIO))
    return stems


def _fit_logistic_coefficients(
    inputs: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Compute the MAP logistic coefficients using Newton's method with step halving."""

    def loss(candidate: np.ndarray) -> float:
        log_loss = np.logaddexp(0, np.where(labels, -1, 1) * (inputs @ candidate)).sum()
        return log_loss + (((candidate - prior) / _PRIOR_STDDEV) ** 2).sum() / 2

    coefficients = prior
    for _ in range(100):
        probabilities = sigmoid(inputs @ coefficients)
        gradient = (
            inputs.T @ (probabilities - labels)
            + (coefficients - prior) / _PRIOR_STDDEV**2
        )
        hessian = (inputs.T * (probabilities * (1 - probabilities))) @ inputs + np.diag(
            _PRIOR_STDDEV**-2
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients = coefficients - step
        if np.abs(step).max() < 1e-7:
            return coefficients
    raise RuntimeError("the calibration of toxicity scores did not converge")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_stems: int = 5_000,
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled in `labels` (`doc_id`, `toxic`).

    Uses at most `max_examples` documents and considers the `max_stems` most significant stems.
    Null labels are ignored and conflicting labels resolve to toxic. Returns the default model
    unless there are both toxic and clean examples.
    """
    with tidy_run(docs.sparkSession):
        examples = materialise(_sample_examples(docs, labels, max_examples))
        model = ToxicityModel(Lexicon(learn_stems(examples, max_stems)))
        scored = score_toxicity(examples, model, keep=["toxic"])
        rows = sorted(scored.select("evidence", "n_chars", "toxic").collect())
    evidence, n_chars, toxic = np.array(rows, float).reshape(-1, 3).T
    if len(set(toxic)) < 2:
        return model
    coefficients = _fit_logistic_coefficients(
        features(evidence, n_chars), toxic, np.array(model.coefficients)
    )
    return ToxicityModel(model.lexicon, tuple(coefficients.tolist()))
