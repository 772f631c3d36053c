"""Bayesian language identification that combines four signals.

    P(language | page) ~ P(language | host) P(text | language)
                         P(declaration | language) P(suffix | language)

The text likelihood dominates for long pages, and the other signals resolve short or ambiguous
ones. Everything except the text model is estimated from the input pages, using each page's
text-only prediction as a vote:

- A host's prior is the vote distribution of its other pages, smoothed towards that of the other
  hosts in its domain, which is in turn smoothed towards the corpus distribution.
- Declared languages and domain suffixes are weighted by their agreement with the votes, so a
  language that templates declare by default carries little weight.
"""

from collections.abc import Collection, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    exp,
    from_json,
    get,
    greatest,
    grouping_id,
    lit,
    log,
    nullif,
    struct,
    transform,
    zip_with,
)

from deedbook.llm import arrays
from deedbook.llm.language.evidence import (
    extract_document_evidence,
    extract_domain,
    language_from_tld,
)
from deedbook.llm.language.text_model import UNKNOWN_LANGUAGE, TextModel
from deedbook.llm.tables import pack_row, row_key, sanitize_text
from deedbook.llm.tasks import map_columns, runs_in_steps
from deedbook.operators.skew import salted_join
from deedbook.sources.scratch import materialise

# Pseudo-count given to the parent distribution when smoothing a host or domain prior.
PRIOR_STRENGTH = 10.0
MIN_CONFIDENCE = 0.8
# Prior accuracy of a hint, and the weight of that prior as a pseudo-count of votes.
_HINT_ACCURACY, _HINT_STRENGTH = 0.8, 20.0
_HINT_COLUMNS = "declared_hint", "suffix_hint"


def _score_texts(
    evidence: DataFrame, keys: Sequence[str], model: TextModel
) -> DataFrame:
    """Replace each text with its log-likelihoods and vote, encoding languages as indices."""
    broadcast_model = evidence.sparkSession.sparkContext.broadcast(model)
    known_languages = lit(list(model.languages[:-1])).cast("array<string>")

    def to_language_index(language: Column) -> Column:
        return (nullif(array_position(known_languages, language), lit(0)) - 1).cast(
            "int"
        )

    def score_batch(texts: pa.Array) -> Sequence:
        n_letters, scores = broadcast_model.value.log_likelihoods(texts)
        score_lists = arrays.to_list_array(
            np.arange(len(texts) + 1) * scores.shape[1], scores.ravel()
        )
        return (
            n_letters,
            score_lists,
            pa.array(scores.argmax(1), pa.int32(), mask=n_letters == 0),
        )

    input_df = evidence.select(
        struct(*keys).alias("keys"),
        sanitize_text().alias("text"),
        "declared",
        "host",
        to_language_index(col("declared")).alias("declared_hint"),
        to_language_index(language_from_tld(col("host"))).alias("suffix_hint"),
    )
    return map_columns(
        input_df, ["text"], score_batch, "n_letters BIGINT, fit ARRAY<DOUBLE>, vote INT"
    )


def _estimate_corpus_priors(
    scored_df: DataFrame, n_languages: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the corpus language priors and, per hint, log P(hinted language | true language)."""
    votes_df = scored_df.filter("vote IS NOT NULL")
    grouping_sets = [["vote"], *(["vote", hint] for hint in _HINT_COLUMNS)]
    counts_df = votes_df.groupingSets(grouping_sets, "vote", *_HINT_COLUMNS).agg(
        count("*").alias("votes"),
        (grouping_id() == 2 ** len(_HINT_COLUMNS) - 1).alias("is_total"),
    )
    hint_prior = (
        _HINT_ACCURACY * np.eye(n_languages) + (1 - _HINT_ACCURACY) / n_languages
    )
    votes = np.ones(n_languages)
    confusion = {hint: _HINT_STRENGTH * hint_prior for hint in _HINT_COLUMNS}
    for row in counts_df.collect():
        if row.is_total:
            votes[row.vote] += row.votes
        for hint in _HINT_COLUMNS:
            if row[hint] is not None:
                confusion[hint][row[hint], row.vote] += row.votes
    log_likelihoods = {
        hint: np.log(counts / counts.sum(0)) for hint, counts in confusion.items()
    }
    return votes / votes.sum(), log_likelihoods


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _host_weights(
    scored_df: DataFrame, corpus_priors: np.ndarray, strength: float
) -> DataFrame:
    """Return each host's votes per language, plus `strength` pseudo-counts from its domain prior."""
    language_indices = range(len(corpus_priors))
    hosts_df = materialise(
        scored_df.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            array(*(count_if(col("vote") == i) for i in language_indices)).alias(
                "votes"
            )
        )
        .withColumn("domain", extract_domain(col("host")))
    )
    domains_df = hosts_df.groupBy("domain").agg(
        array(*(F.sum(col("votes")[i]) for i in language_indices)).alias("domain_votes")
    )
    joined_df = salted_join(
        hosts_df, materialise(domains_df), ["domain"], spread_by="host"
    )
    sibling_votes = zip_with(
        "domain_votes", "votes", lambda domain, host: domain - host
    )
    smoothed = zip_with(
        sibling_votes, lit(corpus_priors), lambda votes, prior: votes + strength * prior
    )
    scale = strength / (_array_sum("domain_votes") - _array_sum("votes") + strength)
    weights = zip_with(
        "votes", smoothed, lambda votes, domain_weight: votes + scale * domain_weight
    )
    return joined_df.select("host", weights.alias("weights"))


@runs_in_steps
def identify_languages(
    evidence: DataFrame,
    keys: Sequence[str],
    model: TextModel,
    strength: float = PRIOR_STRENGTH,
) -> DataFrame:
    """Return the `keys`, `language` and `confidence` for each row of `text`, `declared` and `host`.

    `text_language` is the text-only prediction, and is null when `n_letters` is 0. Null or unknown
    declarations and suffixes are ignored, and rows without a host use the corpus prior. A text
    without letters is classified from the prior and hints alone. Ties are broken by language name.
    """
    scored_df = materialise(_score_texts(evidence, keys, model))
    n_languages = len(model.languages)
    corpus_priors, hint_log_likelihoods = _estimate_corpus_priors(
        scored_df, n_languages
    )
    host_weights_df = materialise(_host_weights(scored_df, corpus_priors, strength))

    def log_posterior(log_likelihood: Column, language: Column) -> Column:
        own_vote = col("vote").eqNullSafe(language).cast("int")
        prior = coalesce(
            get("weights", language) - own_vote, get(lit(corpus_priors), language)
        )
        score = log_likelihood + log(greatest(prior, lit(1e-12)))
        for hint, matrix in hint_log_likelihoods.items():
            flat_matrix = from_json(lit(str(matrix.ravel().tolist())), "array<double>")
            score += coalesce(
                get(flat_matrix, col(hint) * n_languages + language), lit(0)
            )
        return score

    languages = lit(list(model.languages))
    max_score = col("best")
    return (
        salted_join(scored_df, host_weights_df, ["host"], "left", spread_by="keys")
        .withColumn("odds", transform("fit", log_posterior))
        .withColumn("best", array_max("odds"))
        .select(
            "keys.*",
            element_at(languages, array_position("odds", max_score).cast("int")).alias(
                "language"
            ),
            (
                1 / _array_sum(transform("odds", lambda score: exp(score - max_score)))
            ).alias("confidence"),
            get(languages, "vote").alias("text_language"),
            "declared",
            "n_letters",
        )
    )


def is_accepted(
    wanted: Collection[str] | None = None, min_confidence: float = MIN_CONFIDENCE
):
    """Return a predicate for rows with letters, a `wanted` language and at least `min_confidence`.

    If `wanted` is None, any known language is accepted.
    """
    language = col("language")
    is_wanted = (
        language != UNKNOWN_LANGUAGE if wanted is None else language.isin(list(wanted))
    )
    return is_wanted & (col("confidence") >= min_confidence) & (col("n_letters") > 0)


def filter_by_language(
    docs: DataFrame,
    model: TextModel,
    wanted: Collection[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the documents that pass `is_accepted`, unchanged. Null and empty texts are dropped."""

    def build_join_key(source_col: str) -> Column:
        return array(row_key(), source_col).alias("key")

    evidence = extract_document_evidence(docs).select("*", build_join_key("host"))
    identified_df = identify_languages(evidence, ["key"], model)
    rejected_df = identified_df.filter(~is_accepted(wanted, min_confidence))
    rejected_df = materialise(rejected_df.select("key").distinct())
    keyed_df = docs.select(pack_row(), build_join_key("source"))
    return keyed_df.join(rejected_df, "key", "left_anti").select("row.*")
