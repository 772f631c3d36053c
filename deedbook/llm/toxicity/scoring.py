"""Match the toxicity grammar against documents and convert the match weights into scores."""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from deedbook.llm import arrays
from deedbook.llm.tables import select_texts
from deedbook.llm.tasks import map_columns
from deedbook.llm.toxicity.grammar import PAUSE, STOP, grammar, is_finding
from deedbook.llm.toxicity.lexicon import WORD_PATTERN, Lexicon

_TOKEN_PATTERN = regex.compile(WORD_PATTERN + r"""|[.!?;,:"“”„«»]""")
_SCORES_SCHEMA = """score DOUBLE, evidence DOUBLE, n_chars BIGINT,
    clauses ARRAY<STRUCT<start: BIGINT, end: BIGINT, weight: DOUBLE, pattern: STRING>>"""


class Clause(NamedTuple):
    """A matched clause with its span, total match weight and highest-weighted pattern."""

    start: int
    end: int
    weight: float
    pattern: str


def _match_line(line: str, offset: int, classify: Callable) -> Iterator[Clause]:
    transitions, state, start, matches = grammar(), 0, None, []
    for token in _TOKEN_PATTERN.finditer(line + "."):
        symbol, word_weight = classify(token[0])
        state, output, weight = transitions[state][symbol]
        if start is None:
            start = token.start()
        if is_finding(output):
            matches.append((weight * word_weight, output))
        elif symbol in (STOP, PAUSE):
            if matches:
                total_weight = sum(weight for weight, _ in matches)
                yield Clause(
                    offset + start,
                    offset + token.start(),
                    total_weight,
                    max(matches)[1],
                )
            start, matches = None, []


def match_clauses(texts: pa.Array, lexicon: Lexicon) -> list[list[Clause]]:
    """Return the matched clauses of each text. The grammar state resets on every line.

    Lines without an insult or harm verb cannot match, so they are filtered out first.
    """
    line_lists = pc.split_pattern(pc.utf8_lower(texts), "\n")
    lines = line_lists.values
    text_offsets = line_lists.offsets.to_numpy()
    text_indices = arrays.parent_indices(text_offsets)
    line_starts = arrays.lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    classify = cache(lexicon.classify)
    clauses = [[] for _ in range(len(texts))]
    for line_idx in np.flatnonzero(
        pc.match_substring_regex(lines, lexicon.trigger_pattern)
    ):
        offset = int(
            line_starts[line_idx] - line_starts[text_offsets[text_indices[line_idx]]]
        )
        clauses[text_indices[line_idx]] += _match_line(
            lines[line_idx].as_py(), offset, classify
        )
    return clauses


def features(evidence: np.ndarray, n_chars: np.ndarray) -> np.ndarray:
    """Build the feature matrix: intercept, log match weight, and log length of matched texts."""
    length_term = np.minimum(evidence, 1) * np.log((n_chars + 1) / 1000)
    return np.column_stack([np.ones(len(evidence)), np.log1p(evidence), length_term])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic coefficients for `features`. The defaults work without training."""

    lexicon: Lexicon = Lexicon()
    coefficients: tuple[float, float, float] = (-4.0, 4.5, -0.3)

    def to_json(self) -> str:
        return json.dumps(
            {"stems": dict(self.lexicon.stems), "coefficients": self.coefficients}
        )

    @classmethod
    def from_json(cls, text: str) -> "ToxicityModel":
        payload = json.loads(text)
        return cls(Lexicon(payload["stems"]), tuple(payload["coefficients"]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), keep: Sequence[str] = ()
) -> DataFrame:
    """Return `doc_id`, the `keep` columns, and a `score` in [0, 1] based only on the text.

    `clauses` holds the matches behind the score, as code point spans with exclusive ends.
    `evidence` is their total weight and `n_chars` is the text length. Texts without a match,
    including null and empty ones, get the model's base rate.
    """

    def score_batch(texts: pa.Array) -> Sequence:
        clauses = match_clauses(texts, model.lexicon)
        evidence = np.array(
            [sum(clause.weight for clause in matches) for matches in clauses], float
        )
        n_chars = pc.utf8_length(texts).to_numpy()
        scores = sigmoid(features(evidence, n_chars) @ model.coefficients)
        return scores, evidence, n_chars, clauses

    return map_columns(select_texts(docs, *keep), ["text"], score_batch, _SCORES_SCHEMA)
