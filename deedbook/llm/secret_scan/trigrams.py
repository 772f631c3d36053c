"""Extract the trigrams a text must contain to match a regular expression (based on Cox 2012).

A query is an OR of clauses, and each clause is an AND of UTF-8 byte trigrams with ASCII letters
lowercased. When a pattern is too broad or has too many alternatives, the query is relaxed. This
can add false positives but never false negatives.
"""

import re
from re import _constants as nodes
from re import _parser

TrigramQuery = frozenset[frozenset[int]]
MATCH_ALL: TrigramQuery = frozenset([frozenset()])

_MAX_ALTERNATIVES = 32
_MAX_CLASS_SIZE = 8
_REPEAT_OPCODES = nodes.MAX_REPEAT, nodes.MIN_REPEAT, nodes.POSSESSIVE_REPEAT


def required_trigrams(pattern: str) -> TrigramQuery:
    """Return a query that every matching text satisfies, or `MATCH_ALL` if none is required."""
    return _sequence_query(_parser.parse(pattern, re.ASCII))


def trigrams_of(text: str) -> frozenset[int]:
    data = text.encode(errors="surrogatepass").lower()
    return frozenset(
        int.from_bytes(data[i : i + 3], "big") for i in range(len(data) - 2)
    )


def _or_query(clauses) -> TrigramQuery:
    clauses = set(clauses)
    return frozenset(
        clause for clause in clauses if not any(other < clause for other in clauses)
    )


def _and_query(left: TrigramQuery, right: TrigramQuery) -> TrigramQuery:
    if len(left) * len(right) > _MAX_ALTERNATIVES:
        return max(left, right, key=lambda query: min(map(len, query)))
    return _or_query(
        left_clause | right_clause for left_clause in left for right_clause in right
    )


def _cross_concat(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if (
        prefixes is None
        or suffixes is None
        or len(prefixes) * len(suffixes) > _MAX_ALTERNATIVES
    ):
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _expand_sequence(sequence) -> set[str] | None:
    strings = {""}
    for node in sequence:
        strings = _cross_concat(strings, _expand_node(*node))
    return strings


def _expand_node(opcode, value) -> set[str] | None:
    """Return all strings a node matches, or None if they cannot be enumerated cheaply."""
    if opcode is nodes.LITERAL:
        return {chr(value)}
    if opcode in (nodes.AT, nodes.ASSERT, nodes.ASSERT_NOT):
        return {""}
    if opcode is nodes.SUBPATTERN:
        return _expand_sequence(value[-1])
    if opcode is nodes.IN and len(value) <= _MAX_CLASS_SIZE:
        alternatives = [_expand_node(*member) for member in value]
    elif opcode is nodes.BRANCH:
        alternatives = [_expand_sequence(branch) for branch in value[1]]
    elif opcode in _REPEAT_OPCODES and value[1] <= _MAX_CLASS_SIZE:
        min_count, max_count, body = value
        alternatives = [
            _expand_sequence(list(body) * n) for n in range(min_count, max_count + 1)
        ]
    else:
        return None
    return None if None in alternatives else set().union(*alternatives)


def _node_query(opcode, value) -> TrigramQuery:
    """Build the query for a node that matches too many strings to enumerate."""
    if opcode is nodes.SUBPATTERN or (opcode in _REPEAT_OPCODES and value[0] > 0):
        return _sequence_query(value[-1])
    if opcode is nodes.BRANCH:
        return _or_query(
            clause for branch in value[1] for clause in _sequence_query(branch)
        )
    return MATCH_ALL


def _sequence_query(sequence) -> TrigramQuery:
    query, literals = MATCH_ALL, {""}
    for node in sequence:
        strings = _expand_node(*node)
        if extended := _cross_concat(literals, strings):
            literals = extended
            continue
        query = _and_query(query, _or_query(map(trigrams_of, literals)))
        literals = strings or {""}
        if strings is None:
            query = _and_query(query, _node_query(*node))
    return _and_query(query, _or_query(map(trigrams_of, literals)))
