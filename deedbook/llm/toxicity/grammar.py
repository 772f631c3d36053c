"""Five weighted finite-state transducers over token classes, and their composition.

Each transducer maps a state and an input symbol to an arc: the next state, an output symbol and a
weight. The initial state is always "start". When composed, each transducer consumes the output of
the previous one, and the weights are multiplied. Lowercase symbols are findings, such as "insult",
to which later transducers append qualifiers: "insult+aimed+negated".
"""

from collections.abc import Callable, Hashable, Iterable
from functools import cache, reduce

# Token classes that a lexicon assigns to words and punctuation.
WORD = "WORD"
STOP = "STOP"  # ends a sentence
PAUSE = "PAUSE"  # ends a clause
QUOTE = "QUOTE"
LINK = "LINK"  # articles, forms of "to be" and similar function words
BOOST = "BOOST"  # intensifiers
NOT = "NOT"
SAYS = "SAYS"
YOU = "YOU"
THEY = "THEY"
VICTIM = "VICTIM"  # object-only pronouns
WILL = "WILL"
HARM = "HARM"
INSULT = "INSULT"
TOKEN_CLASSES = (
    WORD,
    STOP,
    PAUSE,
    QUOTE,
    LINK,
    BOOST,
    NOT,
    SAYS,
    YOU,
    THEY,
    VICTIM,
    WILL,
    HARM,
    INSULT,
)

# Intermediate symbols for intended or imperative harm, which is a finding only if aimed at a person.
_ANNOUNCED, _DEMANDED = "ANNOUNCED", "DEMANDED"

Arc = tuple[Hashable, str, float]
Transducer = Callable[[Hashable, str], Arc]


def is_finding(symbol: str) -> bool:
    return symbol.islower()


def insult(state: str, symbol: str) -> Arc:
    """Emit a finding for each insult, weighted higher after an intensifier or another insult."""
    if symbol == INSULT:
        return "heated", "insult", 1.25 if state == "heated" else 1.0
    return "heated" if symbol == BOOST else "start", symbol, 1.0


def threat(state: str, symbol: str) -> Arc:
    """Tag harm verbs that follow a statement of intent or open a clause as an imperative."""
    if symbol == HARM:
        return (
            "inside",
            {"intent": _ANNOUNCED, "start": _DEMANDED}.get(state, WORD),
            1.0,
        )
    if symbol in (STOP, PAUSE, QUOTE):
        return "start", symbol, 1.0
    if symbol == WILL or (
        state == "intent" and symbol in (LINK, BOOST, NOT, VICTIM, YOU)
    ):
        return "intent", symbol, 1.0
    return "inside", symbol, 1.0


def target(state: str, symbol: str) -> Arc:
    """Upweight insults aimed at a person, and emit a threat only when harm targets a person."""
    if symbol == "insult":
        weight = {YOU: 2.5, VICTIM: 1.5, THEY: 1.5}.get(state)
        return (state, "insult+aimed", weight) if weight else ("start", symbol, 1.0)
    if (state, symbol) in (
        (VICTIM, _ANNOUNCED),
        (_ANNOUNCED, VICTIM),
        (_ANNOUNCED, YOU),
    ):
        return "start", "threat+aimed", 4.0
    if state == _DEMANDED and symbol == VICTIM:
        return "start", "threat+aimed", 3.0
    if symbol in (YOU, THEY, VICTIM, _ANNOUNCED, _DEMANDED):
        return symbol, symbol, 1.0
    return state if symbol in (LINK, BOOST, NOT, WILL) else "start", symbol, 1.0


def negation(state: str, symbol: str) -> Arc:
    """Heavily downweight findings after a negation, until the next ordinary word or punctuation."""
    if is_finding(symbol) and state == "negated":
        return state, f"{symbol}+negated", 0.1
    if symbol == NOT:
        return "negated", symbol, 1.0
    return "start" if symbol in (WORD, STOP, PAUSE, QUOTE) else state, symbol, 1.0


def reported_speech(state: str, symbol: str) -> Arc:
    """Downweight findings inside quotation marks or after a reporting verb in the same sentence."""
    if is_finding(symbol) and state != "start":
        return state, f"{symbol}+reported", 0.25
    if symbol == QUOTE:
        return "start" if state == "quoted" else "quoted", symbol, 1.0
    if state != "quoted" and symbol in (SAYS, STOP):
        return "reported" if symbol == SAYS else "start", symbol, 1.0
    return state, symbol, 1.0


def compose(first: Transducer, second: Transducer) -> Transducer:
    def composed(state: Hashable, symbol: str) -> Arc:
        states = (state, state) if state == "start" else state
        first_state, first_output, first_weight = first(states[0], symbol)
        second_state, second_output, second_weight = second(states[1], first_output)
        return (first_state, second_state), second_output, first_weight * second_weight

    return composed


def build_transition_table(
    transducer: Transducer, symbols: Iterable[str]
) -> list[dict[str, Arc]]:
    """Return the arcs of every reachable state. States are numbered, with 0 as the start state."""
    states, table = ["start"], []
    for state in states:
        arcs = {symbol: transducer(state, symbol) for symbol in symbols}
        states += dict.fromkeys(arc[0] for arc in arcs.values() if arc[0] not in states)
        table.append(
            {symbol: (states.index(arc[0]), *arc[1:]) for symbol, arc in arcs.items()}
        )
    return table


@cache
def grammar() -> list[dict[str, Arc]]:
    """Compose the five transducers into one transition table that needs one lookup per token."""
    return build_transition_table(
        reduce(compose, (insult, threat, target, negation, reported_speech)),
        TOKEN_CLASSES,
    )
