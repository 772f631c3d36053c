"""Token classes and weights from a small built-in lexicon and insult stems learnt from labels."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from deedbook.llm.toxicity import grammar

# Suffix marking a stem that must match the whole word.
WORD_END = "$"
# Letters and combining marks, plus the English contraction "n't".
WORD_PATTERN = r"[\p{L}\p{M}]+(?:['’]t\b)?"

# Function words and harm verbs in English, German, French and Spanish, grouped by language.
_WORDS_BY_CLASS = {
    grammar.STOP: ". ! ? ;",
    grammar.PAUSE: ", : but aber sondern mais pero",
    grammar.QUOTE: '" “ ” „ « »',
    grammar.LINK: """a an the am are is was were be re s m to all of and just nothing bunch piece
        ein eine bist ist sind seid
        un une es est êtes sont espèce de
        una eres sois son""",
    grammar.BOOST: """so such very really total totally complete utter absolute damn fucking
        sehr völlig verdammt verdammter
        très vraiment sale tellement
        muy tan maldito maldita""",
    grammar.NOT: """not no never isn't aren't wasn't weren't don't doesn't won't wouldn't
        nicht nie niemals kein keine
        pas jamais
        nunca jamás""",
    grammar.SAYS: """said says called calls wrote shouted yelled claimed told quoted
        sagte nannte schrieb behauptete
        dit disait traité écrit
        dijo llamó escribió gritó""",
    grammar.YOU: "you du ihr tu vous toi tú usted vosotros",
    grammar.THEY: "he she they er sie il elle ils elles él ella ellos ellas",
    grammar.VICTIM: "him her them yourself yourselves dich euch ihn te",
    grammar.WILL: "will ll shall gonna going werde werden vais allons voy vamos",
    grammar.HARM: """kill murder hurt stab shoot strangle beat punch
        töten umbringen erschießen verprügeln
        tuer frapper égorger
        matar golpear apuñalar""",
}
# Insults in the same languages, followed by words that are only insulting in some contexts.
_INSULTS = """idiot idiots moron morons imbecile imbeciles scum scumbag loser losers
    asshole assholes bastard bastards bitch dumbass jackass cretin
    idioten vollidiot arschloch dummkopf trottel abschaum mistkerl
    idiote imbécile crétin connard connasse salaud abruti
    idiota imbécil gilipollas cabrón pendejo escoria"""
_MILD_INSULTS = """stupid dumb pathetic worthless disgusting ugly fool clown trash garbage
    dumm blöd erbärmlich widerlich
    stupide minable débile
    estúpido estúpida patético basura"""

_CLASS_BY_WORD = {
    word: name for name, words in _WORDS_BY_CLASS.items() for word in words.split()
}
_BUILT_IN_WEIGHTS = {
    word + WORD_END: weight
    for words, weight in ((_INSULTS, 1.0), (_MILD_INSULTS, 0.5))
    for word in words.split()
}


@dataclass(frozen=True)
class Lexicon:
    """The built-in lexicon plus `stems`: insult prefixes mapped to weights of at most 1."""

    stems: Mapping[str, float] = field(default_factory=dict)

    @cached_property
    def _lengths(self) -> set[int]:
        return set(map(len, self.stems))

    def classify(self, word: str) -> tuple[str, float]:
        """Return the token class and weight of a lower-case word or punctuation mark."""
        if token_class := _CLASS_BY_WORD.get(word.replace("’", "'")):
            return token_class, 1.0
        terminated_word = word + WORD_END
        stem_weights = [
            self.stems.get(terminated_word[:length], 0) for length in self._lengths
        ]
        weight = max([_BUILT_IN_WEIGHTS.get(terminated_word, 0), *stem_weights])
        return (grammar.INSULT, weight) if weight else (grammar.WORD, 1.0)

    @cached_property
    def trigger_pattern(self) -> str:
        """Prefilter regex that matches every lower-case text the grammar could match."""
        harm_verbs = _WORDS_BY_CLASS[grammar.HARM].split()
        stems = {
            stem.removesuffix(WORD_END)
            for stem in (*_BUILT_IN_WEIGHTS, *self.stems, *harm_verbs)
        }
        return f"(?:^|[^a-z])(?:{'|'.join(map(re.escape, sorted(stems)))})"
