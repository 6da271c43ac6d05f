"""Cheap, noisy labelling functions for toxicity. Each lexicon or regex casts one vote per text."""

from collections import Counter
from collections.abc import Mapping, Set
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartilha.llm.words import fold

STEM_LENGTHS = range(3, 9)
_WORD_END, _RECURRING = "$", "+"
_WORDS_PER_CHANCE_USE = 500

# Common abusive English words, by category. Other languages are learned from labelled documents.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons stupid dumb imbecile cretin dimwit brainless",
    "contempt": "loser losers pathetic worthless useless clown clowns fool fools coward",
    "disgust": "scum trash garbage filth filthy disgusting vile vermin parasite repulsive",
    "profanity": "fuck fucking shit bitch bastard asshole crap damn jerk prick",
    "hostility": "hate despise kill murder strangle destroy die",
}
# RE2 patterns for phrases and typography that are common in abusive text.
PATTERNS = {
    "name_calling": r"(?i)you(?:'re| are)? (?:such )?(?:an? )?(?:idiot|moron|loser|fool|disgrace)",
    "dismissal": r"(?i)shut up|get lost|drop dead|go to hell|kill yourself|nobody likes you",
    "masked_word": r"[A-Za-z][*#@$]{2,}[A-Za-z]",
    "shouting": r"[A-Z]{4,}[ !]+[A-Z]{4,}[ !]+[A-Z]{4,}",
    "exclaiming": r"[!?]{3}",
}


def word_term(word: str) -> str:
    """Return the whole-word term for `word`, truncated to the maximum stem length."""
    return (word + _WORD_END)[: STEM_LENGTHS[-1]]


def are_nested(term: str, other: str) -> bool:
    """Return whether one term is a prefix of the other, so that the same word can produce both."""
    shorter, longer = sorted(
        (t.removesuffix(_RECURRING) for t in (term, other)), key=len
    )
    return longer.startswith(shorter)


def extract_terms(texts: list[str], among: Set[str] | None = None) -> list[set[str]]:
    """Return the set of terms in each text. Restricting the vocabulary with `among` is faster.

    A term is a stem (prefix) of a normalized word: `fool` yields `foo`, `fool` and the whole-word
    term `fool$`. A stem that occurs too often to be incidental (twice in a short text) also yields
    a recurrence term such as `fool+`.
    """
    min_length = STEM_LENGTHS[0]
    prefixes = None if among is None else {term[:min_length] for term in among}
    term_sets = []
    for text in fold(texts).texts():
        words, stem_counts = (text + " ").replace(
            " ", _WORD_END + " "
        ).split(), Counter()
        recurrence_threshold = 2 + len(words) // _WORDS_PER_CHANCE_USE
        if prefixes is not None:
            words = [word for word in words if word[:min_length] in prefixes]
        for length in STEM_LENGTHS:
            stem_counts.update([word[:length] for word in words if len(word) >= length])
        terms = {
            *stem_counts,
            *[
                stem + _RECURRING
                for stem, count in stem_counts.items()
                if count >= recurrence_threshold
            ],
        }
        term_sets.append(terms if among is None else terms & among)
    return term_sets


class Voters(NamedTuple):
    """Named lexicons and regex patterns. Each votes 1 if it matches anywhere in a text."""

    lexicons: Mapping[str, frozenset[str]]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        """Voter names, in the column order of the vote matrix."""
        return [*self.lexicons, *self.patterns]

    def vote(self, texts: list[str]) -> np.ndarray:
        """Return a binary vote matrix with one row per text and one column per voter."""
        term_sets = extract_terms(
            texts, among=frozenset().union(*self.lexicons.values())
        )
        text_array = pa.array(texts, pa.large_string())
        lexicon_votes = [
            [not lexicon.isdisjoint(terms) for terms in term_sets]
            for lexicon in self.lexicons.values()
        ]
        pattern_votes = [
            pc.match_substring_regex(text_array, pattern).to_pylist()
            for pattern in self.patterns.values()
        ]
        return np.array(lexicon_votes + pattern_votes, np.int8).T


DEFAULT_VOTERS = Voters(
    {
        name: frozenset(map(word_term, words.split()))
        for name, words in LEXICONS.items()
    },
    PATTERNS,
)
