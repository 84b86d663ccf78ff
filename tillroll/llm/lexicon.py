"""A weighted lexicon, matched in one pass with Aho-Corasick against text normalized to undo obfuscation."""

import re
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick

# Cyrillic, Greek and other homoglyphs of each Latin letter. "l" maps to "i" because "1" can stand for either.
_HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙıӏl",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LATIN = {
    homoglyph: letter
    for letter, homoglyphs in _HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}
# Leetspeak: digits and symbols used in place of letters.
_LEET_TABLE = str.maketrans("01345789@$!", "oieastbgasi")
_LEET_PATTERN = re.compile("[0-9@$!]+")


class _NormalizationTable(dict):
    """A ``str.translate`` table that lazily computes and caches each character's normalized form."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        if unicodedata.category(character) == "Cf" or 0x300 <= code_point <= 0x36F:
            normalized = ""
        elif character in "@$!" or unicodedata.category(character)[0] in "LMN":
            normalized = "".join(
                _HOMOGLYPH_TO_LATIN.get(letter, letter)
                for letter in _HOMOGLYPH_TO_LATIN.get(character, character).lower()
            )
        else:
            normalized = " "
        self[code_point] = normalized
        return normalized


_NORMALIZATION_TABLE = _NormalizationTable()


def _decode_leet(run: re.Match) -> str:
    """Decode leetspeak adjacent to a letter. Preserve standalone numbers and treat "!" around a word as punctuation."""
    follows_letter = run.string[run.start() - 1 : run.start()].isalpha()
    precedes_letter = run.string[run.end() : run.end() + 1].isalpha()
    if not follows_letter and not precedes_letter:
        return re.sub("[@$!]", " ", run[0])
    leet_chars = run[0] if follows_letter else run[0].lstrip("!")
    return (leet_chars if precedes_letter else leet_chars.rstrip("!")).translate(
        _LEET_TABLE
    )


def normalize_words(text: str) -> list[str]:
    """Split text into lowercase words, replacing homoglyphs and leetspeak and removing invisible characters."""
    return _LEET_PATTERN.sub(
        _decode_leet,
        unicodedata.normalize("NFKC", text).translate(_NORMALIZATION_TABLE),
    ).split()


def _entry_pattern(entry: str) -> str:
    return " " + " ".join(normalize_words(entry)) + ("" if entry.endswith("*") else " ")


@dataclass(frozen=True)
class Lexicon:
    """Words and phrases with weights from 0 to 1; a trailing ``*`` matches any suffix.

    Matches contained in one of the ``exceptions`` are ignored. ``cut`` is the density at which a text
    has a 50% probability of being toxic. ``extra_words`` is added to every word count as smoothing,
    so that a single match doesn't disproportionately inflate the score of a short text.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    cut: float = 0.003
    extra_words: int = 200

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        entries = [
            *sorted(self.weights.items(), key=lambda entry: entry[1]),
            *dict.fromkeys(self.exceptions).items(),
        ]
        for entry, weight in entries:
            if (pattern := _entry_pattern(entry)).strip():
                automaton.add_word(pattern, (len(pattern), weight))
        automaton.make_automaton()
        return automaton

    def density(self, text: str | None) -> float:
        """Return the matched weight per word of the full text, using the highest weight at each start position."""
        words = normalize_words(text or "")
        matches, exception_ends = [], {}
        for end, (length, weight) in (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        ):
            if weight is None:
                # Matches are ordered by end offset, so overwriting never shortens an exception span.
                exception_ends.update(dict.fromkeys(range(end - length, end), end))
            else:
                matches.append((weight, end - length, end))
        max_weights = {
            start: weight
            for weight, start, end in sorted(matches)
            if exception_ends.get(start, -1) < end
        }
        return sum(max_weights.values()) / max(len(words) + self.extra_words, 1)


# Common English insults, weighted higher the rarer their benign use, with benign phrases as exceptions.
ENGLISH_INSULTS = Lexicon(
    weights={
        **dict.fromkeys(
            ["asshole*", "cretin*", "dumbass*", "idiot*", "imbecile*", "scumbag*"], 1.0
        ),
        **dict.fromkeys(
            ["drop dead", "go to hell", "kill yourself", "moron", "moronic", "morons"],
            1.0,
        ),
        **dict.fromkeys(
            ["bastard*", "jerk", "loser", "losers", "scum", "shut up", "stupid*"], 0.7
        ),
        **dict.fromkeys(
            ["disgusting", "dumb", "freak", "pathetic", "trash", "ugly", "worthless"],
            0.4,
        ),
    },
    exceptions=(
        "drop dead gorgeous",
        "dumb luck",
        "freak accident",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pond scum",
        "soap scum",
        "take out the trash",
        "trash bag*",
        "trash can",
        "ugly duckling",
    ),
)
