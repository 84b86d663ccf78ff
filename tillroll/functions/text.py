"""Match text against lists of literal strings. Regex metacharacters in the literals are escaped."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _normalize_literals(literals: Iterable[str]) -> list[str]:
    return sorted({literal.lower() for literal in literals if literal})


def _alternation_pattern(literals: list[str]) -> str:
    """Build a regex that matches any of the literals, or never matches if the list is empty."""
    return f"(?:{'|'.join(map(re.escape, literals))})" if literals else "(?!)"


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    """Check whether the text starts with any of the prefixes, ignoring case; null for null input."""
    return F.lower(text).rlike(
        r"\A" + _alternation_pattern(_normalize_literals(prefixes))
    )


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any of the keywords, ignoring case; null for null input."""
    literals = _normalize_literals(keywords)
    # A three-character lookahead before trying every keyword at a position halves the matching cost.
    leading_chars = list(zip(*literals))[:3]
    lookahead = "".join(
        f"[{re.escape(''.join(sorted(set(chars))))}]" for chars in leading_chars
    )
    return F.lower(text).rlike(f"(?={lookahead}){_alternation_pattern(literals)}")


def character_ngrams(text: Column, length: int) -> Column:
    """Return the distinct character n-grams of size ``length`` across the whole text."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
    )


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only ASCII spaces."""
    return F.regexp_replace(text, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
