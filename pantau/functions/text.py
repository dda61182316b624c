"""Text cleaning as native column expressions.

The cleaner reproduces the original per-row cleaning function step by step,
quirks included, as one nested expression that stays inside whole-stage
codegen. The order of the steps matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config

# One character that Python's ``\S`` matches: anything but its Unicode whitespace
# (U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000). Java's own \S is narrower.
NON_SPACE = (
    r"[^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The cleaner's punctuation set, restricted to ASCII: !"#$%&'()*+,-./ :;<=>?@ [ ] ^_` {|}~
# (every ASCII punctuation mark except the backslash).
PUNCTUATION = r"[\x21-\x2F\x3A-\x40\x5B\x5D-\x60\x7B-\x7E]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_urls(c) -> Column:
    """Delete lower-case ``http`` and the non-whitespace run after it, even mid-word."""
    return F.regexp_replace(_col(c), "http" + NON_SPACE + "+", "")


def strip_short_links(c) -> Column:
    """Delete ``bit``, any one character but a line feed, ``ly/`` and the run after it."""
    return F.regexp_replace(_col(c), r"bit[^\n]ly/" + NON_SPACE + "+", "")


def strip_edge_chars(c, edge_chars: str = config.EDGE_CHARS) -> Column:
    """Remove any of the characters in ``edge_chars`` from both ends (a set, not a word)."""
    if not edge_chars:
        return _col(c)
    return F.btrim(_col(c), F.lit(edge_chars))


def strip_non_ascii(c) -> Column:
    """Delete every non-ASCII character, without transliterating."""
    return F.regexp_replace(_col(c), r"[^\x00-\x7F]", "")


def strip_newlines(c) -> Column:
    """Delete line feeds, gluing the words around them."""
    return F.regexp_replace(_col(c), r"\n+", "")


def punctuation_to_space(c) -> Column:
    """Turn each run of ASCII punctuation, except the backslash, into one space."""
    return F.regexp_replace(_col(c), PUNCTUATION + "+", " ")


def collapse_spaces(c) -> Column:
    """Collapse runs of U+0020 into one."""
    return F.regexp_replace(_col(c), " +", " ")


def trim_spaces(c) -> Column:
    """Trim U+0020 from both ends; an empty result is kept."""
    return F.trim(_col(c))


def clean_text(c, edge_chars: str = config.EDGE_CHARS) -> Column:
    """The nine cleaning steps in order. Case, digits, tabs, CRs and backslashes survive.

    The emoticon step is subsumed by the non-ASCII step, so it is left out of
    the chain; the result is the same.
    """
    x = strip_urls(c)
    x = strip_short_links(x)
    x = strip_edge_chars(x, edge_chars)
    x = strip_non_ascii(x)
    x = strip_newlines(x)
    x = punctuation_to_space(x)
    x = collapse_spaces(x)
    return trim_spaces(x)


def word_tokens(c, pattern: str = "[^a-z0-9]+") -> Column:
    """Lower-case a text and split it at runs of characters matching ``pattern``; empties dropped."""
    return F.filter(F.split(F.lower(_col(c)), pattern), lambda t: t != "")


def char_length(c) -> Column:
    """Number of characters of a text."""
    return F.char_length(_col(c))
