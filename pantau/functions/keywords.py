"""Keyword matching: the search stand-in (whole tokens) and the marts' substring tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def search_terms_matched(text, terms=config.KEYWORDS) -> Column:
    """Distinct tracked terms that occur as whole tokens, in ascending order.

    Tokens are the lower-cased text split at runs of characters other than
    ASCII letters, digits and underscore, so ``#Saham`` matches and
    ``bersaham`` does not.
    """
    terms = sorted(config.normalize_keywords(terms))
    tokens = F.split(F.lower(_col(text)), "[^a-z0-9_]+")
    return F.array_sort(F.array_distinct(F.array_intersect(tokens, F.array(*[F.lit(t) for t in terms]))))


def mentions(text, keyword: str) -> Column:
    """Whether the lower-cased text contains the keyword as a substring (null text: false)."""
    return F.coalesce(F.lower(_col(text)).contains(keyword.lower()), F.lit(False))


def keyword_hits(text, keywords=config.KEYWORDS) -> Column:
    """The keywords a text mentions, each once, in parameter order."""
    kws = config.normalize_keywords(keywords)
    lowered = F.lower(_col(text))
    return F.filter(F.array(*[F.lit(k) for k in kws]), lambda k: F.coalesce(lowered.contains(k), F.lit(False)))
