"""Pipeline parameters and their defaults."""

from __future__ import annotations

import datetime as _dt

# The three tracked investment terms: stocks, mutual funds, Islamic bonds.
KEYWORDS: tuple[str, ...] = ("saham", "reksadana", "sukuk")

# Source language code kept by curation (Indonesian).
LANGUAGE = "in"

# Local zone of the tracked audience and its fixed offset from UTC.
TIME_ZONE = "Asia/Jakarta"
OFFSET_HOURS = 7

# Characters stripped from both ends of a text by the cleaner (a set, not a word).
EDGE_CHARS = "[link]"

# Leaderboard parameters: authors need more than one post; keep the top ten.
MIN_POSTS = 2
TOP_K = 10

# Partial first local day of the curated history, left out of daily and hourly marts.
EXCLUDED_DATES: tuple[_dt.date, ...] = (_dt.date(2023, 9, 1),)

# Default instant for selecting "yesterday" in a reproducible report run.
DEFAULT_AS_OF = _dt.datetime(2024, 4, 2, 3, 0, 0, tzinfo=_dt.timezone.utc)

# Gap closing an author's activity session.
SESSION_GAP = "30 minutes"


def normalize_keywords(keywords) -> list[str]:
    """Lower-case and deduplicate a keyword list, keeping first-seen order."""
    seen: list[str] = []
    for k in keywords:
        k = k.lower()
        if k not in seen:
            seen.append(k)
    return seen
