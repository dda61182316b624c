"""Identifiers in made-up texts; no address or number here belongs to anybody."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pantau.llm import personal_data as pd_

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plainly(kind, text):
    """The stated pattern run as it stands, then its checks."""
    for m in re.finditer(PATTERNS[kind], text):
        digits = re.sub(r"[^0-9]", "", m.group())
        if kind == "ip" and max(map(int, m.group().split("."))) > 255:
            continue
        if kind == "card":
            total = sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for i, d in enumerate(reversed(digits)))
            if not 13 <= len(digits) <= 19 or total % 10:
                continue
        if kind == "phone" and not 9 <= len(digits) <= 15:
            continue
        yield m.span()


@given(st.text(alphabet="ab.1205@+- ()é_", max_size=60))
def test_plain_identifiers_match_their_patterns(text):
    for kind, find in pd_.KINDS.items():
        assert find(text) == list(plainly(kind, text))


@pytest.mark.parametrize("text, kind, source", [
    ("write to jo.do (at) mail [dot] example [dot] org now", "email", "jo.do (at) mail [dot] example [dot] org"),
    ("write to jo at example dot org, ok", "email", "jo at example dot org"),
    ("ask ann＠example．com today", "email", "ann＠example．com"),
    ("ask аnn@exаmple.org today", "email", "аnn@exаmple.org"),  # Cyrillic а
    ("call plus four nine three zero one two three four five six seven now", "phone", "plus four nine three zero one two three four five six seven"),
    ("pay four one one one one one one one one one one one one one one one ok", "card", "four one one one one one one one one one one one one one one one"),
    ("host one nine two dot one six eight dot zero dot one up", "ip", "one nine two dot one six eight dot zero dot one"),
    ("x​ jo@exam​ple.com", "email", "jo@exam​ple.com"),
])
def test_disguised_identifiers_map_to_their_source(text, kind, source):
    _, added = pd_.find(text)
    assert (kind, source) in [(k, text[a:b]) for k, a, b in added]


@pytest.mark.parametrize("source, piece", [
    ("j\N{CYRILLIC SMALL LETTER O}hn@example.com", "hn@example.com"),
    ("jo\N{ZERO WIDTH SPACE}hn@example.com", "hn@example.com"),
    ("john@mail.ex\N{CYRILLIC SMALL LETTER A}mple.com", "john@mail.ex"),
])
def test_a_plain_piece_does_not_hide_the_whole_identifier(source, piece):
    text = f"ask {source} today"
    plain, added = pd_.find(text)
    assert [text[a:b] for _, a, b in plain] == [piece]
    assert [(k, text[a:b]) for k, a, b in added] == [("email", source)]


def test_an_identifier_seen_whole_is_not_added_again():
    assert pd_.find("ask john@example.com today, n\N{CYRILLIC SMALL LETTER O}t me")[1] == []


def test_ordinary_prose_and_odd_texts_have_no_identifiers():
    for text in (None, "", "Meet me at home. One two three.", "look at example.com", "a" * 200_000, "1" * 200_000, " " * 200_000, "+" * 100_000):
        assert pd_.find(text) == ([], [])


def test_columns_and_extra_columns(spark):
    docs = spark.createDataFrame([(1, "a@b.cc and 10.0.0.1", "x"), (None, None, "y")], "doc_id long, text string, identifiers string")
    rows = pd_.personal_data(docs).collect()
    assert [(s.kind, s.start, s.end) for s in rows[0].identifiers] == [("email", 0, 6), ("ip", 11, 19)]
    assert rows[1].identifiers == []
    assert pd_.personal_data(docs.limit(0)).count() == 0
