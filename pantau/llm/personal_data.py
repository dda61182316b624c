"""Personal data in text, also when it is disguised, with offsets into the source.

Plain e-mail addresses, IP addresses, card and phone numbers are found as they
stand. Then a chain of small rewriting transducers undoes common disguises:
look-alike characters, spelled-out digits, and "at"/"dot" in place of their
signs. Each keeps a map from rewritten to source positions, so an identifier
found in the rewritten text is reported where it stands in the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

Span = tuple[int, int]

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")


def emails(text: str) -> list[Span]:
    """Addresses, found from their at signs outward, which takes linear time on any text."""
    found, free, sign = [], 0, text.find("@")
    while sign >= 0:
        start = sign
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, sign + 1) if start < sign else None
        if domain:
            found.append((start, domain.end()))
        free = domain.end() if domain else sign + 1
        sign = text.find("@", free)
    return found


def luhn(digits: str) -> bool:
    """Whether a digit string passes the card-number checksum."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def ips(text: str) -> list[Span]:
    # More than three digits after leading zeros cannot be at most 255, however long the run.
    parts = lambda m: (p.lstrip("0") for p in m.group().split("."))
    return [m.span() for m in IP.finditer(text) if all(len(p) < 4 and int(p or 0) <= 255 for p in parts(m))]


def cards(text: str) -> list[Span]:
    found = ((m.span(), NOT_DIGIT.sub("", m.group())) for m in CARD.finditer(text) if len(m.group()) >= 13)
    return [span for span, digits in found if 13 <= len(digits) <= 19 and luhn(digits)]


def phones(text: str) -> list[Span]:
    return [m.span() for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m.group())) <= 15]


KINDS: dict[str, Callable[[str], list[Span]]] = {"email": emails, "ip": ips, "card": cards, "phone": phones}

# Characters drawn like ASCII ones: Cyrillic and Greek letters, and full-width forms.
LOOKALIKES = str.maketrans(
    dict(zip("асеіјорѕхуԁԛԝАВЕІЈКМНОРЅСТХνοαρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aceijopsxydqwABEIJKMHOPSCTXvoapABEZHIKMNOPTYX"))
    | {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
    | dict(zip("‐‑‒–—−․。", "------.."))
)
LOOKALIKE = re.compile("[" + "".join(map(chr, LOOKALIKES)) + "]")
INVISIBLE = re.compile("[­​-‍⁠﻿]+")

DIGITS = {w: str(i) for i, words in enumerate(
    ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")) for w in words.split()}
SPELLED = re.compile(
    r"(?<![^\W_])(?:plus[ -]{1,3})?DIGIT(?:[ -]{1,3}(?:DIGIT|dot|point))*[ -]{1,3}DIGIT(?![^\W_])".replace(
        "DIGIT", rf"(?:{'|'.join(DIGITS)}|[0-9])"), re.IGNORECASE)
SIGNS = DIGITS | {"plus": "+", "dot": ".", "point": "."}

DOT = r"(?:\s{0,2}[\[({<]\s?(?:dot|\.)\s?[\])}>]\s{0,2}|\s{1,2}dot\s{1,2})"
BRACKETED_AT = r"\s{0,2}[\[({<]\s?(?:at|@)\s?[\])}>]\s{0,2}"
# A bare "at" is only a sign when a disguised dot follows; in brackets it is one before any domain.
SPOKEN = re.compile(
    rf"(?<=[A-Za-z0-9_%+-])(?:{BRACKETED_AT}(?=[A-Za-z0-9-]+(?:\.|{DOT})[A-Za-z0-9])|(?:\s{{1,2}}at\s{{1,2}}|@)(?=[A-Za-z0-9-]+{DOT}[A-Za-z0-9]))",
    re.IGNORECASE)
DOTTED = re.compile(DOT, re.IGNORECASE)
LABEL = re.compile(r"[A-Za-z0-9-]+\.?(?:[A-Za-z0-9-]+\.)*[A-Za-z0-9-]*")

Edit = tuple[int, int, str]


def spelled_digits(text: str) -> list[Edit]:
    """Runs of at least four spelled digits, as the number they spell."""
    edits = []
    for m in SPELLED.finditer(text):
        words = re.split(r"[ -]+", m.group().lower())
        if sum(w in DIGITS for w in words) >= 4:
            edits.append((m.start(), m.end(), "".join(SIGNS.get(w, w) for w in words)))
    return edits


def spoken_signs(text: str) -> list[Edit]:
    """Disguised at signs, and the disguised dots of the domain that follows each."""
    edits: list[Edit] = []
    for m in SPOKEN.finditer(text):
        if edits and m.start() < edits[-1][1]:
            continue
        edits.append((m.start(), m.end(), "@"))
        label = LABEL.match(text, m.end())
        while label and (dot := DOTTED.match(text, label.end())):
            edits.append((dot.start(), dot.end(), "."))
            label = LABEL.match(text, dot.end())
    return edits


def rewrite(text: str, edits: list[Edit]) -> tuple[str, Callable[[int, int], Span]]:
    """The text with ``edits`` made, and the map of its spans to source spans.

    Positions inside a replacement map to the whole piece it replaced.
    """
    parts, at, starts, sources = [], 0, [0], [(0, 0, False)]
    length = 0
    for start, end, new in edits:
        parts += [text[at:start], new]
        length += start - at
        starts.append(length)
        sources.append((start, end, True))
        length += len(new)
        starts.append(length)
        sources.append((end, end, False))
        at = end
    parts.append(text[at:])

    def back(start: int, end: int) -> Span:
        i, j = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        first = sources[i][0] + (0 if sources[i][2] else start - starts[i])
        last = sources[j][1] if sources[j][2] else sources[j][0] + end - starts[j]
        return first, last

    return "".join(parts), back


def disguised(text: str) -> Iterator[tuple[str, int, int]]:
    """Identifiers that only show once disguises are undone: kind and source span."""
    plain, maps = text, []
    if not text.isascii():
        if INVISIBLE.search(plain):
            plain, back = rewrite(plain, [(m.start(), m.end(), "") for m in INVISIBLE.finditer(plain)])
            maps.append(back)
        if LOOKALIKE.search(plain):
            plain = plain.translate(LOOKALIKES)
    for transducer in (spelled_digits, spoken_signs):
        if edits := transducer(plain):
            plain, back = rewrite(plain, edits)
            maps.append(back)
    if plain == text:
        return
    for kind, find in KINDS.items():
        for found in find(plain):
            start, end = found
            for back in reversed(maps):
                start, end = back(start, end)
            if text[start:end] != plain[slice(*found)]:
                yield kind, start, end


def find(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Plain identifiers, and those added by undoing disguises: ``kind, start, end`` in code points.

    A plain pattern may see only a piece of a disguised identifier, so an added span is left
    out only where a plain one of its kind covers it whole. Null and empty texts have none.
    """
    text = text or ""
    plain = [(kind, *span) for kind, search in KINDS.items() for span in search(text)]
    added = [x for x in disguised(text) if not any(x[0] == p[0] and p[1] <= x[1] and x[2] <= p[2] for p in plain)]
    return plain, added


SPANS = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"


def personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``identifiers``: every identifier of ``text`` by kind, then start.

    Offsets count code points, the end exclusive. An existing column of that name is replaced.
    """

    @F.pandas_udf(SPANS)
    def identifiers(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        order = list(KINDS)
        for batch in batches:
            rows = []
            for text in batch:
                plain, added = find(text)
                spans = [(*x, False) for x in plain] + [(*x, True) for x in added]
                rows.append([dict(zip(("kind", "start", "end", "disguised"), x)) for x in sorted(spans, key=lambda x: (order.index(x[0]), x[1]))])
            yield pd.Series(rows, dtype="object")

    return docs.withColumn("identifiers", identifiers("text"))


def listed(spans) -> F.Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts of plain identifiers, a digest of their spans, and all spans."""
    found = personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    plain = F.filter("identifiers", lambda s: ~s["disguised"])

    def count(kind: str) -> F.Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", "identifiers", plain.alias("plain")).select(
        "doc_id", *map(count, KINDS), F.sha2(listed("plain"), 256).alias("base_sha256"), listed("identifiers").alias("spans")
    )
