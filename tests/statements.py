"""Plain-Python statements of reports that SQL cannot state, for brute-force checks."""

from __future__ import annotations

import datetime as dt
import json
import re
import string

SHAPE = re.compile(
    r"(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"\d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}"
)


def parse_time(s):
    if not isinstance(s, str) or not SHAPE.fullmatch(s):
        return None
    try:
        return dt.datetime.strptime(s[4:], "%b %d %H:%M:%S %z %Y").astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def decode(value: bytes | None):
    """(reason, object) of a message value; object is None unless reason is None."""
    if value is None or len(value) == 0:
        return "empty", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    return None, obj


def post_id(obj):
    v = obj.get("id")
    if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63:
        return v
    s = obj.get("id_str")
    if isinstance(s, str) and s.isdigit() and s.isascii() and int(s) < 2**63:
        return int(s)
    return None


def string_field(obj, *path):
    for p in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(p)
    return obj if isinstance(obj, str) else None


def consecutive_unique(messages):
    """messages: (partition, offset, id or None); rows kept by the skip-the-same-post rule."""
    out, last = [], {}
    for part, off, pid in sorted(messages, key=lambda m: (m[0], m[1])):
        if pid is None:
            continue
        if last.get(part) != pid:
            out.append((off, pid))
        last[part] = pid
    return sorted(out)


def clean(text: str) -> str:
    """A post's text as curation leaves it, found by walking over its characters."""
    for link in ("http", "bit"):
        kept, at = [], 0
        while at < len(text):
            head = at + 4 if link == "http" else at + 7
            # Any one character may stand between "bit" and "ly/".
            begins = text.startswith("http", at) if link == "http" else (
                text.startswith("bit", at) and text.startswith("ly/", at + 4) and text[at + 3] != "\n")
            end = head
            while begins and end < len(text) and not text[end].isspace():
                end += 1
            if begins and end > head:
                at = end
            else:
                kept.append(text[at])
                at += 1
        text = "".join(kept)
    while text and text[0] in "[link]":
        text = text[1:]
    while text and text[-1] in "[link]":
        text = text[:-1]
    plain = (c for c in text if ord(c) < 128 and c != "\n")
    # A backslash stays; all other ASCII punctuation separates words.
    spaced = "".join(" " if c in string.punctuation and c != "\\" else c for c in plain)
    return " ".join(word for word in spaced.split(" ") if word)
