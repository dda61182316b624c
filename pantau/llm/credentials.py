"""Secrets in text, and the parts of a credential that belong together.

Strong candidates (assigned passwords and tokens, cloud access ids, long hex
strings) are reported wherever they stand. Weak ones (bare key-like strings,
service endpoints, assigned client, account or user ids) look like ordinary data on
their own. They are reported only when an interval join finds complementary parts in
the same scope: a stretch of text around an access id in which its secret and
endpoint usually stand.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

Span = tuple[str, int, int]

ASSIGN = re.compile(
    r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
STRONG = ("assign", "access", "hex")

# Weak on their own: 32 or more key characters with both cases and a digit, and URLs or bucket addresses.
KEY = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{32,}={0,2}(?![A-Za-z0-9+/_=-])")
ENDPOINT = re.compile(r"\b(?:https?|s3|jdbc:\w{1,20})://[^\s\"'<>]+")
# Ids of any service, as they are assigned: client_id=..., "accountName": "...", user: ...
IDENTITY = re.compile(
    r"(?<![a-z])(?:client|account|user|tenant|app|access)(?:[_-]?(?:key[_-]?)?(?:id|name))?[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9][A-Za-z0-9@._-]{2,}",
    re.IGNORECASE | re.ASCII)
MIXED = (re.compile("[A-Z]"), re.compile("[a-z]"), re.compile("[0-9]"))


def strong(text: str) -> list[Span]:
    """Candidates that need no company, by start, then kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m.group(1)) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], STRONG.index(s[0])))


def within(anchors: list[Span], parts: list[Span], scope: int) -> Iterator[tuple[int, int]]:
    """Index pairs of each part and its nearest anchor, if at most ``scope`` characters lie between.

    ``anchors`` are sorted and disjoint, so only the two around a part can be nearest.
    """
    starts = [a[1] for a in anchors]
    for i, part in enumerate(parts):
        at = bisect_left(starts, part[1])
        near = [(max(part[1] - anchors[j][2], anchors[j][1] - part[2]), j) for j in (at - 1, at) if 0 <= j < len(anchors)]
        if near and min(near)[0] <= scope:
            yield i, min(near)[1]


def joined(anchors: list[Span], secrets: list[Span], endpoints: list[Span], scope: int) -> list[tuple[Span, Span]]:
    """Links from anchors to the secrets near them, and from anchors with a secret to the endpoints near those."""
    links = [(anchors[a], secrets[i]) for i, a in within(anchors, secrets, scope)]
    complete = sorted({a for a, _ in links}, key=lambda s: s[1])
    return links + [(complete[a], endpoints[i]) for i, a in within(complete, endpoints, scope)]


def find(text: str | None, scope: int = 300) -> tuple[list[Span], list[Span], list[tuple[Span, Span]]]:
    """Strong candidates, the weak ones that have company, and the links between parts.

    A bare key counts next to an access id, an endpoint next to a linked secret's
    access id. A link joins an access id to a secret or endpoint within ``scope``
    characters. Assigned ids of other services take the parts that are left, and count
    only next to a bare key or an assigned secret. Null and empty texts have none.
    """
    text = text or ""
    sure = strong(text)
    anchors = [s for s in sure if s[0] == "access"]
    identities = apart([("identity", *m.span()) for m in IDENTITY.finditer(text)], sure)
    if not anchors and not identities:
        return sure, [], []
    keys = [("key", *m.span()) for m in KEY.finditer(text) if all(p.search(m.group()) for p in MIXED)]
    secrets = [s for s in sure if s[0] != "access"] + apart(keys, sure)
    endpoints = [("endpoint", *m.span()) for m in ENDPOINT.finditer(text)]
    links = joined(anchors, secrets, endpoints, scope)
    held = {part for _, part in links}
    left = apart([s for s in secrets if s[0] in ("key", "assign") and s not in held], identities)
    others = joined(identities, left, [e for e in endpoints if e not in held], scope)
    links += others
    weak = {part for _, part in links if part[0] in ("key", "endpoint")} | {identity for identity, _ in others}
    return sure, sorted(weak, key=lambda s: s[1]), links


def apart(parts: list[Span], others: list[Span]) -> list[Span]:
    """The parts that overlap none of ``others``, which are sorted by start."""
    starts = [s[1] for s in others]
    close = lambda p: others[max(0, bisect_left(starts, p[1]) - 3) : bisect_left(starts, p[2])]
    return [p for p in parts if not any(p[1] < t[2] and t[1] < p[2] for t in close(p))]


FOUND = "secrets array<struct<kind: string, start: int, end: int>>, links array<struct<access: int, part: string, start: int>>"


def credentials(docs: DataFrame, scope: int = 300) -> DataFrame:
    """``docs`` with ``secrets`` (every reported span by start, then kind) and ``links``.

    A link names the start of an access or other id, and the kind and start of the part
    that belongs to it. Offsets count code points, the end exclusive. Existing
    columns of these names are replaced.
    """

    @F.pandas_udf(FOUND)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                sure, weak, links = find(text, scope)
                spans = sorted(sure + weak, key=lambda s: s[1])
                rows.append((
                    [dict(zip(("kind", "start", "end"), s)) for s in spans],
                    [{"access": a[1], "part": p[0], "start": p[1]} for a, p in links],
                ))
            yield pd.DataFrame(rows, columns=["secrets", "links"])

    found = docs.select(F.struct(*docs.columns).alias("row"), search("text").alias("found"))
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in ("secrets", "links")]
    return found.select(*kept, "found.secrets", "found.links")


def redact(docs: DataFrame, scope: int = 300, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every reported secret in ``text`` replaced by ``mark``.

    Other texts, null ones included, stay as they are, as do all other columns.
    """

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([_masked(text, scope, mark) for text in batch], dtype="object")

    return docs.withColumn("text", clean("text"))


def _masked(text: str | None, scope: int, mark: str) -> str | None:
    sure, weak, _ = find(text, scope)
    parts, at = [], 0
    for _, start, end in sorted(sure + weak, key=lambda s: s[1]):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of strong candidates, a digest of their spans, and all spans."""
    found = credentials(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    sure = F.filter("secrets", lambda s: s["kind"].isin(*STRONG))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("sure", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", "secrets", sure.alias("sure")).select(
        "doc_id", *map(count, STRONG), F.sha2(listed("sure"), 256).alias("base_sha256"), listed("secrets").alias("spans")
    )
