"""Secrets in made-up texts; every credential here is invented for the test."""

import re

from hypothesis import given
from hypothesis import strategies as st

from pantau.llm import credentials

ACCESS = "AKIA" + "EXAMPLE0EXAMPLE0"
KEY = "abcDEF0123" * 4
PATTERNS = {
    "assign": (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Tt][Oo][Kk][Ee][Nn])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


@given(st.lists(st.sampled_from(["token", "PassWord", '"', " ", "=", ":", "AKIA", "A0", "B" * 12, "0af3", "zz", "ſ", "é", "\n"]), max_size=30).map("".join))
def test_strong_candidates_match_their_patterns(text):
    stated = [(m.start(), list(PATTERNS).index(k), m.end()) for k, (p, g, n) in PATTERNS.items() for m in re.finditer(p, text) if len(m.group(g)) >= n]
    assert credentials.strong(text) == [(list(PATTERNS)[k], a, b) for a, k, b in sorted(stated)]


def test_weak_parts_are_reported_only_in_company():
    alone = f"the digest {KEY} at https://files.example.com/x"
    assert credentials.find(alone) == ([], [], [])
    text = f"id {ACCESS} then {KEY} at https://files.example.com/x"
    sure, weak, links = credentials.find(text)
    assert [s[0] for s in sure] == ["access"] and [text[a:b] for _, a, b in weak] == [KEY, "https://files.example.com/x"]
    assert [part[0] for _, part in links] == ["key", "endpoint"]
    far = f"id {ACCESS}" + " x" * 300 + f" {KEY}"
    assert credentials.find(far)[1] == []


def test_ids_of_other_services_link_a_key_and_its_endpoint():
    url = "https://api.example.com/v1"
    for name in ("client_id=demo-app", '"accountName": "demo-app', "AZURE_CLIENT_ID: demo-app", "user = demo-app"):
        text = f"{name} then {KEY} at {url}"
        sure, weak, links = credentials.find(text)
        assert sure == [] and [kind for kind, _, _ in weak] == ["identity", "key", "endpoint"]
        assert [part[0] for _, part in links] == ["key", "endpoint"]
        assert credentials.find(f"{name} at {url}") == ([], [], [])


def test_odd_texts_and_redaction(spark):
    for text in (None, "", "a" * 200_000, "AKIA" * 50_000, "token" * 40_000, "token=" + " " * 100_000, "user=bob token=abcdefghijkl " * 10_000):
        credentials.find(text)
    docs = spark.createDataFrame([(1, f"id {ACCESS} key {KEY}.", 7), (2, "plain text", 7), (3, None, 7)], "doc_id long, text string, links int")
    assert [r.text for r in credentials.redact(docs).orderBy("doc_id").collect()] == ["id [secret] key [secret].", "plain text", None]
    found = credentials.credentials(docs).orderBy("doc_id").collect()
    assert [len(r.secrets) for r in found] == [2, 0, 0] and found[0].links[0].part == "key"
    assert credentials.credentials(docs.limit(0)).count() == 0
