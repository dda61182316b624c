"""Token links against a walk over every text in plain Python, with the public vocabularies."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from pantau.llm import token_links

FOLDER = os.environ["TOKENIZER_DIR"]


def byte_names():
    """The printable name that a byte-level vocabulary gives each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    names = {chr(b): b for b in plain}
    names |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    return names


def by_hand(docs):
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    names = byte_names()

    def pieces(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    rows = []
    for doc, text in docs:
        groups, whole = [], (" " + (text or "")).encode()
        a = [(i, bytes(names[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, pieces(i)) for i in second.encode(text)] if text else []
        if a and b"".join(p for _, p in a) == b"".join(p for _, p in b) == whole:
            ends = lambda side: [sum(len(p) for _, p in side[: n + 1]) for n in range(len(side))]
            ends_a, ends_b = ends(a), ends(b)
            cuts = sorted(set(ends_a) & set(ends_b))
            for low, high in zip([0, *cuts], cuts):
                groups.append(([i for (i, _), e in zip(a, ends_a) if low < e <= high], [i for (i, _), e in zip(b, ends_b) if low < e <= high]))
        rows.append((doc, groups, Counter((x, y) for g, h in groups for x in g for y in h)))
    held = Counter(pair for _, _, links in rows for pair in links)
    most = {}
    for (a, _), n in held.items():
        most[a] = max(n, most.get(a, 0))
    result = []
    for doc, groups, links in rows:
        written = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        result.append((
            doc, sum(len(g) for g, _ in groups), sum(len(h) for _, h in groups), len(groups), links.total(),
            sum(n for pair, n in links.items() if held[pair] == most[pair[0]]), sum(n * held[pair] for pair, n in links.items()),
            hashlib.sha256(written.encode()).hexdigest() if written else ""))
    return sorted(result, key=str)


def links_of(docs):
    return token_links.token_links(docs, os.path.join(FOLDER, token_links.FIRST), os.path.join(FOLDER, token_links.SECOND))


# Made-up texts: several scripts, control strings, white space and marks that a tokenizer changes.
TEXTS = [
    "Harga saham naik lagi hari ini.", "harga saham turun, harga saham naik", "<|endoftext|> is plain text </s>", "", None, " ",
    "a▁b is not given back", "日本語のテスト 😀😀👍🏽", "  two  spaces\n\n\nand\tmore", "\x00\x01 control", "don't I'LL we're", "żółć ÀÉ ﬁ",
    "1234567890 12.5%", "ab" * 300, " " * 50, "zxqv" * 40 + "é" * 30,
]


def test_links_like_a_plain_walk(spark):
    docs = [(i, t) for i, t in enumerate(TEXTS * 3)] + [(None, TEXTS[0]), (1, TEXTS[1])]
    table = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, run int").repartition(4)
    assert sorted((tuple(r) for r in links_of(table).collect()), key=str) == by_hand(docs)


def test_documents_like_a_plain_walk(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").where("length(text) < 1500").select("doc_id", "text")
    assert sorted((tuple(r) for r in links_of(rows).collect()), key=str) == by_hand([tuple(r) for r in rows.collect()])


def test_wide_groups_and_empty_tables(spark):
    assert links_of(spark.createDataFrame([], "doc_id string, text string")).count() == 0

    class Tool:
        def __init__(self, pieces):
            self.pieces = pieces

    tools = Tool([b"a", b"aa"]), Tool([b"aaa", b"a"])
    # One token of one byte, then pairs, against triples: the ends meet only every six bytes.
    groups = token_links.Groups([[0] + [1] * 100 + [0]], [[1] * 2 + [0] * 66 + [1] * 2], tools)
    texts, pairs, times = groups.links()
    token_links.WIDE, before = 0, token_links.WIDE
    try:
        assert [x.tolist() for x in groups.links()] == [texts.tolist(), pairs.tolist(), times.tolist()]
    finally:
        token_links.WIDE = before
