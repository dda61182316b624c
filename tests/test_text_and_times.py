import datetime as dt

import pytest
from pyspark.sql import functions as F

from pantau.functions import keywords, text, times

# Worked cleaning cases: input text and the cleaned result.
CLEANING = [
    ("Beli saham BBCA https://t.co/abc123 sekarang!", "Beli saham BBCA sekarang"),
    ("investasi saham naik", "vestasi saham na"),
    ("Beli sukuk", "Beli suku"),
    ("Beli sukuk https://t.co/x", "Beli sukuk"),
    ("Beli sukuk\n", "Beli sukuk"),
    ("[link] saham [link]", "saham"),
    ("Beli!", "Beli"),
    ("Beli", "Be"),
    ("saham\nreksadana", "sahamreksadana"),
    ("\ta\r\nb", "\ta\rb"),
    ("Cuan \U0001F600\U0001F680 café", "Cuan caf"),
    ("sa\U0001F600ham", "saham"),
    ("@budi #Saham & $BBRI", "budi Saham BBRI"),
    ("a\\b", "a\\b"),
    ("S&amp;P 1.000,5", "S amp P 1 000 5"),
    ("reksa-dana", "reksa dana"),
    ("cek bitxly/abc ya", "cek ya"),
    ("bit\rly/x ya", "ya"),
    ("A http://x.co saham", "A saham"),
    ("A http://x\u001csaham", "A \u001csaham"),
    ("HTTP://X.CO saham", "HTTP X CO saham"),
    ("https://t.co/x", ""),
    ("ＳＡＨＡＭ saham", "saham"),
    ("saham​ reksadana", "saham reksadana"),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(a,) for a, _ in CLEANING], "t string")
    got = [r[0] for r in df.select(text.clean_text("t")).collect()]
    assert got == [b for _, b in CLEANING]


def test_clean_text_is_not_idempotent(spark):
    df = spark.createDataFrame([("Beli!",)], "t string")
    once = df.select(text.clean_text("t").alias("t"))
    assert once.select(text.clean_text("t")).collect()[0][0] == "Be"


def test_edge_chars_can_be_turned_off(spark):
    df = spark.createDataFrame([("Beli sukuk",)], "t string")
    assert df.select(text.clean_text("t", edge_chars="")).collect()[0][0] == "Beli sukuk"


def test_cleaning_laws_on_raw_texts(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_posts.parquet").where(F.col("full_text").isNotNull())
    cleaned = raw.select(text.clean_text("full_text").alias("t"))
    bad = cleaned.where(F.col("t").rlike(r"[^\x00-\x7F]") | F.col("t").contains("\n") | F.col("t").contains("  "))
    assert bad.count() == 0


TIMES = [
    ("Wed Dec 28 16:59:59 +0000 2022", dt.datetime(2022, 12, 28, 16, 59, 59), dt.date(2022, 12, 28), 23),
    ("Wed Dec 28 17:00:00 +0000 2022", dt.datetime(2022, 12, 28, 17, 0, 0), dt.date(2022, 12, 29), 0),
    ("Sat Dec 31 17:00:00 +0000 2022", dt.datetime(2022, 12, 31, 17, 0, 0), dt.date(2023, 1, 1), 0),
    ("Wed Dec 28 17:00:00 +0700 2022", dt.datetime(2022, 12, 28, 10, 0, 0), dt.date(2022, 12, 28), 17),
    ("Wed Feb 30 17:00:00 +0000 2022", None, None, None),
    ("junk", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
    ("2024-03-01T10:00:00Z", None, None, None),
    ("Dec 28 17:00:00 +0000 2022", None, None, None),
    ("Mon Dec 28 17:00:00 +0000 2022", dt.datetime(2022, 12, 28, 17, 0, 0), dt.date(2022, 12, 29), 0),
]


def test_parse_created_at(spark):
    df = spark.createDataFrame([(t[0],) for t in TIMES], "c string")
    ts = times.parse_created_at("c")
    got = df.select(ts, times.offset_date(ts), times.offset_hour(ts)).collect()
    assert [tuple(r) for r in got] == [(t[1], t[2], t[3]) for t in TIMES]


def test_local_fields_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("Wed Dec 28 17:00:00 +0000 2022",)], "c string")
    ts = times.parse_created_at("c")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = df.select(times.offset_date(ts), times.offset_hour(ts), times.iso_weekday(ts)).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == (dt.date(2022, 12, 29), 0, 4)


@pytest.mark.parametrize(
    "t,terms",
    [
        ("#Saham naik", ["saham"]),
        ("SAHAM! dan reksadana", ["reksadana", "saham"]),
        ("bersaham saham2 reksa dana", []),
        ("ｓａｈａｍ", []),
        ("sukuk_x sukuk", ["sukuk"]),
    ],
)
def test_search_terms(spark, t, terms):
    df = spark.createDataFrame([(t,)], "t string")
    assert df.select(keywords.search_terms_matched("t")).collect()[0][0] == terms


def test_keyword_hits(spark):
    df = spark.createDataFrame([("Bersaham SUKUK sukuk",), (None,), ("reksa dana suku",)], "t string")
    got = [r[0] for r in df.select(keywords.keyword_hits("t")).collect()]
    assert got == [["saham", "sukuk"], [], []]


def test_clean_text_matches_python_on_generated_texts(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from .statements import clean

    # Made-up texts mixing links, markers, whitespace of every kind, emoji and punctuation.
    pieces = st.sampled_from([
        "http", "https://t.co/x", "bit.ly/", "bitxly/a", "[link]", "link", "saham", "Sukuk", " ", "  ", "\n", "\r", "\t",
        "\xa0", "\x1c", "\u2028", "\u3000", "\u200b", "\u1680", "\u2005", "\x85", "\U0001F600", "\xe9", "\uff33",
        "!", "@", "#", "\\", "&amp;", ".", ",", "-", "]", "[",
    ])
    texts = st.lists(st.one_of(pieces, st.text(max_size=3)), max_size=12).map("".join)
    batch = []

    @settings(max_examples=400, suppress_health_check=list(HealthCheck), deadline=None)
    @given(texts)
    def collect(t):
        batch.append(t)

    collect()
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r[0] for r in df.select(text.clean_text("t")).collect()]
    for t, g in zip(batch, got):
        assert g == clean(t), repr(t)
