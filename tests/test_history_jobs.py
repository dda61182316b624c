"""Day-wise merges, account erasure, the JSON lake and the learned tones."""

import datetime as dt
import json
import os
import tempfile
import uuid

from pyspark.sql import functions as F

from pantau import schemas
from pantau.functions import payload
from pantau.operators import curate, fulltext, models
from pantau.plans import jobs
from pantau.sources import lake, tables, warehouse

DAY1, DAY2, DAY3 = (dt.datetime(2024, 1, d, 5) for d in (1, 2, 3))


def _history(spark, rows):
    root = tempfile.mkdtemp(dir="/tmp", prefix="history-")
    table = f"pantau_warehouse.test_{uuid.uuid4().hex[:10]}"
    warehouse.create_curated_table(spark, table, f"{root}/t")
    posts = spark.createDataFrame(rows, "id long, created_at timestamp, user_name string, tweet string, language string")
    jobs.load_history(posts, table)
    return table, f"{root}/t"


def _files(path):
    return {d: sorted(os.listdir(f"{path}/{d}")) for d in os.listdir(path) if d.startswith("local_date")}


def test_merge_rewrites_only_the_days_it_touches(spark):
    # Made-up posts; post 2 moves to another day and leaves its old day empty.
    table, path = _history(spark, [(1, DAY1, "a", "saham", "in"), (2, DAY2, "b", "sukuk", "in"), (9, None, "c", "x", "in")])
    before = _files(path)
    new = spark.createDataFrame([(2, DAY3, "b", "sukuk baru", "in", DAY3.date())], spark.table(table).schema)
    for _ in range(2):
        rows = {(r.id, r.tweet) for r in jobs.merge_into_history(spark, table, new).collect()}
        assert rows == {(1, "saham"), (2, "sukuk baru"), (9, "x")}
    after = _files(path)
    same = ("local_date=2024-01-01", "local_date=__HIVE_DEFAULT_PARTITION__")
    assert [before[d] for d in same] == [after[d] for d in same]


def test_erasing_an_account_twice(spark):
    # Made-up accounts: "Gone" also posted under another name; one copy of a post has no author.
    when = "Mon Jan 01 05:00:00 +0000 2024"
    rows = [
        (1, 10, when, (7, "Gone"), "a"), (2, 10, when, None, "a"), (3, 11, None, (7, "renamed"), "b"),
        (4, 12, when, (8, "other"), "RT @gone: a"),
    ]
    raw = spark.createDataFrame(
        rows, "seq long, id long, created_at string, user struct<id: long, screen_name: string>, full_text string")
    root = tempfile.mkdtemp(dir="/tmp", prefix="erase-")
    lake.land_posts(raw, f"{root}/posts")
    stored = f"pantau_lake.test_{uuid.uuid4().hex[:10]}"
    warehouse.ensure_database(spark, "pantau_lake")
    lake.register_lake(spark, stored, f"{root}/posts", raw.schema)
    history, _ = _history(spark, [(10, DAY1, "x", "a", "in"), (20, None, "GONE", "c", "in"), (12, DAY1, "other", "d", "in")])
    once = jobs.erase_account(spark, stored, history, "gone", f"{root}/search", database="pantau_test_marts")
    assert {tuple(r) for r in once.collect()} == {
        ("lake", DAY1.date(), 2, 1), ("lake", None, 1, 0), ("history", DAY1.date(), 1, 1), ("history", None, 1, 0)}
    assert [r.id for r in spark.table(stored).collect()] == [12]
    assert [r.id for r in spark.table(history).collect()] == [12]
    deleted = {json.loads(r.value)["delete"]["_id"] for r in spark.read.text(f"{root}/search/posts").collect()}
    assert deleted == {10, 11, 20}
    assert spark.table("pantau_test_marts.total_tweet").first()[0] == 1
    assert jobs.erase_account(spark, stored, history, "gone", f"{root}/again", database="pantau_test_marts").count() == 0


def test_tones_are_learned(spark, mid_dir):
    posts = tables.warehouse_posts(spark, mid_dir)
    labelled = models.labelled_tones(posts, tables.post_tones(spark, mid_dir)).cache()
    result = models.tone_accuracy(labelled).first()
    assert result.held_out > 100 and result.accuracy >= 0.7


def test_search_reuses_its_index(spark):
    # Made-up posts; equal ones rank by id.
    posts = spark.createDataFrame(
        [(2, "Saham naik"), (1, "saham naik"), (1, "saham naik"), (3, "sukuk, saham saham"), (4, None), (5, "...")],
        "id long, tweet string")
    path = tempfile.mkdtemp(dir="/tmp", prefix="index-") + "/i"
    fulltext.build_index(posts, path)
    found = fulltext.search(spark, path, ["naik", "SUKUK", "emas", ""])
    assert [(r.query, r["rank"], r.id, r.hits) for r in found.orderBy("query", "rank").collect()] == [
        ("SUKUK", 1, 3, 1), ("naik", 1, 1, 2), ("naik", 2, 2, 2)]


def _message(offset, post):
    return offset, 0, dt.datetime(2024, 5, 15), None, json.dumps(post).encode()


def test_tables_are_found_again_by_a_new_session(spark):
    table, path = _history(spark, [(1, DAY1, "a", "saham", "in"), (2, None, "a", "sukuk", "in")])
    spark.sql(f"DROP TABLE {table}")
    warehouse.create_curated_table(spark, table, path)
    assert {r.id for r in spark.table(table).collect()} == {1, 2}


def test_publishing_twice_sends_nothing_new(spark, mid_dir):
    root = tempfile.mkdtemp(dir="/tmp", prefix="publish-")
    raw, table = tables.raw_posts(spark, mid_dir), f"pantau_warehouse.test_{uuid.uuid4().hex[:10]}"
    warehouse.create_curated_table(spark, table, f"{root}/t")
    early = raw.where(F.col("landed_at") < F.lit(dt.datetime(2024, 4, 2, 3)))
    sent = jobs.publish_changes(spark, early, table, f"{root}/search")
    assert {r.change for r in sent.collect()} == {"added"}
    assert jobs.publish_changes(spark, raw, table, f"{root}/search").count() > 0
    files = sum(len(f) for _, _, f in os.walk(f"{root}/search"))
    assert jobs.publish_changes(spark, raw, table, f"{root}/search").count() == 0
    assert sum(len(f) for _, _, f in os.walk(f"{root}/search")) == files
    want = curate.latest_per_id(curate.curate_posts(raw))
    assert sorted(map(tuple, spark.table(table).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_changes_name_what_was_added_edited_or_removed(spark):
    # Made-up posts: 1 is edited, 2 becomes a retweet, 3 only gains likes, 4 is new.
    root = tempfile.mkdtemp(dir="/tmp", prefix="publish-")
    table = f"pantau_warehouse.test_{uuid.uuid4().hex[:10]}"
    warehouse.create_curated_table(spark, table, f"{root}/t")
    when = "Mon Jan 01 05:00:00 +0000 2024"
    row = lambda seq, id, tweet, likes=0: (seq, DAY1 + dt.timedelta(hours=seq), id, str(id), when, None, tweet, "in", 0, likes, None, False, None, None)
    first = [row(1, 1, "saham"), row(2, 2, "sukuk"), row(3, 3, "reksadana")]
    later = [row(5, 1, "saham baru"), row(6, 2, "RT @a: sukuk"), row(7, 3, "reksadana", 9), row(8, 4, "sukuk baru")]
    publish = lambda rows: jobs.publish_changes(spark, spark.createDataFrame(rows, schemas.RAW_POST), table, f"{root}/search")
    publish(first)
    assert {(r.id, r.change, r.tweet) for r in publish(first + later).collect()} == {
        (1, "changed", "saham baru"), (2, "removed", None), (4, "added", "sukuk baru")}
    assert {(r.id, r.tweet) for r in spark.table(table).collect()} == {(1, "saham baru"), (3, "reksadana"), (4, "sukuk baru")}
    requests = [json.loads(r.value) for r in spark.read.text(f"{root}/search/posts").collect()]
    assert [r["delete"]["_id"] for r in requests if "delete" in r] == [2]


def test_field_values_as_text(spark):
    # A made-up payload with every kind of JSON value.
    text = """{"s": "", "i": 12345678901234567890, "b": true, "n": null, "l": [1], "o": {"k'x": "deep"}, "S": "other"}"""
    row = spark.createDataFrame([(text,)], "t string").select(F.try_parse_json("t").alias("v"))
    paths = ["s", "i", "b", "n", "l", "o", "o.k'x", "o.none", "s.x", "S"]
    got = row.select(*(payload.field_text("v", p).alias(str(i)) for i, p in enumerate(paths))).first()
    assert list(got) == ["", "12345678901234567890", "true", None, None, None, "deep", None, None, "other"]
