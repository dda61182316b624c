"""Loads, merges, compaction and exports, and the shape of the physical plans."""

import contextlib
import datetime as dt
import io
import json
import os
import re
import tempfile
import uuid

from pyspark.sql import functions as F

from pantau.operators import audit, curate, marts
from pantau.plans import jobs, lake_reports
from pantau.sources import lake, search, warehouse


def _table():
    return f"pantau_test.t_{uuid.uuid4().hex[:8]}"


def _raw(spark, d):
    return spark.read.parquet(os.path.join(d, "raw_posts.parquet"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_curate_day_rerun_changes_nothing(spark, small_dir):
    table = _table()
    day = dt.date(2024, 4, 1)
    first = _rows(jobs.curate_day(spark, _raw(spark, small_dir), day, table))
    again = _rows(jobs.curate_day(spark, _raw(spark, small_dir), day, table))
    assert first == again
    assert spark.table(table).count() == len(first)
    other = dt.date(2024, 4, 2)
    jobs.curate_day(spark, _raw(spark, small_dir), other, table)
    assert spark.table(table).where(F.col("local_date") == F.lit(day)).count() == len(first)


def test_overwriting_a_day_with_no_rows_clears_it(spark, small_dir):
    table = _table()
    day = dt.date(2024, 4, 1)
    jobs.curate_day(spark, _raw(spark, small_dir), day, table)
    empty = _raw(spark, small_dir).limit(0)
    warehouse.load_curated_day(curate.curate_posts(empty), table, day)
    assert spark.table(table).where(F.col("local_date") == F.lit(day)).count() == 0


def test_backfill_keeps_null_dates_and_reruns_cleanly(spark, small_dir):
    table = _table()
    rows = curate.curate_posts(_raw(spark, small_dir))
    warehouse.load_curated_days(rows, table)
    warehouse.load_curated_days(rows, table)
    assert _rows(spark.table(table)) == _rows(rows)
    assert spark.table(table).where(F.col("local_date").isNull()).count() == rows.where(F.col("local_date").isNull()).count()


def test_merge_rerun_changes_nothing(spark, small_dir):
    once = lake_reports.merge_into_warehouse(spark, small_dir)
    target = spark.read.parquet(os.path.join(small_dir, "warehouse_posts.parquet"))
    source = curate.latest_per_id(curate.curate_posts(_raw(spark, small_dir)))
    twice = warehouse.merge_by_id(warehouse.merge_by_id(target.distinct(), source), source)
    assert _rows(once) == _rows(twice)
    assert once.groupBy("id").count().where("count > 1").count() == 0


def test_repaired_table_replaced_in_place(spark, small_dir):
    table = _table()
    src = spark.read.parquet(os.path.join(small_dir, "warehouse_posts.parquet"))
    warehouse.replace_mart(src, table)
    warehouse.replace_table_rows(spark, marts.collapse_repeats(spark.table(table)), table)
    assert spark.table(table).count() == src.distinct().count()


def test_compaction_keeps_every_row(spark, small_dir):
    root = tempfile.mkdtemp(dir="/tmp", prefix="lake-")
    raw = _raw(spark, small_dir)
    lake.land_posts(raw, f"{root}/posts")
    warehouse.ensure_database(spark, "pantau_test")
    table = _table()
    lake.register_lake(spark, table, f"{root}/posts")
    day = dt.date(2024, 4, 1)
    before = _rows(spark.table(table))
    compacted = lake.compact_day(spark, table, day, root)
    assert _rows(spark.table(table)) == before
    assert len(compacted.inputFiles()) == 1
    lake.compact_day(spark, table, None, root)
    assert _rows(spark.table(table)) == before


def test_search_documents_parse_back(spark, small_dir):
    docs = lake_reports.export_search_documents(spark, small_dir)
    out = tempfile.mkdtemp(dir="/tmp", prefix="search-")
    search.export_search_documents(docs, "posts", path=out)
    lines = [r.value for r in spark.read.text(f"{out}/posts").collect()]
    actions, bodies = lines[0::2], lines[1::2]
    assert len(actions) == docs.count()
    for a, b in zip(actions, bodies):
        doc = json.loads(b)
        assert json.loads(a)["index"]["_id"] == doc["id"]
        assert set(doc) == {"id", "created_at", "user_name", "tweet", "language"}


def test_published_messages_parse_back(spark, small_dir):
    msgs = lake_reports.publish_posts(spark, small_dir)
    raw = {r.seq: r for r in _raw(spark, small_dir).collect()}
    for r in msgs.collect():
        obj = json.loads(r.value)
        src = raw[r.seq]
        assert obj["id"] == src.id and obj["full_text"] == src.full_text and obj["created_at"] == src.created_at
        assert "in_reply_to_status_id" in obj
        assert (obj["user"] is None) == (src.user is None)


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_curation_plan_has_no_python_and_prunes_columns(spark, small_dir):
    plan = _plan(curate.curate_posts(_raw(spark, small_dir)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    read_schema = [ln for ln in plan.splitlines() if ln.strip().startswith("ReadSchema")]
    assert read_schema and all("retweet_count" not in ln and "entities" not in ln for ln in read_schema)


def test_day_scan_prunes_lake_folders(spark, small_dir):
    root = tempfile.mkdtemp(dir="/tmp", prefix="lake-")
    lake.land_posts(_raw(spark, small_dir), f"{root}/posts")
    day_rows = lake.scan_previous_day(spark.read.parquet(f"{root}/posts"), dt.datetime(2024, 4, 2, 3, tzinfo=dt.timezone.utc))
    plan = _plan(day_rows)
    assert any(ln.strip().startswith("PartitionFilters: [isnotnull(local_date") for ln in plan.splitlines())


def test_marts_scan_once_each(spark, small_dir):
    w = spark.read.parquet(os.path.join(small_dir, "warehouse_posts.parquet"))
    plan = _plan(marts.total_tweet_per_keyword(w))
    scans = [ln for ln in plan.splitlines() if re.match(r"^\(\d+\) Scan parquet", ln)]
    assert len(scans) == 1
    assert "ReadSchema: struct<tweet:string>" in plan


def test_merge_into_table_twice_changes_nothing(spark, small_dir):
    table = _table()
    target = spark.read.parquet(os.path.join(small_dir, "warehouse_posts.parquet")).distinct()
    warehouse.merge_into_table(spark, table, target, "id")
    source = curate.latest_per_id(curate.curate_posts(_raw(spark, small_dir))).select(*target.columns)
    once = _rows(warehouse.merge_into_table(spark, table, source, "id"))
    files = set(spark.table(table).inputFiles())
    twice = _rows(warehouse.merge_into_table(spark, table, source, "id"))
    assert once == twice == _rows(warehouse.merge_by_id(target, source))
    assert set(spark.table(table).inputFiles()) == files


def test_author_dimension_rewrites_only_parts_with_changed_accounts(spark):
    # Made-up accounts; account 7 changes its name, account 500 is new.
    schema = """id long, seq long, landed_at timestamp,
        user struct<id: long, screen_name: string, name: string, followers_count: long, verified: boolean>"""
    at = lambda day: dt.datetime(2024, 1, day)
    old = [(i, i, at(1), (i % 100, f"u{i % 100}", None, i, None)) for i in range(300)] + [(1, 1, at(1), None)]
    new = [(900, 900, at(3), (7, "renamed", None, 1, True)), (901, 901, None, (500, None, None, None, None))]
    table = _table()
    jobs.update_author_profiles(spark, spark.createDataFrame(old, schema), table)
    before = set(spark.table(table).inputFiles())
    raw = spark.createDataFrame(old + new, schema)
    for _ in range(2):
        got = jobs.update_author_profiles(spark, raw, table, at(2))
        assert _rows(got) == _rows(audit.author_profiles(raw))
        after = set(spark.table(table).inputFiles())
        assert len(before - after) in (1, 2) and len(after - before) in (1, 2)


def test_last_write_dedup_limits_groups_before_the_shuffle(spark, small_dir):
    timed = curate.with_post_time(_raw(spark, small_dir))
    plan = _plan(curate.dedup_last_write(timed))
    tree = plan.split("\n\n")[0].splitlines()
    exchange = [i for i, ln in enumerate(tree) if "Exchange" in ln]
    limits = [i for i, ln in enumerate(tree) if "WindowGroupLimit" in ln]
    assert exchange and any(i > exchange[0] for i in limits)


def test_mart_refresh_plans_have_no_python(spark, small_dir):
    w = spark.read.parquet(os.path.join(small_dir, "warehouse_posts.parquet"))
    for df in (marts.total_tweet_daily_per_keyword(w), marts.most_active_user(w), marts.repeat_posters_ranked(w)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_hot_day_is_written_by_several_tasks(spark):
    # Made-up posts: nine tenths land on one local day.
    rows = [(i, "Fri Mar 01 10:00:00 +0000 2024" if i % 10 else "Sat Mar 02 10:00:00 +0000 2024") for i in range(4000)]
    df = spark.createDataFrame(rows, "id long, created_at string")
    root = tempfile.mkdtemp(dir="/tmp", prefix="lake-")
    # A tiny advisory partition size makes this small day count as oversized, as a
    # day holding a third of a large table would.
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "2k")
    try:
        lake.land_posts(df, f"{root}/posts")
    finally:
        spark.conf.set(key, before)
    hot = [f for f in os.listdir(f"{root}/posts/local_date=2024-03-01") if f.endswith(".parquet")]
    assert len(hot) > 1
    assert spark.read.parquet(f"{root}/posts").count() == 4000


def test_top_k_reports_limit_groups_before_the_shuffle(spark, small_dir):
    from pantau.operators import terms, trends

    w = spark.read.parquet(os.path.join(small_dir, "warehouse_posts.parquet"))
    for df in (terms.top_terms_per_keyword(w), trends.stratified_sample(w)):
        tree = _plan(df).split("\n\n")[0].splitlines()
        exchange = [i for i, ln in enumerate(tree) if "Exchange" in ln]
        limits = [i for i, ln in enumerate(tree) if "WindowGroupLimit" in ln]
        assert limits and any(i > min(exchange) for i in limits)


def test_command_line_report(spark, small_dir, capsys):
    from pantau.__main__ import main

    out = tempfile.mkdtemp(dir="/tmp", prefix="cli-")
    main(["report", "total_tweet_per_keyword", "--tables", small_dir, "--out", f"{out}/r"])
    rows = {r.keyword: r.total for r in spark.read.parquet(f"{out}/r").collect()}
    assert set(rows) == {"saham", "reksadana", "sukuk"}


def test_cleaning_chain_is_evaluated_once(spark, small_dir):
    curated = curate.curate_posts(_raw(spark, small_dir))
    plan = _plan(marts.total_tweet_per_keyword(curated))
    tree_and_details = plan.split("\n\n", 1)[1]
    projects = [blk for blk in tree_and_details.split("\n\n") if "regexp_replace" in blk]
    assert len(projects) == 1
    assert projects[0].count("regexp_replace(") == 6
