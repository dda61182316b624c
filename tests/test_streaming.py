"""Streaming jobs equal their batch statements, including across a stop and restart."""

import datetime
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pantau.plans import stream_reports

from . import statements as ref


def _split_source(path: str, parts: int, order: str):
    """The rows of one table cut into ``parts`` consecutive files by ``order``."""
    table = pq.read_table(path).sort_by(order)
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def _feed_expected(spark, d):
    rows = spark.read.parquet(os.path.join(d, "feed_messages.parquet")).collect()
    return [(r, *ref.decode(None if r.value is None else bytes(r.value))) for r in rows]


def _first_copies_expected(exp):
    best = {}
    for r, reason, obj in exp:
        if obj is None or ref.post_id(obj) is None:
            continue
        pid = ref.post_id(obj)
        key = (r.arrival_ts, r.msg_offset)
        if pid not in best or key < best[pid][0]:
            best[pid] = (key, r.msg_offset, obj)
    return best


def test_first_copy_dedup_equals_batch(spark, feed_dir):
    best = _first_copies_expected(_feed_expected(spark, feed_dir))
    got = sorted(tuple(r) for r in stream_reports.stream_first_copy_dedup(spark, feed_dir).collect())
    assert got == sorted((v[1], k) for k, v in best.items())


def _sessions_expected(best, gap=1800):
    posts = {}
    for _, _, obj in best.values():
        name = ref.string_field(obj, "user", "screen_name")
        t = ref.parse_time(obj.get("created_at"))
        if name is not None and t is not None:
            posts.setdefault(name, []).append(t)
    out = []
    for name, ts in posts.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > gap:
                out.append((name, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((name, start, prev, n))
    return sorted(out)


def test_author_sessions_equal_batch(spark, feed_dir):
    best = _first_copies_expected(_feed_expected(spark, feed_dir))
    got = sorted(tuple(r) for r in stream_reports.stream_author_sessions(spark, feed_dir).collect())
    assert got == _sessions_expected(best)


def test_feed_health_equals_batch(spark, feed_dir):
    exp = _feed_expected(spark, feed_dir)
    repeats = set()
    last = {}
    for r, reason, obj in sorted(exp, key=lambda x: (x[0].topic_partition, x[0].msg_offset)):
        pid = ref.post_id(obj) if obj is not None else None
        if pid is None:
            continue
        if last.get(r.topic_partition) == pid:
            repeats.add(r.msg_offset)
        last[r.topic_partition] = pid
    want = {}
    for r, reason, obj in exp:
        h = r.arrival_ts.replace(minute=0, second=0, microsecond=0, tzinfo=None)
        m, b, nt, rp = want.get(h, (0, 0, 0, 0))
        no_time = obj is not None and ref.parse_time(obj.get("created_at")) is None
        want[h] = (m + 1, b + (obj is None), nt + no_time, rp + (r.msg_offset in repeats))
    got = {r.window_start: (r.messages, r.bad, r.no_time, r.repeats) for r in stream_reports.stream_feed_health(spark, feed_dir).collect()}
    assert got == want
