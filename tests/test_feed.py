import os

from pyspark.sql import functions as F

from pantau.functions import payload, times
from pantau.operators import curate

from . import statements as ref


def _messages(spark, d):
    return spark.read.parquet(os.path.join(d, "feed_messages.parquet"))


def _expected(spark, d):
    rows = _messages(spark, d).select("msg_offset", "topic_partition", "arrival_ts", "value").collect()
    out = []
    for r in rows:
        reason, obj = ref.decode(None if r.value is None else bytes(r.value))
        out.append((r, reason, obj))
    return out


def test_previous_value_across_buckets(spark):
    # Made-up partitions and ids: A A B A on one partition, spread over small buckets.
    rows = [(0, 0, 1), (0, 1, 1), (0, 5, 2), (0, 9, 1), (0, 10, 1), (1, 3, 1), (1, 30, 1), (1, 31, 2)]
    df = spark.createDataFrame(rows, "topic_partition int, msg_offset long, id long")
    for width in (1, 2, 4, 1 << 20):
        got = sorted(tuple(r) for r in curate.drop_consecutive_repeats(df, bucket_width=width).select("topic_partition", "msg_offset").collect())
        assert got == [(0, 0), (0, 5), (0, 9), (1, 3), (1, 31)], width


def test_trailing_text_is_not_decoded(spark):
    # Deliberately corrupted payloads, made up for this test.
    texts = ['{"id":1}', '{"id":1},"x":2', '{"id":1}}', '{"id":1},{"id":2}', '[{"id":1}]', ' {"id":1} ']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, t string")
    reasons = rows.select("n", payload.decode_failure(F.col("t").cast("binary")).alias("r")).orderBy("n").collect()
    assert [r.r for r in reasons] == [None, "not_json", "not_json", "not_json", "not_object", None]


def test_a_trailing_line_feed_is_no_post_time(spark):
    stamp = "Fri Mar 01 16:00:02 +0000 2024"
    rows = spark.createDataFrame([(stamp,), (stamp + "\n",)], "t string")
    assert [r[0] is None for r in rows.select(times.parse_created_at("t")).collect()] == [False, True]
