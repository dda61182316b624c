"""How many people discuss each instrument, and which one leads them to another."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions import times
from . import marts

ANY = "any"  # stands for posts that mention at least one keyword
PERIODS = (1, 7, 30)


def audience_reach(posts: DataFrame, keywords=config.KEYWORDS, periods=PERIODS) -> DataFrame:
    """Distinct authors per local date and keyword, on the date and in each of the ``periods`` of days ending with it.

    Every date from the first to the last post has a row for each keyword and for ``any``. A
    post counts for its author from its date until the period is over or the author's
    next post takes over, so each adds one and takes one away, and nobody counts twice.
    """
    kws = config.normalize_keywords(keywords)
    known = posts.where(F.col("created_at").isNotNull() & F.col("user_name").isNotNull())
    dated = known.select("user_name", times.offset_date("created_at").alias("date"), marts.hits_of(known, kws).alias("hits"))
    with_any = F.when(F.size("hits") > 0, F.concat("hits", F.array(F.lit(ANY))))
    active = dated.select("user_name", "date", F.explode(with_any).alias("keyword")).distinct()
    following = F.lead("date").over(Window.partitionBy("user_name", "keyword").orderBy("date"))
    steps = []
    for period in periods:
        own = lambda n: [F.lit(n if p == period else 0).alias(f"authors_{p}d") for p in periods]
        over = F.least(F.date_add("date", period), F.coalesce("following", F.date_add("date", period)))
        steps += [F.struct(F.col("date"), *own(1)), F.struct(over.alias("date"), *own(-1))]
    names = [f"authors_{p}d" for p in periods]
    change = active.withColumn("following", following).select("keyword", F.inline(F.array(*steps))).groupBy("date", "keyword").agg(
        *(F.sum(n).alias(n) for n in names))
    span = dated.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("date")).select(
        "date", F.explode(F.array(*map(F.lit, [*kws, ANY]))).alias("keyword"))
    upto = Window.partitionBy("keyword").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(change, ["date", "keyword"], "left").select(
        "date", "keyword", *(F.coalesce(F.sum(n).over(upto), F.lit(0)).cast("long").alias(n) for n in names))


def journeys(posts: DataFrame, keywords=config.KEYWORDS) -> DataFrame:
    """For each ordered pair of keywords, how many authors who took up the first then took up the second.

    An author takes up a keyword with the earliest post that mentions it. ``median_days`` is
    the number of whole days within which at least half of them moved on.
    """
    kws = config.normalize_keywords(keywords)
    known = posts.where(F.col("created_at").isNotNull() & F.col("user_name").isNotNull())
    starts = known.groupBy("user_name").agg(
        *(F.min(F.when(marts.mentions_of(known, k), F.unix_micros("created_at"))).alias(f"k{i}") for i, k in enumerate(kws)))
    day = 86_400_000_000
    rows = []
    for a, b in permutations(range(len(kws)), 2):
        first, then = F.col(f"k{a}"), F.col(f"k{b}")
        starts = starts.withColumn(f"d{a}_{b}", F.when(then > first, F.floor((then - first - 1) / day) + 1).cast("int"))
        rows.append(F.struct(
            F.lit(kws[a]).alias("from_keyword"), F.lit(kws[b]).alias("to_keyword"),
            F.count_if(first.isNotNull() & (then.isNull() | (then > first))).alias("authors"), F.count(f"d{a}_{b}").alias("moved"),
            F.expr(f"CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY d{a}_{b}) AS INT)").alias("median_days")))
    pairs = starts.agg(F.array(*rows).alias("pairs")).select(F.inline("pairs"))
    share = F.try_divide(F.col("moved").cast("double"), F.col("authors"))
    return pairs.select("from_keyword", "to_keyword", "authors", "moved", share.alias("share"), "median_days")
