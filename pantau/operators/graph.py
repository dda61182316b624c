"""Graph reports over the lake: mention networks and reply threads.

All are iterative DataFrame jobs. Each round is a join and an aggregate;
every few rounds the state is written to the shared work folder and read
back, which bounds the plan and lets lost executors resume from there.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage


def latest_copy_per_id(raw: DataFrame) -> DataFrame:
    """The highest-seq row of each post id."""
    w = Window.partitionBy("id").orderBy(F.col("seq").desc())
    return raw.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def mention_edges(posts: DataFrame) -> DataFrame:
    """Weighted directed edges author -> mentioned (lower-cased names, self mentions dropped):
    ``src, dst, w``, where ``w`` counts posts with that mention."""
    m = posts.where(F.col("user.screen_name").isNotNull()).select(
        F.lower("user.screen_name").alias("src"),
        F.explode(
            F.array_distinct(
                F.filter(F.transform("entities.user_mentions", lambda x: F.lower(x)), lambda x: x.isNotNull() & (x != ""))
            )
        ).alias("dst"),
    )
    return m.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_rounds: int = 1000, block: int = 10) -> DataFrame:
    """PageRank over weighted edges ``src, dst, w`` to its fixed point; ranks sum to 1.

    Rank mass of nodes without out-edges is spread evenly over all nodes, as is
    the teleport mass. Both are uniform, so the ranks are the solution ``x`` of
    ``x = 1/N + d * M^T x`` scaled to sum 1: each round is one join and one
    aggregate with no global scalar, ``block`` rounds are planned together and
    staged, and iteration stops when a block changes no value by more than
    ``tol`` (relative to the total).
    """
    spark = edges.sparkSession
    edges = stage(edges, "pagerank-edges")
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = stage(nodes, "pagerank-nodes")
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "screen_name string, rank double")
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = stage(
        edges.join(out_w, "src").select("src", "dst", (F.lit(damping) * F.col("w") / F.col("out_w")).alias("share")),
        "pagerank-links",
    )
    # Kept hash-partitioned by source in memory, so rounds shuffle only contributions;
    # a lost block is re-read from the staged copy.
    links = links.repartition("src").persist(StorageLevel.MEMORY_AND_DISK)
    base = nodes.select("node", F.lit(1.0 / n).alias("v"))
    x = stage(nodes.select("node", F.lit(1.0 / n).alias("x")), "pagerank-x")
    for _ in range(0, max_rounds, block):
        prev = x
        for _ in range(block):
            # Teleport share and link contributions summed in one aggregate per round.
            contrib = links.join(x.select(F.col("node").alias("src"), "x"), "src").select(
                F.col("dst").alias("node"), (F.col("x") * F.col("share")).alias("v")
            )
            x = base.unionByName(contrib).groupBy("node").agg(F.sum("v").alias("x"))
        x = stage(x, "pagerank-x")
        stats = x.join(prev.select("node", F.col("x").alias("_p")), "node").agg(
            F.max(F.abs(F.col("x") - F.col("_p"))).alias("delta"), F.sum("x").alias("total")
        ).collect()[0]
        if stats["delta"] < tol * stats["total"]:
            break
    else:
        raise RuntimeError(f"ranks still change by {stats['delta']:.3g} after {max_rounds} rounds")
    total = x.agg(F.sum("x")).collect()[0][0]
    links.unpersist()
    return x.select(F.col("node").alias("screen_name"), (F.col("x") / F.lit(total)).alias("rank"))


def _star_round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over ``child > parent`` edges."""
    both = edges.unionByName(edges.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
    lowest = both.groupBy("child").agg(F.min("parent").alias("low"))
    large = (
        both.where(F.col("parent") > F.col("child"))
        .join(lowest, "child")
        .select(F.col("parent").alias("child"), F.least("child", "low").alias("parent"))
        .distinct()
    )
    lowest = large.groupBy("child").agg(F.min("parent").alias("low"))
    joined = large.join(lowest, "child").select("child", "parent", "low")
    moved = joined.where(F.col("parent") != F.col("low")).select(F.col("parent").alias("child"), F.col("low").alias("parent"))
    kept = joined.select("child", F.col("low").alias("parent"))
    return moved.unionByName(kept).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected edges ``src, dst``: ``node, component``.

    Node names may be of any ordered type; a component is named by its smallest
    member. Large-star and small-star steps alternate until the edges stop
    changing, which takes about log(n) rounds whatever the longest path. Self
    loops and edges with a null end are ignored; an empty input gives no rows.
    """
    found = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("child"), F.least("src", "dst").alias("parent")
    )
    found = stage(found.distinct(), "components")
    mark = [F.count(F.lit(1)), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))]
    before, now = None, found.agg(*mark).collect()[0]
    while now != before:
        found = stage(_star_round(found), "components")
        before, now = now, found.agg(*mark).collect()[0]
    roots = found.select(F.col("parent").alias("node")).distinct()
    return found.select(F.col("child").alias("node"), F.col("parent").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Communities of accounts linked by ``src, dst`` edges: ``screen_name, component, size``,
    the component named by its alphabetically smallest member."""
    labels = components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("screen_name"), "component", "size")


def reply_threads(posts: DataFrame) -> DataFrame:
    """Reply threads: ``root_id, posts, max_depth`` for each root with a descendant.

    ``posts`` holds ``id, reply_to``. A post's parent is ``reply_to`` when that
    post exists. Ancestors are found by pointer jumping: each round every reply
    whose root is not known yet jumps to its ancestor's ancestor, so the distance
    covered doubles per round. Replies that reach their root are set aside and not
    written again. What is left after enough rounds to cover every chain lies on
    (or leads into) a parent cycle and is left out.
    """
    ids = posts.select(F.col("id").alias("reply_to"))
    replies = stage(posts.where("reply_to is not null").join(ids, "reply_to", "left_semi"), "replies")
    above = replies.select(F.col("id").alias("reply_to"), F.lit(False).alias("_root"))
    open_ = replies.join(above, "reply_to", "left").select(
        "id", F.col("reply_to").alias("anc"), F.lit(1).cast("long").alias("depth"), F.coalesce("_root", F.lit(True)).alias("done")
    )
    known = None
    for _ in range(max(replies.count(), 2).bit_length() + 2):
        state = stage(open_, "threads")
        closed, left = state.where("done"), state.where("not done")
        known = closed if known is None else known.unionByName(closed)
        if left.isEmpty():
            break
        at = known.unionByName(left).toDF("anc", "_anc", "_depth", "_done")
        open_ = left.drop("done").join(at, "anc").select(
            "id", F.col("_anc").alias("anc"), (F.col("depth") + F.col("_depth")).alias("depth"), F.col("_done").alias("done")
        )
    return known.groupBy(F.col("anc").alias("root_id")).agg(
        (F.count(F.lit(1)) + 1).alias("posts"), F.max("depth").cast("int").alias("max_depth")
    )
