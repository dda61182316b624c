"""Ranked lexical search: the best documents for each of many query texts.

Documents are reduced to the terms that queries ask for, rarest term first, and put
in order, so that documents with the same beginning share a path of a prefix tree. A
node of the tree knows the highest count of each term and the least length below it;
that bounds every score there. Each query walks the tree depth first, best bound
first, and leaves out what cannot reach its ten best so far.

Every task searches trees of its own documents and hands on ten documents a query, of
which the ten best overall remain.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stage
from ..sources.tables import read_table

TOP = 10
LEAF = 64  # documents that are scored without looking further into the tree
TREE = 20_000  # documents of a tree
QUERIES = 2_000  # queries that share a pass over the documents

# Terms are letters, digits and all beyond ASCII; only A-Z are in lower case.
NOT_TERM = bytes(range(0x30)) + bytes(range(0x3A, 0x61)) + bytes(range(0x7B, 0x80))
SPACES = bytes.maketrans(NOT_TERM, b" " * len(NOT_TERM))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, with repeats; none for null."""
    return (text or "").encode().lower().translate(SPACES).split()


def vectors(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts`` of every document with a term.

    ``n`` counts all its terms; the arrays hold the ``places`` of those that are asked for.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, own, counts = [], [], []
            for text in batch.column("text").to_pylist():
                found = terms(text)
                asked = Counter(filter(None, map(places.get, found)))
                sizes.append(len(found))
                own.append(np.fromiter(asked, np.int32, len(asked)))
                counts.append(np.fromiter(asked.values(), np.int32, len(asked)))
            lists = [pa.array(c, pa.list_(pa.int32())) for c in (own, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n long, terms array<int>, counts array<int>").where("n > 0")


def worth(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What a unit of a term's weight adds to a score: more for a higher count, less for a longer document."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * lengths)


@dataclass
class Node:
    """Documents ``first`` to ``end`` of a tree that share a path; a leaf has no ``children``."""

    first: int
    end: int
    children: list[int]


class Tree:
    """A prefix tree over term vectors, whose terms are numbered from the rarest."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, terms: list[np.ndarray], counts: list[np.ndarray]):
        rows = []
        for own, n in zip(terms, counts):
            order = np.argsort(own)
            rows.append((own[order].astype(">u4").tobytes(), n[order]))
        order = sorted(range(len(rows)), key=lambda i: rows[i][0])
        self.paths = [rows[i][0] for i in order]
        self.ids, self.lengths = ids[order], lengths[order]
        self.begins = np.concatenate([[0], np.cumsum([len(p) // 4 for p in self.paths])]).astype(np.int64)
        self.terms = np.frombuffer(b"".join(self.paths), ">u4").astype(np.int64)
        self.counts = np.concatenate([rows[i][1] for i in order]).astype(np.int64)
        self.owner = np.repeat(np.arange(len(order)), np.diff(self.begins))
        self.nodes: list[Node] = []
        self._grow()
        self._bound()

    def _grow(self) -> None:
        """Split nodes where their documents' paths part; neighbours with few documents share a leaf."""
        self.nodes.append(Node(0, len(self.paths), []))
        at = 0
        while at < len(self.nodes):
            node = self.nodes[at]
            at += 1
            head, tail = self.paths[node.first], self.paths[node.end - 1]
            if node.end - node.first <= LEAF or head == tail:
                continue
            shared = next((i for i in range(0, min(len(head), len(tail)), 4) if head[i : i + 4] != tail[i : i + 4]), min(len(head), len(tail)))
            steps = [p[shared : shared + 4] for p in self.paths[node.first : node.end]]
            cuts = [node.first + i for i in range(1, len(steps)) if steps[i] != steps[i - 1]] + [node.end]
            first = node.first
            for cut, following in zip(cuts, cuts[1:] + [None]):
                if following is None or following - first > LEAF:
                    node.children.append(len(self.nodes))
                    self.nodes.append(Node(first, cut, []))
                    first = cut

    def _bound(self) -> None:
        """For every term, the nodes that have it below them, with its highest count there."""
        keys, most = [], []
        for i, node in enumerate(self.nodes):
            span = slice(self.begins[node.first], self.begins[node.end])
            own, counts = self.terms[span], self.counts[span]
            order = np.lexsort((counts, own))
            last = np.flatnonzero(np.diff(own[order], append=-1))
            keys.append(own[order][last] * len(self.nodes) + i)
            most.append(counts[order][last])
        keys, most = np.concatenate(keys), np.concatenate(most)
        order = np.argsort(keys)
        self.places, most = keys[order] % len(self.nodes), most[order]
        least = np.array([self.lengths[n.first : n.end].min() for n in self.nodes])
        self.most_worth = worth(most, least[self.places])
        self.term_begins = keys[order] // len(self.nodes)

    def search(self, query: np.ndarray, weights: np.ndarray, best: list[tuple[int, object]]) -> list[tuple[int, object]]:
        """``best`` (score, document) pairs, highest first, with this tree's documents taken in."""
        bounds = np.zeros(len(self.nodes), np.int64)
        for term, begin, end in zip(query, np.searchsorted(self.term_begins, query), np.searchsorted(self.term_begins, query, "right")):
            bounds[self.places[begin:end]] += weights[term] * self.most_worth[begin:end]
        own = np.zeros(len(weights), np.int64)
        own[query] = weights[query]
        stack = [0]
        while stack:
            i = stack.pop()
            least = best[-1][0] if len(best) == TOP else 1
            if bounds[i] < least:
                continue
            node = self.nodes[i]
            if node.children:
                stack += sorted(node.children, key=bounds.__getitem__)
                continue
            span = slice(self.begins[node.first], self.begins[node.end])
            owner = self.owner[span]
            added = own[self.terms[span]] * worth(self.counts[span], self.lengths[owner])
            scores = np.zeros(node.end - node.first, np.int64)
            np.add.at(scores, owner - node.first, added)
            good = np.flatnonzero(scores >= least)
            if len(good):
                found = zip(scores[good].tolist(), self.ids[node.first + good].tolist())
                best = sorted([*best, *found], key=ranked)[:TOP]
        return best


def ranked(found: tuple[int, object]) -> tuple:
    """The order of results: highest score, then smallest id, a null id last."""
    score, doc = found
    return -score, doc is None, doc


def search(docs: DataFrame, queries: DataFrame) -> DataFrame:
    """The ten best documents of ``docs`` (``doc_id, text``) for each row of ``queries`` (``item_id, text``).

    Returns ``item_id, rank, doc_id, score``. A query counts each of its terms once.
    With N documents that have terms, n terms in a document, L in all, df documents with a
    term and tf times that it is in this one, the document's length m is ``10 + 90 * n * N div
    L``, the term's weight ``1000 * ln((2 * N + 2) / (2 * df + 1))`` rounded down, and
    the score the sum of weight times ``10^9 * tf div (1000 * tf + 8 * m)``. Only scores
    above 0 count; equal ones come by ``doc_id``. Null or empty texts and queries find
    nothing. Queries with the same ``item_id`` count as one.
    """
    numbered = stage(queries.select("item_id", "text"), "queries")
    blocks = max(1, -(-numbered.count() // QUERIES))
    found = None
    for block in range(blocks):
        part = numbered.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        best = _search_block(docs, part.collect())
        found = best if found is None else found.unionByName(best)
    kind = queries.schema["item_id"].dataType
    return found.withColumn("item_id", F.col("item_id").cast(kind))


def _search_block(docs: DataFrame, queries: list) -> DataFrame:
    asked: dict[object, set[bytes]] = {}
    for row in queries:
        asked.setdefault(row.item_id, set()).update(terms(row.text))
    # Place 0 stays free, so that a place is always true.
    places = {term: i for i, term in enumerate(sorted(set().union(*asked.values())), 1)}
    kept = stage(vectors(docs, places), "vectors")
    sizes = kept.agg(F.count(F.lit(1)).alias("n"), F.sum("n").alias("all")).first()
    documents, length = sizes.n, sizes["all"] or 1
    holding = np.zeros(len(places) + 1, np.int64)
    for row in kept.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row.term] = row["count"]
    order = np.argsort(holding, kind="stable")
    number = np.empty(len(order), np.int64)  # of a place, from the rarest
    number[order] = np.arange(len(order))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding[order].tolist()], np.int64)
    items = [(item, np.array(sorted(number[places[t]] for t in own), np.int64)) for item, own in asked.items() if own]
    ids = [str(item) if item is not None else None for item, _ in items]
    kind = docs.schema["doc_id"].dataType.simpleString()

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top: list[list] = [[] for _ in items]
        id_type = pa.int64()
        for rows in gathered(batches):
            id_type = rows["doc_id"].type
            doc_ids = np.empty(len(rows), object)
            doc_ids[:] = rows["doc_id"].to_pylist()
            m = 10 + 90 * rows["n"].to_numpy() * documents // length
            own, counts = rows["terms"].combine_chunks(), rows["counts"].combine_chunks()
            cuts = np.cumsum(pc.list_value_length(own).to_numpy())[:-1]
            tree = Tree(doc_ids, m, np.split(number[own.flatten().to_numpy()], cuts), np.split(counts.flatten().to_numpy(), cuts))
            top = [tree.search(query, weights, best) for (_, query), best in zip(items, top)]
        found = [(item, doc, score) for item, best in zip(ids, top) for score, doc in best]
        columns = zip(*found) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), id_type, pa.int64()))], ["item_id", "doc_id", "score"])

    # Vectors are small next to the work of searching them, so tasks are cut by documents, not by bytes.
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, documents // (4 * TREE))
    found = kept.where(F.size("terms") > 0).repartition(tasks).mapInArrow(best, f"item_id string, doc_id {kind}, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP).select("item_id", "rank", "doc_id", "score")


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in tables of about ``TREE``."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= TREE:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
