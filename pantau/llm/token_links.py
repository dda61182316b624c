"""Links between the tokens of two tokenizers, and how common each link is.

Both tokenizers cut the same bytes. Where both cut, a group of tokens ends; within a
group every token of the one is linked to every token of the other. How many documents
hold a link is counted in two steps. Each task writes runs: the links of some documents,
compressed, with a sorted list of the distinct links cut by the first tokenizer's ids.
One task for each such part merges the lists of all runs. It reads them side by side in
order of id, so that it knows the most common partner of a token as soon as the token is
done, and answers each run with a list of counts. No document leaves its run.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage
from ..sources.tables import read_table

RUN = 4 << 20  # bytes of text in a run
WIDE = 4096  # links of a group that are listed one by one
FIRST, SECOND = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"

# The published split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevel:
    """A byte-level vocabulary of ranks; the strings of special tokens are plain text."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.pieces[rank] = token
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class Pieces:
    """A vocabulary of pieces, which puts a space before every text itself."""

    def __init__(self, path: str):
        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        numbers = range(self.processor.get_piece_size())
        self.pieces = [
            bytes([int(piece[3:5], 16)]) if self.processor.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in zip(numbers, self.processor.id_to_piece(list(numbers)))
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


@lru_cache(maxsize=4)
def tokenizer(path: str) -> ByteLevel | Pieces:
    """The tokenizer of a rank file (``.tiktoken``) or a piece model (``.model``), loaded once in each process."""
    return ByteLevel(path) if path.endswith(".tiktoken") else Pieces(path)


def token_ids(tool: ByteLevel | Pieces, texts: list[str]) -> list[list[int]]:
    """The ids of each text; none where the tokens do not add up to a space and the text."""
    return [
        ids if b"".join(map(tool.pieces.__getitem__, ids)) == b" " + text.encode() else []
        for ids, text in zip(tool.encode(texts), texts)
    ]


@lru_cache(maxsize=4)
def _names(size: int) -> list[str]:
    """Every id after a comma, then after a bar, then after a semicolon."""
    return [mark + str(i) for mark in ",|;" for i in range(size)]


class Groups:
    """The token groups of several texts, laid end to end; a text with ids has them in both tokenizers."""

    def __init__(self, first: list[list[int]], second: list[list[int]], tools: tuple):
        self.sizes = np.array([[len(a), len(b)] for a, b in zip(first, second)], np.int64).reshape(-1, 2)
        self.ids = [np.fromiter((i for own in side for i in own), np.int64, n) for side, n in zip((first, second), self.sizes.sum(0))]
        self.ends = [np.cumsum(np.fromiter(map(len, t.pieces), np.int64)[i]) for t, i in zip(tools, self.ids)]
        cuts = np.intersect1d(*self.ends, assume_unique=True)
        self.group = [np.searchsorted(cuts, ends) for ends in self.ends]
        self.counts = [np.bincount(g, minlength=len(cuts)) for g in self.group]
        self.begins = [np.cumsum(c) - c for c in self.counts]
        text_of_token = np.repeat(np.arange(len(first)), self.sizes[:, 0])
        self.text = text_of_token[self.begins[0]]
        self.vocabulary = len(tools[1].pieces)

    def digests(self) -> list[str]:
        """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2``; empty for a text without tokens."""
        size = 1 + max((int(i.max()) for i in self.ids if len(i)), default=0)
        codes = np.empty(self.sizes.sum(), np.int64)
        opens = [np.diff(g, prepend=-1) > 0 for g in self.group]
        codes[np.arange(len(self.ids[0])) + self.begins[1][self.group[0]]] = self.ids[0] + opens[0] * 2 * size
        after = self.begins[0] + self.counts[0]
        codes[np.arange(len(self.ids[1])) + after[self.group[1]]] = self.ids[1] + opens[1] * size
        names, ends = _names(size), np.cumsum(self.sizes.sum(1))
        written = ("".join(map(names.__getitem__, codes[end - n : end].tolist())) for end, n in zip(ends, self.sizes.sum(1)))
        return [hashlib.sha256(text[1:].encode()).hexdigest() if text else "" for text in written]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's distinct links, in order of text: the text, the pair of ids as one number, and how often."""
        (a, b), (ga, _) = self.ids, self.group
        wide = self.counts[0] * self.counts[1] > WIDE
        partners = np.where(wide, 0, self.counts[1])[ga]
        at = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
        pairs = np.repeat(a * self.vocabulary, partners) + b[np.repeat(self.begins[1][ga], partners) + at]
        texts, times = np.repeat(self.text[ga], partners), np.ones(len(pairs), np.int64)
        for g in np.flatnonzero(wide):
            own, n = np.unique(a[self.begins[0][g] :][: self.counts[0][g]], return_counts=True)
            other, m = np.unique(b[self.begins[1][g] :][: self.counts[1][g]], return_counts=True)
            pairs = np.append(pairs, np.add.outer(own * self.vocabulary, other))
            times = np.append(times, np.multiply.outer(n, m))
            texts = np.append(texts, np.full(len(own) * len(other), self.text[g]))
        order = np.lexsort((pairs, texts)) if wide.any() else np.argsort(texts * (int(pairs.max(initial=0)) + 1) + pairs)
        texts, pairs, times = texts[order], pairs[order], times[order]
        new = np.flatnonzero((np.diff(texts, prepend=-1) != 0) | (np.diff(pairs, prepend=-1) != 0))
        return texts[new], pairs[new], np.add.reduceat(times, new) if len(new) else times


def packed(*columns: np.ndarray) -> bytes:
    return zstandard.compress(np.concatenate(columns).tobytes(), 1)


def unpacked(data: bytes, columns: int, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind).reshape(columns, -1)


RUN_COLUMNS = ("n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>, "
               "ends array<long>, links binary, parts array<struct<part: int, pairs: binary>>")


def write_runs(docs: DataFrame, paths: tuple[str, str], parts: int) -> DataFrame:
    """``run`` and, for the documents of each run, their ids, figures and links.

    ``links`` numbers the distinct links of the run, ordered by part and pair, and
    ``parts`` lists them: the pair and how many documents have it.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = tuple(map(tokenizer, paths))
        for ids, texts in cut(batches):
            first, second = (token_ids(tool, texts) for tool in tools)
            first, second = [a if b else [] for a, b in zip(first, second)], [b if a else [] for a, b in zip(first, second)]
            groups = Groups(first, second, tools)
            text, pairs, times = groups.links()
            distinct, own, holders = np.unique(pairs, return_inverse=True, return_counts=True)
            part = distinct // groups.vocabulary % parts
            order = np.argsort(part, kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            found, begins = np.unique(part[order], return_index=True)
            lists = [
                {"part": int(p), "pairs": packed(distinct[o], holders[o])}
                for p, o in zip(found, np.split(order, begins[1:]))
            ]
            columns = [
                groups.sizes[:, 0], groups.sizes[:, 1], np.bincount(groups.text, minlength=len(texts)),
                np.bincount(groups.text, groups.counts[0] * groups.counts[1], len(texts)).astype(np.int64),
                groups.digests(), np.searchsorted(text, np.arange(len(texts)), "right"),
            ]
            schema = pa.schema([("part", pa.int32()), ("pairs", pa.binary())])
            yield pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), *(pa.array([c]) for c in columns),
                pa.array([packed(place[own].astype(np.int32), times.astype(np.int32))]),
                pa.array([lists], pa.list_(pa.struct(list(schema)))),
            ], ["doc_ids", *(c.split()[0] for c in RUN_COLUMNS.replace("struct<part: int, pairs: binary>", "").split(", "))])

    made = docs.select("doc_id", "text").mapInArrow(write, f"doc_ids array<{kind}>, {RUN_COLUMNS}")
    return made.withColumn("run", F.monotonically_increasing_id())


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts of consecutive rows of about ``RUN`` bytes; null texts are empty."""
    for batch in batches:
        texts = [text or "" for text in batch.column("text").to_pylist()]
        first, size = 0, 0
        for i, text in enumerate(texts, 1):
            size += len(text)
            if size >= RUN or i == len(texts):
                yield batch.column("doc_id").slice(first, i - first), texts[first:i]
                first, size = i, 0


def merged(lists: list[bytes], vocabulary: int) -> list[np.ndarray]:
    """For the distinct pairs of each run, twice the documents that have the pair in all runs, plus 1 where
    no other pair of its first id has more."""
    runs = [unpacked(data, 2) for data in lists]
    answers = [np.empty(run.shape[1], np.int64) for run in runs]
    begins = [np.flatnonzero(np.diff(run[0] // vocabulary, prepend=-1)) for run in runs]
    stops = [np.append(b[1:], run.shape[1]).tolist() for b, run in zip(begins, runs)]
    sides = [(run[0][b] // vocabulary).tolist() for b, run in zip(begins, runs)]
    begins = [b.tolist() for b in begins]
    heap = [(own[0], i, 0) for i, own in enumerate(sides) if own]
    heapq.heapify(heap)
    while heap:
        side, taken = heap[0][0], []
        while heap and heap[0][0] == side:
            _, i, at = heap[0]
            taken.append((i, slice(begins[i][at], stops[i][at])))
            if at + 1 < len(sides[i]):
                heapq.heapreplace(heap, (sides[i][at + 1], i, at + 1))
            else:
                heapq.heappop(heap)
        own = np.concatenate([runs[i][:, span] for i, span in taken], 1)
        pairs, place = np.unique(own[0], return_inverse=True)
        totals = np.zeros(len(pairs), np.int64)
        np.add.at(totals, place, own[1])
        told, upto = (2 * totals + (totals == totals.max()))[place], 0
        for i, span in taken:
            n = span.stop - span.start
            answers[i][span] = told[upto : upto + n]
            upto += n
    return answers


def token_links(docs: DataFrame, first: str, second: str) -> DataFrame:
    """How the tokens of two tokenizers meet in each row of ``docs`` (``doc_id, text``).

    ``first`` and ``second`` are paths of vocabulary files that every worker can read.
    ``n_a, n_b, n_groups, n_links`` count tokens, groups and links; ``count_sum`` adds up,
    over the links, how many documents hold such a link, ``n_best`` counts the links that
    no other link of the same first token exceeds in that. ``groups_sha256`` is a digest of
    the groups. Null and empty texts, and those that a tokenizer does not give back
    unchanged, have no tokens: zeros and an empty digest.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    vocabulary = len(tokenizer(second).pieces)
    runs = stage(write_runs(docs, (first, second), parts), "runs")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in by_part(batches):
            for (run, _), answer in zip(rows, merged([pairs for _, pairs in rows], vocabulary)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([run]), pa.array([part], pa.int32()), pa.array([packed(answer)])], ["run", "part", "counts"])

    lists = runs.select("run", F.inline("parts")).repartition(parts, "part").sortWithinPartitions("part", "run")
    counts = lists.select("run", "part", "pairs").mapInArrow(count, "run long, part int, counts binary")
    answers = counts.groupBy("run").agg(F.sort_array(F.collect_list(F.struct("part", "counts"))).alias("answers"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                ends = np.array(row["ends"].as_py(), np.int64)
                told = [unpacked(a["counts"], 1)[0] for a in row["answers"].as_py() or []]
                own, times = unpacked(row["links"].as_py(), 2, np.int32)
                links = np.concatenate([np.zeros(0, np.int64), *told])[own]
                sums = [np.concatenate([[0], np.cumsum(x * times)]) for x in (links % 2, links // 2)]
                best, total = (np.diff(s[np.append(0, ends)]) for s in sums)
                figures = [row[n].values for n in ("doc_ids", "n_a", "n_b", "n_groups", "n_links")]
                yield pa.RecordBatch.from_arrays(
                    [*figures, pa.array(best), pa.array(total), row["groups_sha256"].values],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return runs.drop("parts").join(answers, "run", "left").mapInArrow(
        add, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple[int, bytes]]]]:
    """``run, pairs`` of each part, from rows in order of part."""
    own, rows = None, []
    for batch in batches:
        for run, part, pairs in zip(*(c.to_pylist() for c in batch.columns)):
            if part != own and rows:
                yield own, rows
                rows = []
            own = part
            rows.append((run, pairs))
    if rows:
        yield own, rows


def document_token_links(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """Token links of every document between a byte-level and a piece vocabulary.

    The vocabulary files are in ``tokenizers_dir``, or in the folder that ``TOKENIZER_DIR`` names.
    """
    folder = tokenizers_dir or os.environ["TOKENIZER_DIR"]
    return token_links(read_table(spark, tables_dir, "documents"), os.path.join(folder, FIRST), os.path.join(folder, SECOND))
