"""A class-based bigram language model, and texts scored with it.

Exchange clustering puts the most frequent words into classes, moving one word at
a time to the class that makes the training text likeliest. Every other word of the
training text then moves, by the same likelihood, to the class that suits its
neighbours best. Only words that training never saw belong to a class by their ending. A token
costs a transition from the class before it and an emission from its class.

The classes and counts of words grow with the text and stay in a table. The most
frequent words travel to every task; the rest are joined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage
from ..sources.tables import read_table
from .samples import in_fold

CLUSTERED = 1000  # words that exchange clustering moves one at a time, before all others
CLASSES = 64
ENDINGS = 64  # classes that other words start from, by a hash of their last two bytes; unseen words stay there
LEXICON = 100_000  # words whose classes and counts are copied to every task, at most
CHUNK = 8_000_000  # bytes of text that a task splits into words at a time, or one longer text


def split(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """Texts as numbers of their words, with the distinct words so numbered and where each text begins.

    Words stand between ASCII white space, with A-Z in lower case. Every text is closed by
    an empty word, its end mark; an empty or null text has nothing else.
    """
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype="int64")
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + CHUNK, "right")))
        part = pc.ascii_lower(pc.fill_null(texts.slice(at, upto - at), ""))
        # The space leaves an empty word after the last one.
        tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(part, " ", "")))
        coded = tokens.flatten().dictionary_encode()
        yield coded.indices.to_numpy().astype("int64"), coded.dictionary.cast(pa.binary()), tokens.offsets.to_numpy()[:-1].astype("int64")
        at = upto


END = CLUSTERED + ENDINGS


def units(words: pa.Array, clustered: pa.Array) -> np.ndarray:
    """Unit numbers of words: clustered words come first, then one unit for each ending, then the end mark."""
    endings = pc.binary_slice(words, -2).dictionary_encode()
    of_ending = np.array([CLUSTERED + zlib.crc32(e) % ENDINGS for e in endings.dictionary.to_pylist()], dtype="int64")
    place = pc.fill_null(pc.index_in(words, clustered), -1).to_numpy()
    own = np.where(place < 0, of_ending[endings.indices.to_numpy()], place)
    return np.where(pc.binary_length(words).to_numpy() == 0, END, own)


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over all ``text`` rows, without end marks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, distinct, _ in split(batch.column("text")):
                yield pa.RecordBatch.from_arrays([distinct, pa.array(np.bincount(ids, minlength=len(distinct)))], ["word", "n"])

    counted = texts.select("text").mapInArrow(count, "word binary, n long")
    return counted.where(F.length("word") > 0).groupBy("word").agg(F.sum("n").alias("n"))


def count_bigrams(texts: DataFrame, clustered: pa.Array) -> np.ndarray:
    """How often each unit follows each other one; a text is framed by its end mark. Bounded by the number of units."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((END + 1) ** 2, dtype=np.int64)
        for batch in batches:
            for ids, distinct, _ in split(batch.column("text")):
                own = units(distinct, clustered)[ids]
                total += np.bincount(np.concatenate([[END], own[:-1]]) * (END + 1) + own, minlength=len(total))
        used = total.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["pair", "n"])

    rows = texts.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((END + 1) ** 2)
    counts[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return counts.reshape(END + 1, END + 1)


def exchange(bigrams: np.ndarray, movable: int, classes: int = CLASSES, sweeps: int = 6) -> np.ndarray:
    """The class of each unit. The first ``movable`` units are clustered, the others keep a class each.

    Each sweep takes every word out of its class and puts it where the likelihood of
    the class bigrams is highest, until no word moves or ``sweeps`` are done.
    """
    units = len(bigrams)
    own = np.concatenate([np.arange(movable) % classes, classes + np.arange(units - movable)])
    k = classes + units - movable
    member = np.eye(k)[own]
    table = member.T @ bigrams @ member
    gain = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(sweeps):
        moved = 0
        for w in range(movable):
            old, same = own[w], bigrams[w, w]
            right, left = bigrams[w] @ member, bigrams[:, w] @ member
            right[old] -= same
            left[old] -= same
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= same
            rows, columns = table[:classes], table[:, :classes].T
            value = (gain(rows + right) - gain(rows)).sum(1) + (gain(columns + left) - gain(columns)).sum(1)
            cell, r, l = np.diag(table)[:classes], right[:classes], left[:classes]
            value += gain(cell + r + l + same) + gain(cell) - gain(cell + r) - gain(cell + l)
            # The word's neighbours keep their bigrams with it, whichever class it joins.
            for margin, n in ((rows.sum(1) + l, right.sum() + same), (columns.sum(1) + r, left.sum() + same)):
                value -= gain(margin + n) - gain(margin)
            new = int(value.argmax())
            table[new] += right
            table[:, new] += left
            table[new, new] += same
            member[w] = np.eye(k)[new]
            own[w] = new
            moved += new != old
        if not moved:
            break
    return own


def count_neighbours(texts: DataFrame, clustered: pa.Array, unit_class: np.ndarray) -> DataFrame:
    """``word, pairs`` of every word that is not clustered yet: how often each class stands beside it.

    With k classes, a pair is ``side + 2 * k * times``; ``side`` is the class before the
    word, or k more than the class after it. A side may come up in several pairs.
    """
    k = int(unit_class.max()) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, distinct, _ in split(batch.column("text")):
                own = units(distinct, clustered)
                classes = unit_class[own][ids]
                at = np.flatnonzero(((own >= CLUSTERED) & (own != END))[ids])
                before = np.where(at > 0, classes[at - 1], unit_class[END])
                sides, times = np.unique(np.concatenate([ids[at] * 2 * k + before, ids[at] * 2 * k + k + classes[at + 1]]), return_counts=True)
                found, begins = np.unique(sides // (2 * k), return_index=True)
                pairs = pa.ListArray.from_arrays(pa.array(np.append(begins, len(sides)), pa.int32()), pa.array(sides % (2 * k) + 2 * k * times))
                yield pa.RecordBatch.from_arrays([distinct.take(pa.array(found)), pairs], ["word", "pairs"])

    beside = texts.select("text").mapInArrow(count, "word binary, pairs array<long>")
    return beside.groupBy("word").agg(F.flatten(F.collect_list("pairs")).alias("pairs"))


def likeliest(beside: np.ndarray, old: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class in which each word, now in class ``old``, makes the text likeliest.

    ``beside`` has a row for each word: how often each class comes before it, then after
    it. All words move at once, so a class counts by its rates without the newcomers;
    what a word would add itself would draw all seldom words to the smallest class. The
    last class of ``table`` is the end mark's, which takes no words.
    """
    weight = 5.0
    common = np.tile(table.sum(0) / max(table.sum(), 1), 2)[:, None]
    sides, size = np.concatenate([table[:, :-1], table[:-1].T]), table.sum(1)[:-1]
    rate = lambda seen, common, size: np.log((seen + weight * common + 1e-9) / (size + weight))
    value = beside @ rate(sides, common, size)
    value[:, size == 0] = -np.inf
    # The old class counts the word already, so it is rated without it.
    word, side = beside.nonzero()
    times, home = beside[word, side], old[word]
    left = size[home] - beside[:, len(table):].sum(1)[word]
    stay = times * rate(sides[side, home] - times, common[side, 0], left)
    value[np.arange(len(old)), old] = np.bincount(word, stay, len(old))
    return value.argmax(1)


def assign(neighbours: DataFrame, unit_class: np.ndarray, table: np.ndarray) -> DataFrame:
    """``word, n, class`` of every word of ``neighbours``, in the class that suits them best."""
    k = len(table)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = pa.array([], pa.binary())
        for batch in batches:
            words, pairs = batch.column("word"), batch.column("pairs")
            old = unit_class[units(words, none)]
            found = pairs.flatten().to_numpy()
            owner = np.repeat(np.arange(len(words)), pc.list_value_length(pairs).to_numpy())
            beside = np.bincount(owner * 2 * k + found % (2 * k), found // (2 * k), len(words) * 2 * k).reshape(-1, 2 * k)
            n, new = beside[:, k:].sum(1).astype("int64"), likeliest(beside, old, table)
            yield pa.RecordBatch.from_arrays([words, pa.array(n), pa.array(new, pa.int32())], ["word", "n", "class"])

    return neighbours.mapInArrow(choose, "word binary, n long, class int")


@dataclass(frozen=True)
class Lexicon:
    """Every word's class and count: ``words`` holds all, ``frequent`` those that are copied to every task."""

    words: DataFrame  # word, n, class, weight: the share of its class that the word has
    frequent: dict[bytes, tuple[int, int, int]]  # word: class, count and weight
    unit_class: np.ndarray
    clustered: pa.Array


@dataclass(frozen=True)
class ClassModel:
    """A trained model: ``words`` holds all words, the other parts are bounded."""

    words: Lexicon
    texts: int
    tokens: int
    types: int
    lexicon: dict[bytes, tuple[int, int]]  # word: unit and count
    unit_class: np.ndarray  # of clustered words, endings and the end mark, then of a unit for each class
    transitions: np.ndarray  # log10 probabilities between classes
    emissions: np.ndarray  # log10 of the total that an emission from each class is divided by


def learn_words(texts: DataFrame) -> Lexicon:
    """The classes of all words of the ``text`` rows, and every word's count."""
    top = count_words(texts).orderBy(F.desc("n"), "word").limit(CLUSTERED).collect()
    clustered = pa.array([bytes(r.word) for r in top], pa.binary())
    bigrams = count_bigrams(texts, clustered)
    unit_class = exchange(bigrams, CLUSTERED)
    member = np.eye(unit_class.max() + 1)[unit_class]
    rest = assign(count_neighbours(texts, clustered, unit_class), unit_class, member.T @ bigrams @ member)
    placed = texts.sparkSession.createDataFrame(
        [(bytes(r.word), r.n, int(unit_class[i]), r.n) for i, r in enumerate(top)], "word binary, n long, class int, weight long")
    # Clustered words are always seen, so only other words get one added.
    words = stage(rest.withColumn("weight", F.col("n") + 1).unionByName(placed), "word-classes")
    # The lowest count at which the words at or above it still fit the lexicon.
    steps = words.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).limit(LEXICON).collect()
    held, least = 0, None
    for step in steps:
        held += step.words
        if held > LEXICON:
            break
        least = step.n
    frequent = words.where(F.col("n") >= least).collect() if least is not None else []
    return Lexicon(words, {bytes(r.word): (r["class"], r.n, r.weight) for r in frequent}, unit_class, clustered)


def train(texts: DataFrame) -> ClassModel:
    """A model of all ``text`` rows; null texts count as empty. Without rows every word is unknown."""
    lexicon = learn_words(texts)
    return fit(lexicon, classify(texts.select(F.lit(None).cast("string").alias("doc_id"), "text"), lexicon))


def fit(lexicon: Lexicon, classified: DataFrame) -> ClassModel:
    """A model from the texts that ``lexicon`` was learned from, once they are classified."""
    words, unit_class = lexicon.words, lexicon.unit_class
    unit = {word: i for i, word in enumerate(lexicon.clustered.to_pylist())}
    table = count_transitions(classified, int(unit_class[END]))
    size, n_tokens, n_types = np.zeros(len(table)), 0, 0
    for r in words.groupBy("class").agg(F.sum("n").alias("n"), F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("words")).collect():
        size[r["class"]] = r.weight
        n_tokens += r.n
        n_types += r.words
    size[unit_class[CLUSTERED:END]] += 1  # room for unknown words
    size[unit_class[END]] = 1
    n_texts = int(table[unit_class[END]].sum())
    # Transitions lean on how common the next class is; a class without words gets nothing.
    share = np.where(size > 0, table.sum(0) + 1, 0)
    share /= share.sum()
    weight = 5.0
    with np.errstate(divide="ignore"):
        transitions = np.log10((table + weight * share) / (table.sum(1, keepdims=True) + weight))
    return ClassModel(
        lexicon, n_texts, n_tokens + n_texts, n_types + (n_texts > 0),
        {word: (unit.get(word, END + 1 + own), n) for word, (own, n, _) in lexicon.frequent.items()},
        np.concatenate([unit_class, np.arange(len(table))]), transitions, np.log10(np.maximum(size, 1)),
    )


CLASSED = """_row long, word binary, at long,
    text struct<doc: string, classes: binary, n_tokens: long, n_known: long, base: double, given: double>"""


def classify(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` of every row with the classes of its ``text``, one byte a token, and what its words add up to.

    ``placed`` corrects ``classes`` for words outside the frequent ones: 256 times the
    place of the token, plus its class. ``base`` and ``given`` sum the log10 of the
    counts plus one and of the weights.
    """
    unit_class, frequent = lexicon.unit_class, lexicon.frequent
    held = pa.array([*frequent, b""], pa.binary())
    # The last entry, for words that are not held, adds nothing.
    entries = np.array([*frequent.values(), (unit_class[END], 0, 1), (0, 0, 1)], dtype="int64")
    none = pa.array([], pa.binary())

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, base, given = entries[:, 1] > 0, np.log10(entries[:, 1] + 1), np.log10(entries[:, 2])
        for batch in batches:
            first = 0
            for ids, distinct, begins in split(batch.column("text")):
                place = pc.fill_null(pc.index_in(distinct, held), -1).to_numpy()
                classes = np.where(place < 0, unit_class[units(distinct, none)], entries[place, 0]).astype("uint8")[ids]
                rows = batch.column("_row").slice(first, len(begins)).to_numpy()
                total = lambda of_entry: pa.array(np.add.reduceat(of_entry[place][ids], begins))
                ends = np.append(begins, len(ids))
                text = pa.StructArray.from_arrays([
                    batch.column("doc").slice(first, len(begins)),
                    pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(ends.astype("int32")), pa.py_buffer(classes)]),
                    pa.array(np.diff(ends)), total(known.astype("int64")), total(base), total(given),
                ], ["doc", "classes", "n_tokens", "n_known", "base", "given"])
                first += len(begins)
                # A key of its own for each text, which no word can equal, carries the sums.
                keys = pa.array([b"\xff%d" % r for r in rows], pa.binary())
                columns = ["_row", "word", "at", "text"]
                yield pa.RecordBatch.from_arrays([pa.array(rows), keys, pa.array(np.full(len(rows), -1)), text], columns)
                rare = np.flatnonzero((place < 0)[ids])
                owner = np.searchsorted(begins, rare, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[owner]), distinct.take(pa.array(ids[rare])), pa.array(rare - begins[owner]), pa.nulls(len(rare), text.type)], columns)

    # Words that every task knows are never looked up here.
    least = min((n for _, n, _ in frequent.values()), default=None)
    rare = lexicon.words.select("word", "n", "class", "weight")
    rare = rare if least is None else rare.where(F.col("n") < least)
    rows = texts.select(F.monotonically_increasing_id().alias("_row"), F.col("doc_id").cast("string").alias("doc"), "text")
    found = rows.mapInArrow(look_up, CLASSED).join(rare, "word", "left").groupBy("_row").agg(
        F.first("text", ignorenulls=True).alias("text"), F.collect_list(F.col("at") * 256 + F.col("class")).alias("placed"),
        F.count("n").alias("n"), F.sum(F.log10(F.col("n") + 1)).alias("base"), F.sum(F.log10("weight")).alias("given"),
    )
    return found.select(
        F.col("text.doc").cast(texts.schema["doc_id"].dataType).alias("doc_id"), "text.classes", "placed", "text.n_tokens",
        (F.col("text.n_known") + F.col("n")).alias("n_known"),
        (F.col("text.base") + F.coalesce("base", F.lit(0.0))).alias("base"),
        (F.col("text.given") + F.coalesce("given", F.lit(0.0))).alias("given"),
    )


def _joined(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All classes of a batch of classified texts in one row, and where each text begins."""
    classes = np.frombuffer(b"".join(batch["classes"]), "uint8").astype("int64")
    begins = np.concatenate([[0], np.cumsum(batch["classes"].map(len))[:-1]]).astype("int64")
    placed = np.concatenate([np.asarray(p, dtype="int64") for p in batch["placed"]])
    classes[placed // 256 + np.repeat(begins, batch["placed"].map(len))] = placed % 256
    return classes, begins


def count_transitions(classified: DataFrame, end: int) -> np.ndarray:
    """How often each class follows each other one in classified texts; ``end`` is the end mark's."""
    k = end + 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(k * k, dtype="int64")
        for batch in batches:
            if len(batch):
                classes, _ = _joined(batch)
                total += np.bincount(np.concatenate([[end], classes[:-1]]) * k + classes, minlength=k * k)
        used = total.nonzero()[0]
        yield pd.DataFrame({"pair": used, "n": total[used]})

    counted = classified.select("classes", "placed").mapInPandas(count, "pair long, n long")
    rows = counted.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(k * k)
    counts[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return counts.reshape(k, k)


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """``doc_id`` of every row with its text's log10 probabilities.

    ``score`` is the model's, ``base_score`` that of single words with one added to
    each count, ``n_tokens`` counts words and the end of the text, ``n_known`` those
    seen in training. A null text counts as empty: it has only its end.
    """
    return rate(classify(docs, model.words), model)


def rate(classified: DataFrame, model: ClassModel) -> DataFrame:
    """The log10 probabilities (see ``score``) of classified texts."""
    transitions, emissions, end = model.transitions, model.emissions, int(model.unit_class[END])
    base_size = float(np.log10(model.tokens + model.types + 1))
    ended, model_texts = float(np.log10(model.texts + 1)), model.texts

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                classes, begins = _joined(batch)
                before = np.concatenate([[end], classes[:-1]])
                moves = np.add.reduceat(transitions[before, classes] - emissions[classes], begins)
                yield pd.DataFrame({
                    "doc": batch["doc"], "n_tokens": batch["n_tokens"], "n_known": batch["n_known"] + (model_texts > 0),
                    "base_score": batch["base"] + ended - batch["n_tokens"] * base_size, "score": batch["given"] + moves})

    rows = classified.withColumn("doc", F.col("doc_id").cast("string")).drop("doc_id")
    rated = rows.mapInPandas(add_up, "doc string, n_tokens long, n_known long, base_score double, score double")
    return rated.select(F.col("doc").cast(classified.schema["doc_id"].dataType).alias("doc_id"), "n_tokens", "n_known", "base_score", "score")


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of all but a held-out seventh of the ids.

    All texts are classified once; the model takes its transitions from the training texts among them.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 7, 2)
    lexicon = learn_words(docs.where(~held_out))
    classified = stage(classify(docs, lexicon), "classified")
    model = fit(lexicon, classified.where(~held_out))
    return rate(classified, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
