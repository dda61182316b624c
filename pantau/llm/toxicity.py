"""Toxicity scores from a weighted finite-state grammar over clauses.

A text is read clause by clause. A lexical transducer turns words into symbols
(insult, threat, target, negation, reported speech), each with a weight; a
second automaton runs over a clause's symbols and discounts what is negated or
reported and raises what is aimed at somebody. Only the clause total counts, so
a quoted or denied insult weighs less than one aimed at the reader.

Insults and their weights are learned from labelled texts, as whole words and as
stems, since insults inflect and form compounds, and so is how much each modifier
counts; the function words are short fixed lists for English, German, French and Spanish.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .samples import in_fold, labelled

INSULT, THREAT, TARGET, NEGATION, REPORT = range(5)

FUNCTION_WORDS = {
    THREAT: "kill hurt destroy shoot stab töten vernichten tuer frapper matar golpear",
    TARGET: "you your yourself u du dich dein ihr euch tu toi vous ton votre tú usted ustedes vosotros",
    NEGATION: "not never no isn't aren't wasn't don't nicht kein keine nie pas jamais aucun nunca jamás",
    REPORT: "said says wrote called quoted sagte schrieb nannte dit écrit dijo escribió llamó",
}
WORDS = {word: symbol for symbol, words in FUNCTION_WORDS.items() for word in words.split()}

# The clause automaton: the factor that a state puts on an insult or threat. States are sets
# of what the clause has shown: a target on either side, negation and reported speech before it.
# A threat verb weighs something only beside a target. These values hold unless labels speak against them.
FACTORS = {THREAT: 0.2, TARGET: 1.5, NEGATION: 0.6, REPORT: 0.6}
STATES = (TARGET, NEGATION, REPORT)

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;\n]")
STEMS = (5, 6, 7, 8)  # lengths of word beginnings that can be learned as stems
END = "$"  # marks a lexicon entry that is a whole word


@dataclass(frozen=True)
class Grammar:
    """Learned insult weights by lower-case word or stem, and the calibration of a text's total weight."""

    insults: dict[str, float]
    intercept: float = -3.0
    slope: float = 6.0
    factors: dict[int, float] = field(default_factory=FACTORS.copy)
    heads: frozenset[str] = field(init=False, repr=False)
    scale: np.ndarray = field(init=False, repr=False)

    def __post_init__(self):
        entries = {*self.insults, *(w + END for w in FUNCTION_WORDS[THREAT].split())}
        object.__setattr__(self, "heads", frozenset(e[: STEMS[0]] for e in entries))
        object.__setattr__(self, "scale", scale(self.factors))

    def insult(self, word: str) -> float:
        """The weight of a word: that of its strongest entry, 0 if it has none."""
        return max(self.insults.get(word + END, 0.0), *(self.insults.get(word[:n], 0.0) for n in STEMS))

    def read_clause(self, words: list[str], parts: np.ndarray) -> None:
        """Add a clause of lower-case words to ``parts``: insult weights by state, then threats by state."""
        state = 0
        found: list[tuple[int, float]] = []
        for word in words:
            if weight := self.insult(word):
                found.append((state, weight))
            elif (symbol := WORDS.get(word)) == THREAT:
                found.append((state + 8, 1.0))
            elif symbol is not None:
                state |= 1 << STATES.index(symbol)
        for place, weight in found:
            if state & 1 or place < 8:
                parts[place | state & 1] += weight

    def parts(self, text: str) -> np.ndarray:
        """The weights of a text's insults and threats, summed by the state that each stands in."""
        text, heads, parts = text.lower(), self.heads, np.zeros(16)
        # Few texts hold a word that begins like an entry, and only their clauses are read.
        hot = {w for w in set(WORD.findall(text)) if (w + END)[: STEMS[0]] in heads and (self.insult(w) or WORDS.get(w) == THREAT)}
        if hot:
            for clause in CLAUSE_END.split(text):
                if not hot.isdisjoint(words := WORD.findall(clause)):
                    self.read_clause(words, parts)
        return parts

    def total(self, text: str) -> float:
        """The summed weight of all matched clauses of a text; 0 for an empty one."""
        return float(self.parts(text) @ self.scale)

    def probability(self, totals: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * np.log1p(totals), -30, 30)))


def scale(factors: dict[int, float]) -> np.ndarray:
    """What each state of the clause automaton multiplies an insult by, then a threat."""
    insults = np.array([math.prod(factors[s] for i, s in enumerate(STATES) if state >> i & 1) for state in range(8)])
    return np.concatenate([insults, insults * factors[THREAT]])


def part_sums(texts: DataFrame, grammar: Grammar) -> DataFrame:
    """Adds ``parts``, the weights in each ``text`` by state (null counts as empty)."""

    @F.pandas_udf("array<double>")
    def parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([grammar.parts(t or "") for t in batch])

    return texts.withColumn("parts", parts("text"))


def fit_line(x: np.ndarray, y: np.ndarray, rounds: int = 30) -> tuple[float, float]:
    """Intercept and slope of a lightly penalised logistic regression on one feature."""
    design, w = np.stack([np.ones_like(x), x], 1), np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (p - y) + 0.1 * w
        w -= np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), slope)
    return float(w[0]), float(w[1])


def fit_factors(parts: np.ndarray, y: np.ndarray, sweeps: int = 3) -> tuple[dict[int, float], float, float]:
    """The clause factors, intercept and slope that make the labels likeliest.

    Each factor in turn takes the best of some multiples of its usual value; one that
    the labels do not speak for stays as it is.
    """

    def loss(factors: dict[int, float]) -> tuple[float, float, float]:
        x = np.log1p(parts @ scale(factors))
        intercept, slope = fit_line(x, y)
        odds = np.clip(intercept + slope * x, -30, 30)
        distance = sum(math.log(factors[s] / FACTORS[s]) ** 2 for s in factors)
        return float((np.log1p(np.exp(odds)) - y * odds).sum() + 0.5 * distance), intercept, slope

    best, factors = loss(FACTORS), FACTORS.copy()
    for _ in range(sweeps):
        before = best[0]
        for symbol in factors:
            for multiple in (0.1, 0.25, 0.5, 0.75, 1.0, 1.5, 2.5, 5.0):
                tried = factors | {symbol: FACTORS[symbol] * multiple}
                if (own := loss(tried))[0] < best[0] - 1e-9:
                    best, factors = own, tried
        if best[0] == before:
            break
    return factors, best[1], best[2]


def fit(sample: DataFrame, min_documents: int = 3) -> Grammar:
    """Learn insult words, clause factors and calibration from ``text, label`` rows (label 1: toxic).

    A word or stem is an insult when its log odds of being in a toxic text stay above
    2 by two standard errors. Copies of a text count once. ``sample`` must be of bounded
    size: its words' strengths and its sums by state are brought to the driver.
    """
    sample = sample.groupBy("text").agg(F.max("label").alias("label"))
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Grammar({})
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    stems = [F.transform("words", lambda w: F.when(F.length(w) >= size, F.substring(w, 1, size))) for size in STEMS]
    whole = F.transform("words", lambda w: F.concat(w, F.lit(END)))
    entries = sample.select("label", words.alias("words")).select(
        "label", F.explode(F.array_distinct(F.array_compact(F.concat(whole, *stems)))).alias("word")
    )
    counts = entries.where(F.col("word") != END).groupBy("word").agg(
        (F.sum("label") + 0.5).alias("t"), (F.sum(1 - F.col("label")) + 0.5).alias("c")
    )
    odds = F.log(F.col("t") / (toxic + 1)) - F.log(F.col("c") / (clean + 1))
    strength = (odds - 2 * F.sqrt(1 / F.col("t") + 1 / F.col("c"))).alias("strength")
    kept = counts.where(F.col("t") > min_documents).select("word", strength).where("strength > 2")
    strengths = {r.word: r.strength for r in kept.orderBy(F.desc("strength"), "word").collect()}
    # A stem earns its place by being a stronger sign than any one word that begins with it.
    covered = {w[:n]: max(strengths[x] for x in strengths if x.endswith(END) and x.startswith(w[:n]))
               for w in strengths if w.endswith(END) for n in STEMS}
    grammar = Grammar({w: x / 4 for w, x in strengths.items() if w.endswith(END) or x > covered.get(w, 0)})
    rows = part_sums(sample, grammar).select("parts", "label").toPandas()
    factors, intercept, slope = fit_factors(np.stack(rows["parts"]), rows["label"].to_numpy(dtype="float64"))
    return Grammar(grammar.insults, intercept, slope, factors)


def score(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``docs`` with ``toxicity``, the probability that a reader calls the text toxic.

    Every text gets a score, empty and null ones that of a text without any
    match. An existing column of that name is replaced.
    """

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(grammar.probability(np.array([grammar.total(t or "") for t in batch], dtype="float64")))

    return docs.withColumn("toxicity", probability("text"))


def train_grammar(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Grammar:
    """A grammar fitted on at most about ``max_rows`` labelled documents outside the held-out fold."""
    training = labels.where(~in_fold("doc_id", 5, 0))
    return fit(labelled(docs, training, F.col("toxic"), max_rows))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``.

    A fifth of the ids is held out from learning, so that accuracy can be measured there.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score(docs, train_grammar(docs, read_table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
