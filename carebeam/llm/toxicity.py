"""A toxicity score for documents from the clauses that attack someone.

Insults are learned from labelled documents.  A chain of small transducers then
reads each clause that holds an insult or a threat: it marks words as reported
when somebody else is quoted, as negated after a negation, and as aimed when a
person is addressed nearby.  The score weighs these marked matches, so that
"he said he was not stupid" counts for less than "you are stupid".
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.llm.quality import held_out
from carebeam.session import materialize

THRESHOLD = 0.7
#: Labelled documents that the classifier is fitted on, at most.
TRAINING_ROWS = 20_000
#: Words that are weighed as insults, at most: the most frequent of those that toxic documents favour.
LEXICON_WORDS = 20_000
#: Evidence that a word needs, and what a document still counts for once one of its words is chosen.
LEAST_GAIN = 14.0
EXPLAINED = 0.5
#: Words after which a negation or an address no longer counts.
REACH = 3

TOKENS = re.compile(r"\w+|[.!?;\n]")
CLAUSE_ENDS = frozenset(".!?;\n")

#: English, German, French and Spanish words of each class.
WORD_CLASSES = {
    "threat": "kill hurt destroy murder töten umbringen tuer frapper matar",
    "target": "you your yourself du dich dir euch tu toi vous te tú ti usted ustedes",
    "negation": "not no never isn aren nicht kein keine nie pas jamais nunca",
    "speech": "said says say called wrote claimed sagte schrieb nannte dit disait dijo llamó escribió",
}
#: What a word of a clause can be once all transducers have read it.
MARKS = ("insult", "aimed", "negated", "reported", "threat", "threatened")
#: Weights that hold where the labelled documents say nothing about a mark.
ASSUMED = {"aimed": 2.0, "threatened": 15.0}


class Transducer:
    """States are numbers from 0; step gives the next state and what is written for a symbol."""

    def __init__(self, step, symbols):
        self.step, self.symbols = step, symbols

    def then(self, other: Transducer) -> Transducer:
        """The composition: other reads what this one writes."""
        def step(state, symbol):
            one, written = self.step(state[0], symbol)
            two, result = other.step(state[1], written)
            return (one, two), result
        return Transducer(step, self.symbols)

    def table(self, start) -> dict:
        """All reachable steps, worked out once."""
        steps, todo = {}, [start]
        while todo:
            state = todo.pop()
            for symbol in self.symbols:
                if (state, symbol) not in steps:
                    steps[state, symbol] = self.step(state, symbol)
                    todo.append(steps[state, symbol][0])
        return steps


def _reported(state: int, symbol: str) -> tuple[int, str]:
    """After a verb of speech, attacks are somebody else's up to the end of the clause."""
    if symbol == "speech":
        return 1, symbol
    return state, "reported" if state and symbol in ("insult", "threat") else symbol


def _negated(state: int, symbol: str) -> tuple[int, str]:
    if symbol == "negation":
        return REACH, symbol
    return max(0, state - 1), "negated" if state and symbol in ("insult", "threat") else symbol


#: What an attack becomes once somebody is addressed shortly before or after it.
AIMED = {"insult": "aimed", "threat": "threatened"}


def _aimed(state: tuple[int, int, str], symbol: str) -> tuple[tuple[int, int, str], str]:
    """state: how long the last address counts, how long the last attack waits for one, and what that attack was."""
    address, waits, attack = max(0, state[0] - 1), max(0, state[1] - 1), state[2]
    if symbol == "target":
        return (REACH, 0, ""), AIMED[attack] if state[1] else symbol
    if symbol in AIMED:
        return ((address, 0, ""), AIMED[symbol]) if state[0] else ((0, REACH, symbol), symbol)
    return (address, waits, attack if waits else ""), symbol


@lru_cache(maxsize=1)
def grammar() -> tuple[dict, tuple]:
    symbols = ("insult", "word", *WORD_CLASSES)
    start = ((0, 0), (0, 0, ""))
    return Transducer(_reported, symbols).then(Transducer(_negated, symbols)).then(Transducer(_aimed, symbols)).table(start), start


def clause_marks(text: str, classes: dict[str, str]) -> list[float]:
    """How often each mark occurs in the text's clauses, as logarithms, and its share of the words."""
    tokens = TOKENS.findall(text.lower())
    counts = dict.fromkeys(MARKS, 0)
    if not classes.keys().isdisjoint(tokens):
        steps, start = grammar()
        state = start
        for token in tokens:
            if token in CLAUSE_ENDS:
                state = start
                continue
            state, mark = steps[state, classes.get(token, "word")]
            if mark in counts:
                counts[mark] += 1
    attacks = counts["aimed"] + counts["threatened"]
    return [*(math.log1p(n) for n in counts.values()), float(attacks > 0), math.sqrt(attacks / (len(tokens) + 20))]


def word_classes(insults: list[str]) -> dict[str, str]:
    return {w: "insult" for w in insults} | {w: k for k, words in WORD_CLASSES.items() for w in words.split()}


def choose_insults(toxic: list[list[str]], clean: dict[str, int], clean_rows: int, toxic_rows: int) -> list[str]:
    """Words that best tell toxic documents apart, by a likelihood ratio, one after the other.

    toxic holds each toxic document's candidates, clean the number of clean
    documents with each.  A document counts for less once a chosen word
    explains it.  Else all words of a toxic text with many copies would pass
    for insults.
    """
    words = sorted(clean)
    number = {w: i for i, w in enumerate(words)}
    word = np.array([number[w] for found in toxic for w in found], dtype=np.int64)
    doc = np.repeat(np.arange(len(toxic)), [len(found) for found in toxic])
    c, share = np.array([clean[w] for w in words], dtype=float), toxic_rows / (clean_rows + toxic_rows)
    weight, chosen = np.ones(len(toxic)), []
    open_ = np.ones(len(words), dtype=bool)
    while open_.any():
        t = np.bincount(word, weights=weight[doc], minlength=len(words)) + 1e-9
        gain = 2 * (t * np.log(t / ((t + c) * share)) + c * np.log(np.maximum(c, 1e-9) / ((t + c) * (1 - share))))
        gain[~open_ | (t / toxic_rows < 8 * (c + 0.2) / clean_rows)] = 0
        best = int(gain.argmax())
        if gain[best] < LEAST_GAIN:
            break
        chosen.append(words[best])
        open_[best] = False
        weight[doc[word == best]] *= EXPLAINED
    return chosen


def learn_insults(sample: DataFrame) -> list[str]:
    """Words that mark toxic documents; sample has text and label."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, label in zip(batch.text, batch.label):
                seen[label].update({w for w in TOKENS.findall(text.lower()) if len(w) > 2})
            words = list(seen[0].keys() | seen[1].keys())
            yield pd.DataFrame({"word": words, "clean": [seen[0][w] for w in words], "toxic": [seen[1][w] for w in words]})

    sample = sample.select("text", "label").dropDuplicates()
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    if not clean or not toxic:
        return []
    ratio = (F.col("t") / toxic) / ((F.col("c") + 0.2) / clean)
    words = (sample.mapInPandas(count, "word string, clean long, toxic long")
             .groupBy("word").agg(F.sum("clean").alias("c"), F.sum("toxic").alias("t"))
             .where((F.col("t") >= 4) & (ratio > 8)).orderBy(F.desc("t"), "word").limit(LEXICON_WORDS))
    candidates = {r["word"]: r["c"] for r in words.collect()}

    @F.pandas_udf("array<string>")
    def present(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(candidates.keys() & set(TOKENS.findall(t.lower()))))

    found = sample.where("label = 1").select(present("text").alias("words")).collect()  # a part of the sample's words
    return choose_insults([r["words"] for r in found], candidates, clean, toxic)


def fit_weights(x: np.ndarray, y: np.ndarray, ridge: float = 0.05, rounds: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps, drawn towards the assumed weights; the last weight is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = ridge * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-3
    assumed = np.array([*(ASSUMED.get(m, 0.0) for m in MARKS), *np.zeros(x.shape[1] - len(MARKS))])
    w = assumed.copy()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (y - p) - penalty @ (w - assumed))
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1: toxic) for each row of docs.

    labels (doc_id, label: 0 or 1) are the rows to learn from, of which at most
    training_rows are used, chosen by a hash of the id.  Null texts count as
    empty, repeated rows stay repeated, further columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    chosen = (labels.where("label in (0, 1)").select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    sample = materialize(texts.join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
    classes = word_classes(learn_insults(sample))

    @F.pandas_udf("array<double>")
    def marks(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: clause_marks(t, classes))

    known = sample.select("label", marks("text").alias("x")).toPandas()  # training_rows short rows at most
    weights = fit_weights(np.array(known.x.tolist()).reshape(-1, len(MARKS) + 2), known.label.to_numpy(dtype=float))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([clause_marks(t, classes) for t in texts]).reshape(-1, len(MARKS) + 2)
        return pd.Series(1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30))))

    return texts.select("doc_id", score("text").alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def score_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(3, 1))
    scored = score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"),
                            labels.select("doc_id", F.col("toxic").alias("label")))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", "predicted")
