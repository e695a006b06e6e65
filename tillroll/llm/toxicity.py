"""Toxicity scores of documents from a small recurrent network.

A document is cut into overlapping windows of words.  A word enters the network by how much more
often it occurs in toxic than in clean documents, and by the same of the character sequences in
it, so that unseen forms of known insults are recognised.  A gated recurrent layer reads each window in both directions, attention
weighs its positions, and a logistic unit scores it; the document's score is that of its worst
window, so one insult in a long text is enough.

The network is trained in NumPy on a sample of labelled documents of bounded size: of each
document its worst window so far is taught the document's label.  A document's own words are
taken off the frequencies while it is learned, so that rare words teach nothing.

Null and empty texts are scored as a window without words.  Repeated rows get equal scores, and
other columns are not read.  Without labels of both kinds every score is 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import table_path

WORD = re.compile(r"\w+")
PART = 40  # characters of a long word that are read as one
WINDOW, STEP = 24, 20  # words in a window, and from one window to the next
HIDDEN = 6
INPUTS = 4  # numbers by which a word enters
SAMPLE = 2000  # labelled documents of each kind to learn from
LONGEST = 20_000  # characters of the longest text to learn from
EPOCHS = 12
CHOOSE = (0, 2, 6)  # epochs that look for each document's worst window
RATE = 0.02
CHARACTERS = 4  # length of a character sequence, word ends included
REMEMBERED = 200_000  # words of which a worker keeps the input
BATCH = 4096  # windows scored at once


def words_of(text: str) -> list[str]:
    """The words of a text in lower case; long ones, as in scripts without spaces, in overlapping parts."""
    words = WORD.findall(text.lower())
    if max(map(len, words), default=0) <= PART:
        return words
    return [w[i:i + PART] for w in words for i in range(0, max(1, len(w) - PART // 2), PART // 2)]


def sequences(word: str) -> list[str]:
    marked = f"<{word}>"
    return [marked[i:i + CHARACTERS] for i in range(max(1, len(marked) - CHARACTERS + 1))]


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first word and number of words of each window over joined texts."""
    count = np.maximum(1, -(-(lengths - (WINDOW - STEP)) // STEP))
    doc = np.repeat(np.arange(len(lengths)), count)
    nth = np.arange(len(doc)) - np.repeat(count.cumsum() - count, count)
    start = np.repeat(lengths.cumsum() - lengths, count) + nth * STEP
    return doc, start, np.clip(np.repeat(lengths, count) - nth * STEP, 0, WINDOW)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Two gated recurrent layers with attention; ``p`` holds the weights by name."""

    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        self.p = {"v": random.normal(0, 0.3, 2 * HIDDEN), "o": random.normal(0, 0.5, 2 * HIDDEN),
                  "c": np.full(1, -1.0)}
        for way in "fb":
            self.p |= {f"W{way}": random.normal(0, 0.4, (INPUTS, 3 * HIDDEN)),
                       f"U{way}": random.normal(0, 0.3, (HIDDEN, 3 * HIDDEN)),
                       f"B{way}": np.zeros(3 * HIDDEN)}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def read(self, way: str, inputs: np.ndarray, there: np.ndarray, keep: list | None) -> np.ndarray:
        """States after each position; ``inputs`` (position, window, 3 * HIDDEN) are projected."""
        u, n = self.p[f"U{way}"], HIDDEN
        state = np.zeros((inputs.shape[1], n), np.float32)
        out = np.empty((len(inputs), len(state), n), np.float32)
        for t in range(len(inputs)) if way == "f" else reversed(range(len(inputs))):
            past = state @ u
            gates = sigmoid(inputs[t, :, :2 * n] + past[:, :2 * n])
            new = np.tanh(inputs[t, :, 2 * n:] + gates[:, n:] * past[:, 2 * n:])
            move = gates[:, :n] * there[t][:, None]
            if keep is not None:
                keep.append((t, state, past, gates, new))
            state = state + move * (new - state)
            out[t] = state
        return out

    def forward(self, fwd: np.ndarray, bwd: np.ndarray, there: np.ndarray,
                keep: dict | None = None) -> np.ndarray:
        """Logit of each window."""
        kept = ([], []) if keep is not None else (None, None)
        states = np.concatenate([self.read("f", fwd, there, kept[0]),
                                 self.read("b", bwd, there, kept[1])], axis=2)
        weight = np.exp(np.clip(states @ self.p["v"], -20, 20)) * there + 1e-9
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if keep is not None:
            keep |= {"kept": kept, "states": states, "weight": weight, "pooled": pooled}
        return pooled @ self.p["o"] + self.p["c"]

    def gradients(self, inputs: np.ndarray, there: np.ndarray,
                  labels: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted cross-entropy."""
        p, keep, n = self.p, {}, HIDDEN
        logits = self.forward(inputs @ p["Wf"] + p["Bf"], inputs @ p["Wb"] + p["Bb"], there, keep)
        out = ((sigmoid(logits) - labels) * weights).astype(np.float32)
        g = {"o": keep["pooled"].T @ out, "c": out.sum(keepdims=True)}
        states, weight = keep["states"], keep["weight"]
        pooled = out[:, None] * p["o"]
        on_weight = np.einsum("bh,tbh->tb", pooled, states)
        on_score = weight * (on_weight - (weight * on_weight).sum(axis=0))
        g["v"] = np.einsum("tb,tbh->h", on_score, states)
        on_states = weight[:, :, None] * pooled + on_score[:, :, None] * p["v"]
        for way, kept, part in (("f", keep["kept"][0], slice(0, n)), ("b", keep["kept"][1], slice(n, None))):
            u, w = p[f"U{way}"], p[f"W{way}"]
            g |= {f"U{way}": np.zeros_like(u), f"W{way}": np.zeros_like(w), f"B{way}": np.zeros(3 * n, np.float32)}
            carried = np.zeros((inputs.shape[1], n), np.float32)
            for t, state, past, gates, new in reversed(kept):
                total = carried + on_states[t, :, part]
                z, r, here = gates[:, :n], gates[:, n:], there[t][:, None]
                on_new = total * z * here * (1 - new ** 2)
                on_z = total * (new - state) * here * z * (1 - z)
                on_r = on_new * past[:, 2 * n:] * r * (1 - r)
                on_past = np.concatenate([on_z, on_r, on_new * r], axis=1)
                on_in = np.concatenate([on_z, on_r, on_new], axis=1)
                g[f"U{way}"] += state.T @ on_past
                g[f"W{way}"] += inputs[t].T @ on_in
                g[f"B{way}"] += on_in.sum(axis=0)
                carried = total * (1 - z * here) + on_past @ u.T
        return g


class Frequencies:
    """How often words, or character sequences, occur in toxic and in clean documents."""

    def __init__(self, texts: Iterator[set[str]], labels: np.ndarray):
        self.sizes = [int((labels == 0).sum()), int((labels == 1).sum())]
        toxic, clean = Counter(), Counter()
        for own, label in zip(texts, labels):
            (toxic if label else clean).update(own)
        self.counts = {s: (clean[s], n) for s, n in toxic.items()}
        self.known = {s: x for s in self.counts if (x := self.lift(s)) > 0}

    def lift(self, s: str, less: int | None = None) -> float:
        """Log ratio of both frequencies, less for rare ones; without one document of kind ``less``."""
        clean, toxic = self.counts.get(s, (0, 0))
        clean, toxic = clean - (less == 0), toxic - (less == 1)
        if toxic <= 0:
            return 0.0
        ratio = (toxic + 0.1) * (self.sizes[0] + 1) / (self.sizes[1] + 1) / (max(clean, 0) + 0.7)
        return max(0.0, math.log(ratio)) * toxic / (toxic + 3)


class Scorer:
    """Frequencies of words and character sequences with the network that reads them."""

    def __init__(self):
        self.network = Network()
        self.trained = False
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.inputs = np.zeros((1024, INPUTS), np.float32)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("index", "inputs")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state
        self.forget()

    def vector(self, word: str, less: int | None = None) -> tuple[float, ...]:
        if less is None:
            own = self.words.known.get(word, 0.0)
            known = self.parts.known
            parts = [known[s] if s in known else 0.0 for s in sequences(word)]
        else:
            own = self.words.lift(word, less)
            parts = [self.parts.lift(s, less) for s in sequences(word)]
        return own, max(parts), sum(parts) / len(parts), 1.0

    def fit(self, texts: list[str], labels: np.ndarray) -> Scorer:
        """Learn from texts and their labels (0 or 1)."""
        if len(set(labels.tolist())) < 2:
            return self
        random = np.random.default_rng(3)
        cut = [words_of(t) for t in texts]
        self.words = Frequencies((set(w) for w in cut), labels)
        self.parts = Frequencies(
            ({s for w in set(own) for s in sequences(w)} for own in cut), labels)
        met = dict.fromkeys((w, label) for own, label in zip(cut, labels.tolist()) for w in own)
        place = {word: i for i, word in enumerate(met)}
        table = np.array([self.vector(*word) for word in met] + [(0.0,) * INPUTS], np.float32)
        flat = np.array([place[w, label] for own, label in zip(cut, labels.tolist()) for w in own]
                        + [len(met)])
        doc, start, size = windows(np.array([len(own) for own in cut]))
        share = labels.mean()
        balance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.network.p.items()}
        steps = 0
        for epoch in range(EPOCHS):
            if epoch in CHOOSE:
                logits = self.logits(table, flat, start, size) if epoch else np.where(
                    np.arange(WINDOW) < size[:, None],
                    table[:, :2].sum(axis=1)[flat[self.at(start, len(flat)).T]], -1).max(axis=1)
                order = np.lexsort((-logits, doc))
                worst = order[np.unique(doc[order], return_index=True)[1]]
            mixed = random.permutation(len(worst))
            for at in range(0, len(mixed), 128):
                own = mixed[at:at + 128]
                chosen = worst[own]
                there = (np.arange(WINDOW)[:, None] < size[chosen]).astype(np.float32)
                grads = self.network.gradients(table[flat[self.at(start[chosen], len(flat))]], there,
                                               labels[own], balance[own] / len(own))
                steps += 1
                for k, g in grads.items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    step = (m / (1 - 0.9 ** steps)) / (np.sqrt(v / (1 - 0.999 ** steps)) + 1e-8)
                    self.network.p[k] -= (RATE * step).astype(np.float32)
        self.trained = True
        return self

    @staticmethod
    def at(start: np.ndarray, end: int) -> np.ndarray:
        """Places of the words of windows, by position and window."""
        return np.minimum(start + np.arange(WINDOW)[:, None], end - 1)

    def logits(self, table: np.ndarray, flat: np.ndarray, start: np.ndarray,
               size: np.ndarray) -> np.ndarray:
        """Logit of each window; ``table`` has the input of each word, ``flat`` the words."""
        p, out = self.network.p, []
        for i in range(0, len(start), BATCH):
            inputs = table[flat[self.at(start[i:i + BATCH], len(flat))]]
            there = (np.arange(WINDOW)[:, None] < size[i:i + BATCH]).astype(np.float32)
            out.append(self.network.forward(inputs @ p["Wf"] + p["Bf"], inputs @ p["Wb"] + p["Bb"],
                                            there))
        return np.concatenate(out)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The highest window score of each text."""
        if not self.trained or not len(texts):
            return np.zeros(len(texts))
        flat, lengths = [], []
        for text in texts:
            words = words_of(text or "")
            for w in set(words).difference(self.index):
                i = self.index[w] = len(self.index) + 1
                if i >= len(self.inputs):
                    self.inputs = np.concatenate([self.inputs, np.zeros_like(self.inputs)])
                self.inputs[i] = self.vector(w)
            flat += map(self.index.__getitem__, words)
            lengths.append(len(words))
        doc, start, size = windows(np.array(lengths))
        while len(self.index) > REMEMBERED:  # the first words met, mostly frequent ones, stay
            self.index.popitem()
        best = np.full(len(texts), -np.inf)
        np.maximum.at(best, doc, self.logits(self.inputs, np.array(flat + [0]), start, size))
        return sigmoid(best)


def score(docs: DataFrame, scorer: Scorer, text_column: str = "text", name: str = "score") -> DataFrame:
    """Add the toxicity of ``text_column``, from 0 to 1, as column ``name``."""
    sent = docs.sparkSession.sparkContext.broadcast(scorer)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        own = texts.tolist()
        return pd.Series(np.concatenate([sent.value.scores(own[i:i + 500])
                                         for i in range(0, len(own), 500)] or [[]]), dtype=float)

    return docs.withColumn(name, of(F.col(f"`{text_column}`")))


def learn(docs: DataFrame, labels: DataFrame) -> Scorer:
    """Train on labelled documents that are not held out for testing.

    At most SAMPLE documents of each kind are taken, of up to LONGEST characters each.
    """
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    chosen = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(SAMPLE) for kind in (0, 1)]
    sample = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .where(F.length("text") <= LONGEST)
              .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")  # 2 * SAMPLE rows at most
              .select("text", "toxic").toPandas().sort_values(["text", "toxic"]))
    return Scorer().fit(sample["text"].tolist(), sample["toxic"].to_numpy(dtype=int))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of them, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxic_documents(spark: SparkSession, tables_dir: str, least: float = 0.7) -> DataFrame:
    """Toxicity of every document, and whether it reaches ``least``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return (score(docs, learn(docs, labels))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= least).cast("int").alias("predicted")))
