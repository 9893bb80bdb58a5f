"""A convolutional classifier of toxic texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.batches import append_columns, settle

TOXIC_FROM = 0.7
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMS = 12
_WORDS, _BEGINNINGS, _BEGINNING_BYTES = 1 << 15, 1 << 13, 4
_PADDING = _WORDS + _BEGINNINGS
_WORDS_AT_ONCE = 65_536
_TURNS, _PASSES, _RATE = 2, 3, 0.05
_PIECE = 16_384
#: Thresholds are set to this part of a logit.
_LOGIT_STEPS = 256
#: A language needs so many toxic texts to have a threshold of its own.
_OWN_THRESHOLD_FROM = 10
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def word_codes(text: str | None) -> np.ndarray:
    """Two embedding rows for each word: a hash of the word and one of its beginning, which inflected forms share."""
    words = (text or "").lower().encode().translate(_WORD_BYTES).split()
    codes = np.empty((len(words), 2), np.int64)
    codes[:, 0] = np.fromiter(map(crc32, words), np.int64, len(words)) % _WORDS
    codes[:, 1] = np.fromiter((crc32(word[:_BEGINNING_BYTES]) for word in words), np.int64, len(words)) % _BEGINNINGS + _WORDS
    missing = max(WIDTHS) - len(codes)
    return np.concatenate((codes, np.full((missing, 2), _PADDING))) if missing > 0 else codes


def pack_codes(codes: np.ndarray) -> bytes:
    return codes.astype("<u2").tobytes()


def unpack_codes(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, "<u2").reshape(-1, 2).astype(np.int32)


class ConvolutionalNet:
    """Hashed word embeddings, filters over one to three words, max pooling and a logistic output."""

    def __init__(self, seed: int = 11):
        random = np.random.default_rng(seed)
        self.embeddings = random.normal(0, 0.05, (_PADDING + 1, DIMS))
        self.embeddings[_PADDING] = 0
        self.filters = {width: random.normal(0, 0.2, (width, DIMS, FILTERS)) for width in WIDTHS}
        self.output = random.normal(0, 0.1, len(WIDTHS) * FILTERS)
        self.bias = np.zeros(1)

    def start_from_counts(self, seen: np.ndarray, texts: np.ndarray) -> None:
        """Let the first dimension begin as the log odds of a word in toxic texts, which the first filters read.

        ``seen`` holds how many of the other and of the toxic ``texts`` have each embedding row.
        """
        odds = np.log((seen[1] + 1) / (texts[1] + 2)) - np.log((seen[0] + 1) / (texts[0] + 2))
        self.embeddings[:_PADDING, 0] = odds[:_PADDING] / 2
        for i, width in enumerate(WIDTHS):
            self.filters[width][0, 0, 0] = 1
            self.output[i * FILTERS] = 1

    def parameters(self) -> np.ndarray:
        """All that is trained, as one vector."""
        return np.concatenate([part.ravel() for part in (self.embeddings, *self.filters.values(), self.output, self.bias)])

    def move(self, change: np.ndarray) -> None:
        """Add ``change``, a vector like ``parameters``."""
        at = 0
        for part in (self.embeddings, *self.filters.values(), self.output, self.bias):
            part += change[at : at + part.size].reshape(part.shape)
            at += part.size

    def fresh_squares(self) -> dict:
        """What ``train`` keeps of earlier steps, before any."""
        return {"e": np.full(len(self.embeddings), 1e-2), "o": np.full(len(self.output), 1e-2), **{width: np.full(f.shape, 1e-2) for width, f in self.filters.items()}}

    def train(self, examples: list[np.ndarray], labels: np.ndarray, squares: dict, random: np.random.Generator) -> None:
        """Stochastic gradient steps with rates that fall for each parameter as it is changed."""
        for _ in range(_PASSES):
            for i in random.permutation(len(examples)):
                codes = examples[i].astype(np.int64)
                words = self.embeddings[codes[:, 0]] + self.embeddings[codes[:, 1]]
                pooled, places = [], []
                for width, weights in self.filters.items():
                    sums = sum(words[j : len(words) - width + 1 + j] @ weights[j] for j in range(width))
                    places.append(sums.argmax(axis=0))
                    pooled.append(sums[places[-1], np.arange(FILTERS)])
                features = np.maximum(np.concatenate(pooled), 0)
                error = 1 / (1 + np.exp(-np.clip(features @ self.output + self.bias[0], -30, 30))) - labels[i]
                back = np.where(features > 0, error * self.output, 0).reshape(len(WIDTHS), FILTERS)
                step = error * features
                squares["o"] += step**2
                self.output -= _RATE * step / np.sqrt(squares["o"])
                self.bias -= _RATE * error / 10
                for (width, weights), place, slope in zip(self.filters.items(), places, back, strict=True):
                    at = place[:, None] + np.arange(width)
                    to_words = np.einsum("f,jdf->fjd", slope, weights)
                    step = np.einsum("f,fjd->jdf", slope, words[at])
                    squares[width] += step**2
                    weights -= _RATE * step / np.sqrt(squares[width])
                    for rows in codes[at].reshape(-1, 2).T:
                        change = to_words.reshape(-1, DIMS)
                        np.add.at(squares["e"], rows, (change**2).mean(axis=1))
                        np.add.at(self.embeddings, rows, -_RATE * change / np.sqrt(squares["e"][rows])[:, None])
                    self.embeddings[_PADDING] = 0

    def tables(self) -> np.ndarray:
        """What each embedding row adds to every filter at each of its places, so that scoring only looks up and adds."""
        return np.concatenate([self.embeddings @ weights[j] for weights in self.filters.values() for j in range(len(weights))], axis=1).astype(np.float32)


def logit_of(codes: np.ndarray, tables: np.ndarray, output: np.ndarray, bias: float) -> float:
    """The net's output for one text, read in parts so that memory stays bounded."""
    best = np.zeros(len(output), np.float32)
    overlap = max(WIDTHS) - 1
    for at in range(0, max(1, len(codes) - overlap), _WORDS_AT_ONCE):
        part = codes[at : at + _WORDS_AT_ONCE + overlap]
        added = tables[part[:, 0]] + tables[part[:, 1]]
        column = 0
        for i, width in enumerate(WIDTHS):
            sums = sum(added[j : len(part) - width + 1 + j, column + j * FILTERS : column + (j + 1) * FILTERS] for j in range(width))
            own = slice(i * FILTERS, (i + 1) * FILTERS)
            best[own] = np.maximum(best[own], sums.max(axis=0))
            column += width * FILTERS
    return float(best @ output + bias)


@dataclass
class ToxicityModel:
    """A trained net, word statistics that tell languages apart, and each language's threshold."""

    tables: np.ndarray
    output: np.ndarray
    bias: float
    languages: np.ndarray
    thresholds: np.ndarray

    def language_of(self, codes: np.ndarray) -> int:
        """The place of the language whose word beginnings fit a text best."""
        return int(self.languages[codes[:, 1]].sum(axis=0).argmax())

    def score(self, codes: np.ndarray) -> float:
        """The probability that a text is toxic, moved so that its language's threshold lies at 0.7."""
        above = logit_of(codes, self.tables, self.output, self.bias) - self.thresholds[self.language_of(codes)]
        return float(1 / (1 + np.exp(-np.clip(above + np.log(TOXIC_FROM / (1 - TOXIC_FROM)), -500, 500))))


def best_threshold(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The middle of the gap between two logits that parts the labels with the best F1."""
    order = np.argsort(-logits, kind="stable")
    logits, labels, weights = logits[order], labels[order], weights[order]
    hits, taken = np.cumsum(weights * labels), np.cumsum(weights)
    quality = 2 * hits / (taken + (weights * labels).sum())
    last = np.append(logits[1:] < logits[:-1], True)
    cut = int(np.where(last, quality, -1).argmax())
    return float(logits[cut] - 1 if cut + 1 == len(logits) else (logits[cut] + logits[cut + 1]) / 2)


def _examples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], np.ndarray, list]]:
    """The word codes, labels and languages of each batch of coded texts."""
    for batch in batches:
        if batch.num_rows:
            labels, languages, codes = (batch.column(name).to_pylist() for name in ("label", "language", "codes"))
            yield [unpack_codes(packed) for packed in codes], np.array(labels, np.float64), languages


def _add_up(parts: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(packed) for packed in parts["packed"])
    return pd.DataFrame({"name": parts["name"].iloc[:1], "at": parts["at"].iloc[:1], "packed": [total.tobytes()]})


def add_over_tasks(coded: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """The arrays that ``count`` makes of each task's batches, added up by name.

    They travel in pieces that are added up apart, so that no task and not the driver holds the arrays of all tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, values in count(batches).items():
            for at in range(0, len(values), _PIECE):
                yield pa.RecordBatch.from_pydict({"name": [name], "at": [at], "packed": [values[at : at + _PIECE].astype(np.float64).tobytes()]})

    schema = "name string, at bigint, packed binary"
    found = coded.mapInArrow(run, schema).groupBy("name", "at").applyInPandas(_add_up, schema).toPandas().sort_values("at")
    return {name: np.frombuffer(b"".join(own["packed"])) for name, own in found.groupby("name")}


def _count_words(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
    """For each label, the texts with each embedding row and, last, all texts; for each language, its words' beginnings."""
    totals: dict[str, np.ndarray] = {}
    for examples, labels, languages in _examples(batches):
        for codes, label, language in zip(examples, labels, languages, strict=True):
            texts = totals.setdefault(f"label {int(label)}", np.zeros(_PADDING + 2))
            texts[np.unique(codes)] += 1
            texts[-1] += 1
            if language is not None:
                own = totals.setdefault(f"language {language}", np.zeros(_BEGINNINGS + 1))
                own += np.bincount(codes[:, 1] - _WORDS, minlength=len(own))
    return totals


def _train(net: Broadcast, turn: int) -> Callable[[Iterator[pa.RecordBatch]], dict[str, np.ndarray]]:
    """Train on a task's texts; gives how far each parameter moved, and the texts of tasks that moved it at all."""

    def run(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        own, squares, n = deepcopy(net.value), net.value.fresh_squares(), 0
        random = np.random.default_rng((turn, TaskContext.get().partitionId()))
        for examples, labels, _ in _examples(batches):
            own.train(examples, labels, squares, random)
            n += len(examples)
        moved = (own.parameters() - net.value.parameters()).astype(np.float32)
        return {"moved": n * moved, "texts": n * (moved != 0)} if n else {}

    return run


def _judge(model: Broadcast) -> Callable[[list], tuple]:
    def step(texts: list) -> tuple:
        own, codes = model.value, [unpack_codes(packed) for packed in texts]
        logits = [logit_of(text, own.tables, own.output, own.bias) for text in codes]
        return [own.language_of(text) for text in codes], [round(logit * _LOGIT_STEPS) for logit in logits]

    return step


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", label_col: str = "toxic") -> ToxicityModel:
    """Train on all labelled rows of ``docs``.

    Three quarters of them, by a hash of their id, train the net; all others set the thresholds.  Tasks
    train on their own texts from the same net, and what they changed is averaged, in several turns.
    ``lang_col`` only tells which training texts belong to a language; a scored text's language is
    judged by its words.  Without labelled rows of both kinds, no text is held toxic.
    """
    spark = docs.sparkSession
    known = labels.select(F.col(id_col).alias("labelled"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1) and labelled is not null").distinct()
    rows = docs.select(F.col(id_col).alias("labelled"), F.col(text_col).alias("text"), F.col(lang_col).alias("language"))
    # Merged, as labels grow with the texts and their small files would make Spark broadcast them.
    labelled = rows.join(known.hint("merge"), "labelled").withColumn("held", F.pmod(F.xxhash64("labelled"), F.lit(4)) == 3)
    coded = settle(append_columns(labelled, ["text"], "codes binary", lambda: lambda texts: ([pack_codes(word_codes(text)) for text in texts],)).drop("labelled", "text"))
    if coded.select("label").distinct().count() < 2:
        return ToxicityModel(np.zeros((_PADDING + 1, sum(WIDTHS) * FILTERS), np.float32), np.zeros(len(WIDTHS) * FILTERS), 0.0, np.zeros((_PADDING + 1, 1), np.float32), np.array([20.0]))

    taught = coded.where("not held")
    counts = add_over_tasks(taught, _count_words)
    seen = np.stack([counts.get(f"label {label}", np.zeros(_PADDING + 2)) for label in (0, 1)])
    net = ConvolutionalNet()
    net.start_from_counts(seen[:, :-1], seen[:, -1])
    for turn in range(_TURNS):
        found = add_over_tasks(taught, _train(spark.sparkContext.broadcast(net), turn))
        if found:
            net.move(found["moved"] / np.maximum(found["texts"], 1))

    names = sorted(name for name in counts if name.startswith("language "))
    beginnings = np.full((_PADDING + 1, max(1, len(names))), 0.1)
    for i, name in enumerate(names):
        beginnings[_WORDS:, i] += counts[name]
    languages = np.log(beginnings / beginnings.sum(axis=0)).astype(np.float32)

    model = ToxicityModel(net.tables(), net.output, float(net.bias[0]), languages, np.zeros(languages.shape[1]))
    shared = spark.sparkContext.broadcast(model)
    judged = append_columns(coded, ["codes"], "judged int, logit bigint", lambda: _judge(shared))
    groups = judged.groupBy("held", "judged", "logit", "label").count().toPandas()
    if (groups["held"] & (groups["label"] == 1)).any():
        groups = groups[groups["held"]]

    def threshold(own: pd.DataFrame) -> float:
        return best_threshold(own["logit"].to_numpy() / _LOGIT_STEPS, own["label"].to_numpy(np.float64), own["count"].to_numpy(np.float64))

    thresholds = np.full(languages.shape[1], threshold(groups))
    for i, own in groups.groupby("judged"):
        if (own["label"] * own["count"]).sum() >= _OWN_THRESHOLD_FROM:
            thresholds[i] = threshold(own)
    return replace(model, thresholds=thresholds)


def _score(model: Broadcast) -> Callable[[list], tuple]:
    def step(texts: list) -> tuple:
        scores = [model.value.score(word_codes(text)) for text in texts]
        return scores, [int(score >= TOXIC_FROM) for score in scores]

    return step


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, and ``predicted``, 1 from a score of 0.7 on.

    Whole texts are read, and nothing but the text.  A null text is scored as an empty one.  Columns
    of ``docs`` named like an added one are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return append_columns(docs, [text_col], "score double, predicted int", lambda: _score(shared))
