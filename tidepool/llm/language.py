"""Language identification for texts that may mix languages."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.batches import append_columns
from tidepool.session import ship_package

UNKNOWN = "und"
_BUCKETS = 1 << 16
_CODES_AT_ONCE = 2_000_000
_EM_STEPS = 12
#: Letters and every byte of a non-ASCII character are parts of words; the rest is blank.
_LETTER_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def ngram_codes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A bucket for every three bytes of the lower-cased words of a text, and where each word's begin."""
    words = (text or "").lower().encode().translate(_LETTER_BYTES).split()
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(np.uint32)
    if not words:
        return np.zeros(0, np.uint16), np.zeros(0, np.int64)
    codes = (data[:-2] | data[1:-1] << 8 | data[2:] << 16) * np.uint32(2654435761) >> 16
    return codes.astype(np.uint16), np.flatnonzero(data[:-2] == 0x20)


@dataclass
class LanguageModel:
    """Log probabilities of n-gram buckets (rows) in each language (columns)."""

    languages: list[str]
    log_likelihood: np.ndarray


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
    waiting: dict[str, list[np.ndarray]] = defaultdict(list)
    size = 0

    def add() -> None:
        for language, codes in waiting.items():
            counts[language] += np.bincount(np.concatenate(codes), minlength=_BUCKETS)
        waiting.clear()

    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            waiting[language].append(ngram_codes(text.as_py())[0])
            size += len(waiting[language][-1])
            if size > _CODES_AT_ONCE:
                add()
                size = 0
    add()
    for language, found in counts.items():
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(found[used])], names=["language", "bucket", "n"])


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the n-grams of all ``docs`` by language; rows without a language teach nothing.

    Each task sums its own counts; what reaches the driver has 65,536 numbers per language at most.
    """
    ship_package(docs.sparkSession)
    labelled = docs.select(F.col(lang_col).alias("language"), F.col(text_col).alias("text")).where("language is not null")
    counts = labelled.mapInArrow(_count_ngrams, "language string, bucket int, n bigint").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["language"].unique())
    table = np.full((_BUCKETS, len(languages)), 0.5)
    table[counts["bucket"], np.searchsorted(languages, counts["language"])] += counts["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def mixture(likelihood: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the languages (columns) in a text and its log likelihood, by expectation-maximisation over words (rows)."""
    most = likelihood.max(axis=1, keepdims=True)
    given = np.exp(likelihood - most)
    shares = np.full(given.shape[1], 1 / given.shape[1])
    for _ in range(_EM_STEPS):
        joint = given * shares
        total = joint.sum(axis=1, keepdims=True)
        shares = (joint / total).mean(axis=0)
    return shares, float(np.log(given @ shares + 1e-300).sum() + most.sum())


def language_shares(text: str | None, model: LanguageModel, penalty: float = 2.0) -> dict[str, float]:
    """The languages a text is written in and their shares, largest first; empty for a text without letters.

    Languages join in the order of their shares among all, as long as each raises the log likelihood
    by over ``penalty`` times the log of the number of words.
    """
    if not model.languages or not any(map(str.isalpha, text or "")):
        return {}
    codes, starts = ngram_codes(text)
    words = np.add.reduceat(model.log_likelihood[codes], starts, axis=0).astype(np.float64)
    order = np.argsort(-mixture(words)[0], kind="stable")
    shares, reached = np.ones(1), words[:, order[0]].sum()
    for size in range(2, len(order) + 1):
        more, likelihood = mixture(words[:, order[:size]])
        if likelihood - reached <= penalty * np.log(len(words) + 1):
            break
        shares, reached = more, likelihood
    return {model.languages[order[i]]: float(shares[i]) for i in np.argsort(-shares, kind="stable")}


def _identify(model: Broadcast, penalty: float) -> Callable[[list], tuple]:
    def step(texts: list) -> tuple:
        found = [language_shares(text, model.value, penalty) for text in texts]
        return found, [next(iter(shares), UNKNOWN) for shares in found], [next(iter(shares.values()), 0.0) for shares in found]

    return step


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 2.0, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_shares`` (a map), the main language ``lang_pred`` and its share ``score``.

    Null texts and texts without a letter get ``und``, no shares and score 0.  Columns of ``docs``
    named like an added one are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return append_columns(docs, [text_col], "lang_shares map<string,double>, lang_pred string, score double", lambda: _identify(shared, penalty))
