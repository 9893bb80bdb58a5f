"""Drawing documents that resemble a target collection, by importance resampling over hashed words."""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Regex, pre_tokenizers

from tidepool.llm.batches import append_columns, settle
from tidepool.session import ship_package

#: Digits, lower-case letters and everything that is not ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATOR = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
_CHARACTERS_AT_ONCE = 1_000_000
_REMEMBERED = 300_000


def _parts(text: str) -> Iterator[str]:
    """``text`` in parts of about a million characters, cut between words."""
    start = 0
    while start < len(text):
        cut = _SEPARATOR.search(text, start + _CHARACTERS_AT_ONCE) if len(text) - start > _CHARACTERS_AT_ONCE else None
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


class _Buckets(dict):
    """The bucket of each feature, its CRC-32 modulo ``count``; remembers a bounded number of them."""

    def __init__(self, count: int):
        super().__init__()
        self.count = count

    def __missing__(self, feature: str) -> int:
        bucket = zlib.crc32(feature.encode()) % self.count
        if len(self) < _REMEMBERED:
            self[feature] = bucket
        return bucket


class FeatureHasher:
    """Turns a text into its number of words and the buckets of all runs of 1 to ``max_words`` words.

    An untrained splitter returns the words with their offsets.  Joined by single blanks, the words
    lie at offsets of their own, and each run is the text between the offsets of its first and last word.
    """

    def __init__(self, max_words: int, buckets: int):
        self.splitter = pre_tokenizers.Split(Regex(WORD_PATTERN), "removed", invert=True)
        self.max_words, self.buckets = max_words, _Buckets(buckets)
        self.kind = np.min_scalar_type(buckets - 1)

    def hash(self, text: str | None) -> tuple[int, bytes]:
        joined, lengths = [], []
        for part in _parts((text or "").encode().lower().decode()):
            for word, (start, end) in self.splitter.pre_tokenize_str(part):
                joined.append(word)
                lengths.append(end - start)
        words = " ".join(joined)
        ends = np.cumsum(np.array(lengths, np.int64) + 1) - 1
        starts = (ends - lengths).tolist()
        ends = ends.tolist()
        packed = [
            np.fromiter((self.buckets[words[start:end]] for start, end in zip(starts, ends[size - 1 :], strict=False)), self.kind).tobytes()
            for size in range(1, self.max_words + 1)
        ]
        return len(lengths), b"".join(packed)


def hash_features(docs: DataFrame, max_words: int, buckets: int, text_col: str) -> DataFrame:
    """``docs`` with ``n_words`` and ``features``, the buckets of all word runs as packed integers."""

    def make_step() -> Callable[[list], tuple]:
        hasher = FeatureHasher(max_words, buckets)
        return lambda texts: tuple(zip(*map(hasher.hash, texts), strict=True)) or ((), ())

    return append_columns(docs, [text_col], "n_words bigint, features binary", make_step)


def feature_histogram(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in ``features``; every task sends one row for each bucket at most."""
    ship_package(hashed.sparkSession)
    kind = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for features in batch.column(0):
                found += np.bincount(np.frombuffer(features.as_py(), kind), minlength=buckets)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], names=["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for row in hashed.select("features").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in ``target`` than in ``source``, rounded down."""
    over, under = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * over / ((s + 1) * under))) for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def _weigh(gains: np.ndarray) -> Callable[[], Callable[[list], tuple]]:
    kind = np.min_scalar_type(len(gains) - 1)

    def step(all_features: list) -> tuple:
        counts, weights = [], []
        for features in all_features:
            own = gains[np.frombuffer(features, kind)]
            counts.append(len(own))
            weights.append(int(own.sum()) // max(1, len(own)))
        return counts, weights

    return lambda: step


def resample_towards(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, max_words: int = 1, buckets: int = 10_000, seed: int = 2024,
    id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents, likelier the more their words resemble those of ``target``.

    Texts are lower-cased (A-Z only) and cut into words; runs of up to ``max_words`` words are hashed
    into ``buckets``.  A document's ``weight`` is the mean gain of its buckets, see ``bucket_gains``.
    Gumbel noise made from ``seed`` and the id is added to give ``score``, and the highest scores
    are drawn, which is the same as drawing by weight without replacement.

    Returns every row's id, ``n_features``, ``weight``, ``score`` and ``rank``: 1, 2, ... among the
    drawn documents, null for the others.  Documents under ``min_words`` words are never drawn.
    Equal scores are ranked by id, repeated rows each take a rank, and a null id has the noise of an
    empty one.  Null and empty texts have no features and weight 0, as has everything if both tables
    are empty.  Very long texts are cut into words part by part.

    Texts are read once; their buckets are kept in the checkpoint folder.  The driver gets one count
    for each bucket and for each different score, whose number the logarithms bound.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    hashed = settle(hash_features(source, max_words, buckets, "text").select("id", "n_words", "features"))
    wanted = hash_features(target.select(F.col(target_text_col).alias("text")), max_words, buckets, "text")
    gains = bucket_gains(feature_histogram(hashed, buckets), feature_histogram(wanted, buckets))

    drawn_of = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("bigint")
    noise = F.floor(-1000 * F.log(-F.log((drawn_of + 0.5) / 4294967296.0)))
    weighed = append_columns(hashed, ["features"], "n_features bigint, weight bigint", _weigh(gains)).drop("features")
    scored = settle(weighed.withColumn("score", F.col("weight") + noise))

    able = F.col("n_words") >= min_words
    per_score = sorted(((row.score, row.n) for row in scored.where(able).groupBy("score").agg(F.count("*").alias("n")).collect()), reverse=True)
    to_draw = sum(n for _, n in per_score) * percent // 100
    above, before = [], 0
    for score, n in per_score:
        if before >= to_draw:
            break
        above.append((score, before))
        before += n
    least = above[-1][0] if above else None
    high = F.coalesce(able & (F.col("score") >= F.lit(least).cast("bigint")), F.lit(False))
    ranked = (
        scored.where(high)
        .join(F.broadcast(scored.sparkSession.createDataFrame(above, "score bigint, higher bigint")), "score")
        .withColumn("rank", F.col("higher") + F.row_number().over(Window.partitionBy("score").orderBy("id")))
        .withColumn("rank", F.when(F.col("rank") <= to_draw, F.col("rank")))
    )
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).unionByName(scored.where(~high).withColumn("rank", F.lit(None).cast("bigint")).select(*columns))
