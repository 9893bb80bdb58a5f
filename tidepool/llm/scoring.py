"""Scoring texts by a language model that learns from the corpus itself."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import pairwise, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.attention import BLOCKS, WINDOW, AttentionModel, count_windows, cut_texts
from tidepool.llm.batches import append_columns, settle
from tidepool.llm.tokens import text_encoder
from tidepool.session import ship_package

_SAMPLE_DOCS = 6_000
_COMMON_WORDS = 200_000
_OWN_SYMBOLS, _GROUPS = 222, 32
_SYMBOLS = _OWN_SYMBOLS + _GROUPS + 1
_END = _SYMBOLS - 1
_RATE = 0.05
_MERGERS = 64
_TOKENS_AT_ONCE = 1_000_000
_BYTES_AT_ONCE = 4_000_000
_SMOOTHING = 5
_WORD, _SUBWORD, _TOTAL = range(3)


def split_words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, in UTF-8 with A-Z lower-cased."""
    return (text or "").encode().lower().split()


@dataclass(eq=False)
class Words:
    """The words of several texts: each different one once, which of them stands at each place, and where each text's places begin and end."""

    different: list[bytes]
    places: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """The words that ``split_words`` finds in each text."""
        lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        coded = lists.flatten().dictionary_encode()
        different, places = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        edges = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
        if b"" in different:  # beside white space at the ends of a text
            empty = different.index(b"")
            filled = places != empty
            places, edges = places[filled], np.concatenate([[0], np.cumsum(filled)])[edges]
            places = places - (places > empty)
            del different[empty]
        return cls(different, places, edges)

    @property
    def text(self) -> np.ndarray:
        """The text of each place."""
        return np.repeat(np.arange(len(self.edges) - 1), np.diff(self.edges))


def few_at_once(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in slices of a few million bytes, or of one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + _BYTES_AT_ONCE, side="right")))
        yield texts.slice(start, end - start)
        start = end


@lru_cache(maxsize=1)
def _opens_word(rank_file: str) -> np.ndarray:
    """For each subword id, whether it begins with a blank."""
    encoding = text_encoder(rank_file).encoding
    return np.array([encoding.decode_single_token_bytes(i).startswith(b" ") for i in range(encoding.n_vocab)])


def encode_words(words: list[bytes], rank_file: str) -> tuple[np.ndarray, np.ndarray]:
    """The subword ids of all ``words``, each after a blank, and where each word's ids begin.

    Words are encoded together.  Only white space beyond ASCII at the start of a word could be joined
    with what stands before the blank, so such a word begins a text of its own.
    """
    encoding = text_encoder(rank_file).encoding
    cuts = [i for i, word in enumerate(words) if i == 0 or (word[0] > 127 and word.decode()[0].isspace())]
    parts = [encoding.encode_to_numpy(" " + b" ".join(words[start:end]).decode(), disallowed_special=()) for start, end in pairwise([*cuts, len(words)])]
    ids = np.concatenate([np.zeros(0, np.uint32), *parts])
    return ids, np.flatnonzero(_opens_word(rank_file)[ids])


@dataclass(eq=False)
class Vocabulary:
    """Where frequent words are counted.  Which words are held frequent affects speed only, not what is counted."""

    rank_file: str
    words: dict[bytes, int]

    @property
    def end(self) -> int:
        """The id that stands for both ends of a text, one more than the largest subword id."""
        return text_encoder(self.rank_file).encoding.n_vocab

    def read(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of each word, 0 for a rare one; the subword ids of all texts, each between two ends; and where each text's ids begin and end."""
        encoded, starts = encode_words(words.different, self.rank_file)
        encoded, starts = np.append(encoded, self.end).astype(np.min_scalar_type(self.end)), np.append(starts, len(encoded))
        texts = len(words.edges) - 1
        entries = np.full(len(words.places) + 2 * texts, len(starts) - 1)
        entries[np.arange(len(words.places)) + 2 * words.text + 1] = words.places
        taken = np.diff(starts, append=len(encoded))[entries]
        ends = np.concatenate([[0], np.cumsum(taken)])
        at = np.repeat(starts[entries] - ends[:-1], taken)
        at += np.arange(len(at))
        return self.number(words)[words.places], encoded[at], ends[words.edges + 2 * np.arange(texts + 1)]

    def number(self, words: Words) -> np.ndarray:
        """The number of each different word, 0 for a rare one."""
        return np.fromiter(map(self.words.get, words.different, repeat(0)), np.int64, len(words.different))


def group_by_context(contexts: np.ndarray, groups: int, seed: int = 1) -> np.ndarray:
    """A group for each row of counts, by k-means on the rows' directions."""
    roots = np.sqrt(contexts / np.maximum(contexts.sum(axis=1, keepdims=True), 1))
    centres = roots[np.random.default_rng(seed).permutation(len(roots))[:groups]]
    for _ in range(10):
        group = (roots @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, group, roots)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return group


def choose_vocabulary(texts: Iterable[str | None], rank_file: str) -> Vocabulary:
    """Frequent words as a sample of texts shows them."""
    words = Counter(word for text in texts for word in split_words(text))
    return Vocabulary(rank_file, {word: i + 1 for i, (word, _) in enumerate(words.most_common(_COMMON_WORDS))})


def _encode(vocabulary: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The packed ids of each text; and in rows without ids, how often words and ids occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: Vocabulary = vocabulary.value
        counts = {_WORD: np.zeros(len(own.words) + 1, np.int64), _SUBWORD: np.zeros(own.end + 1, np.int64), _TOTAL: np.zeros(2, np.int64)}
        names = ["kind", "key", "n", "ids"]
        for batch in batches:
            for texts in few_at_once(batch.column(0)):
                numbers, ids, edges = own.read(Words.of(texts))
                for kind, found in ((_WORD, numbers), (_SUBWORD, ids)):
                    counts[kind] += np.bincount(found, minlength=len(counts[kind]))
                counts[_TOTAL] += len(numbers), len(texts)
                packed = pa.array([ids[start:end].tobytes() for start, end in pairwise(edges)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.nulls(len(packed), pa.int32()), pa.nulls(len(packed), pa.int32()), pa.nulls(len(packed), pa.int64()), packed], names=names)
        for kind, found in counts.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), kind, np.int32)), pa.array(used.astype(np.int32)), pa.array(found[used]), pa.nulls(len(used), pa.binary())], names=names)

    return run


def _count_following(symbol_of: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = symbol_of.value.astype(np.int64)
        counts = np.zeros(_SYMBOLS * len(symbols), np.int32)
        for batch in batches:
            for packed in batch.column(0):
                ids = np.frombuffer(packed.as_buffer(), np.min_scalar_type(len(symbols) - 1))
                np.add.at(counts, symbols[ids[:-1]] * len(symbols) + ids[1:], np.ones(len(ids) - 1, np.int32))  # of one type, which is faster
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used].astype(np.int64))], names=["key", "n"])

    return run


def count_following(encoded: DataFrame, symbol_of: np.ndarray) -> np.ndarray:
    """How often each id (column) follows each symbol (row) in all ``encoded`` texts."""
    shared = encoded.sparkSession.sparkContext.broadcast(symbol_of)
    found = encoded.mapInArrow(_count_following(shared), "key int, n bigint").groupBy("key").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(_SYMBOLS * len(symbol_of), np.float32)
    counts[found["key"]] = found["n"]
    return counts.reshape(_SYMBOLS, -1)


def choose_symbols(encoded: DataFrame, counts: np.ndarray) -> np.ndarray:
    """The symbol of each id, given how often each occurs in the ``encoded`` texts; the last id is the end.

    The most frequent ids are symbols of their own; the others share ``_GROUPS`` symbols, by what they
    follow anywhere in the texts.
    """
    seen = np.argsort(-counts[:-1], kind="stable")[: np.count_nonzero(counts[:-1])]
    own, others = seen[:_OWN_SYMBOLS], seen[_OWN_SYMBOLS:]
    place = np.full(len(counts), _OWN_SYMBOLS, np.uint8)
    place[own] = np.arange(len(own))
    symbol_of = (np.arange(len(counts)) % _GROUPS + _OWN_SYMBOLS).astype(np.uint8)
    contexts = count_following(encoded, place)[: _OWN_SYMBOLS + 1].T
    if len(others) > _GROUPS:
        symbol_of[others] = group_by_context(contexts[others], _GROUPS) + _OWN_SYMBOLS
    if len(own) == _OWN_SYMBOLS:  # alike ones side by side, as the model predicts blocks of neighbours first
        own = own[np.argsort(group_by_context(contexts[own], BLOCKS), kind="stable")]
    symbol_of[own] = np.arange(len(own))
    symbol_of[-1] = _END
    return symbol_of


def training_windows(texts: Iterable[bytes], symbol_of: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All windows over packed ``texts`` and which of their predictions count, about a million symbols at once."""
    kind, waiting, size = np.dtype(np.min_scalar_type(len(symbol_of) - 1)), [], 0

    def cut() -> tuple[np.ndarray, np.ndarray]:
        edges = np.concatenate([[0], np.cumsum([len(packed) // kind.itemsize for packed in waiting])])
        return cut_texts(symbol_of[np.frombuffer(b"".join(waiting), kind)], edges)[:2]

    for packed in texts:
        waiting.append(packed)
        size += count_windows(len(packed) // kind.itemsize) * WINDOW
        if size > _TOKENS_AT_ONCE:
            yield cut()
            waiting, size = [], 0
    if waiting:
        yield cut()


def _train(model: Broadcast, symbol_of: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        own = replace(model.value, tables={name: table.copy() for name, table in model.value.tables.items()})
        seen = 0
        for windows, counted in training_windows((text for batch in batches for text in batch.column(0).to_pylist()), symbol_of.value):
            own.train(windows, _RATE, seed=task, counted=counted)
            seen += len(windows)
        if seen:
            flat = np.concatenate([table.ravel() for table in own.tables.values()])
            yield pa.RecordBatch.from_arrays([pa.array([task % _MERGERS]), pa.array([seen]), pa.array([flat.tobytes()])], names=["merger", "windows", "tables"])

    return run


def _average(parts: pd.DataFrame) -> pd.DataFrame:
    weights = parts["windows"].to_numpy()
    mean = sum(weight * np.frombuffer(tables, np.float32) for weight, tables in zip(weights, parts["tables"], strict=True)) / weights.sum()
    return pd.DataFrame({"windows": [weights.sum()], "tables": [mean.astype(np.float32).tobytes()]})


def train_attention(model: AttentionModel, encoded: DataFrame, symbol_of: np.ndarray) -> AttentionModel:
    """Train on all windows of the ``encoded`` texts.

    Every task starts from the same tables and makes a pass over its own texts; the results are
    averaged in up to 64 tasks before the driver averages theirs.
    """
    context = encoded.sparkSession.sparkContext
    trained = encoded.mapInArrow(_train(context.broadcast(model), context.broadcast(symbol_of)), "merger bigint, windows bigint, tables binary")
    merged = trained.groupBy("merger").applyInPandas(_average, "windows bigint, tables binary").toPandas()
    if merged.empty:
        return model
    flat, at, tables = np.frombuffer(_average(merged)["tables"][0], np.float32), 0, {}
    for name, table in model.tables.items():
        tables[name] = flat[at : at + table.size].reshape(table.shape).copy()
        at += table.size
    return replace(model, tables=tables)


def _rare_words(vocabulary: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hashes of the words that have no number, counted in each document; and a row without occurrences for the document itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in few_at_once(batch.column(2)):
                row, learned = (batch.column(i).slice(start, len(texts)).to_numpy(zero_copy_only=False) for i in range(2))
                start += len(texts)
                words = Words.of(texts)
                rare = vocabulary.value.number(words) == 0
                hashes = np.zeros(len(rare), np.uint64)
                hashes[rare] = [xxhash.xxh3_64_intdigest(words.different[i]) for i in np.flatnonzero(rare).tolist()]
                found = rare[words.places]
                pairs, counts = np.unique(words.text[found] * len(rare) + words.places[found], return_counts=True)
                text, word = np.divmod(pairs, max(1, len(rare)))
                text = np.concatenate([text, np.arange(len(texts))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([hashes[word].view(np.int64), row])), pa.array(row[text]), pa.array(np.concatenate([counts, np.zeros(len(texts), np.int64)]).astype(np.int32)), pa.array(learned[text])],
                    names=["word", "row", "n", "learned"],
                )

    return run


def _weigh_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each word of a document adds to its sums, given the word's count in the learned texts, and 1 for each learned word once.

    Also what it would add if it stood nowhere else: counted once in a learned document, never in another.
    Equal words are in one partition.  There is a row for each word of a document, however many partitions there are.
    """
    parts = [batch for batch in batches if batch.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts)
    word, row, n, learned = (table[name].to_numpy() for name in ("word", "row", "n", "learned"))
    order = np.argsort(word, kind="stable")
    first = np.flatnonzero(np.diff(word[order], prepend=word[order[0]] - 1))
    sums = np.add.reduceat((n * learned)[order].astype(np.int64), first)
    count = np.empty(len(word), np.int64)
    count[order] = np.repeat(sums, np.diff(first, append=len(word)))
    words = np.zeros(len(word), np.int64)
    words[order[first]] = sums > 0
    added = (n * (count > 0)).astype(np.int64), n * np.log10(count + 0.5), (n == 0).astype(np.int64), words
    alone = n.astype(np.int64) * learned, n * np.log10(learned + 0.5)
    yield pa.RecordBatch.from_arrays([pa.array(values) for values in (row, *added, *alone)], names=["row", "known", "logs", "copies", "words", "alone_known", "alone_logs"])


@dataclass
class CorpusModel:
    """What scoring needs besides the vocabulary: log10 counts of frequent words, the attention model, and how often ids follow symbols.

    An id's share of its symbol is counted after the symbol before it, and smoothed with its share anywhere.
    """

    known: np.ndarray
    word_logs: np.ndarray
    attention: AttentionModel
    symbol_of: np.ndarray
    shares: np.ndarray
    after: np.ndarray
    pairs: np.ndarray

    def share_logs(self, ids: np.ndarray, symbols: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """The log probability of each text's ``ids`` when their ``symbols`` are known (both with the ends)."""
        grouped = np.flatnonzero((symbols[1:] >= _OWN_SYMBOLS) & (symbols[1:] < _END))
        own, before, after = ids[grouped + 1], symbols[grouped], symbols[grouped + 1]
        counts = self.after[before, own] + _SMOOTHING * self.shares[own]
        text = np.searchsorted(edges, grouped + 1, side="right") - 1
        return np.bincount(text, np.log(counts / (self.pairs[before, after] + _SMOOTHING)), len(edges) - 1)


def _score(vocabulary: Broadcast, model: Broadcast) -> Callable[[list], tuple]:
    own, known_words = model.value, vocabulary.value

    def step(texts: list, learned: list) -> tuple:
        made, start = [], 0
        for part in few_at_once(pa.array(texts, pa.string())):
            words = Words.of(part)
            numbers, ids, edges = known_words.read(words)
            known, logs = (np.bincount(words.text, values[numbers], len(part)) for values in (own.known, own.word_logs))
            rare, taught = np.bincount(words.text, numbers == 0, len(part)), np.array(learned[start : start + len(part)], float)
            known, logs, start = known + rare * taught, logs + rare * np.log10(taught + 0.5), start + len(part)
            symbols = own.symbol_of[ids]
            windows, counted, text = cut_texts(symbols, edges)
            read = np.bincount(text, own.attention.log_probabilities(windows, counted).sum(axis=1, dtype=np.float64), len(part))
            made.append((np.diff(words.edges) + 1, known.astype(np.int64), logs, (read + own.share_logs(ids, symbols, edges)) / np.log(10)))
        return tuple(map(np.concatenate, zip(*made, strict=True))) if made else ([], [], [], [])

    return step


def score_texts(docs: DataFrame, learned: Column, rank_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with log10 probabilities of their texts under two models of the rows where ``learned`` is true.

    Tokens are words with A-Z lower-cased and one end.  Adds ``n_tokens``; ``n_known``, how many of
    them the learned rows hold; ``train_tokens``, the number of learned tokens; ``base_score``, by the
    tokens' own smoothed counts; and ``score``, by causal self-attention over symbols for the words'
    subword ids and the end.  Only the most frequent ids have a symbol of their own; the others share
    32, and which of them follows is judged by counts after the symbol before it.

    Every learned text is counted and trains the attention in full.  Frequent words are counted in place.  The rest are shuffled by a 64-bit hash, once per document and word,
    so nothing that grows with the vocabulary is broadcast.  Null texts are empty and have an end
    only; each repeated row is scored, and very long texts are scored window by window.  If nothing is
    learned, all words are unknown.  Columns of ``docs`` named like an added one are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    marked = docs.withColumns({"_learned": F.coalesce(learned, F.lit(False)), "_text": F.col(f"`{text_col}`")}).drop(*added)
    names = [name.lower() for name in marked.columns]
    hashed = [f"`{field.name}`" for field in marked.schema if names.count(field.name.lower()) == 1 and not re.search("map<|variant", field.dataType.simpleString())]
    whole = marked.select(F.struct("*").alias("_whole"), F.xxhash64(*hashed).alias("_row"), "_learned", "_text")
    source = whole.select(F.col("_row").alias("row"), F.col("_learned").alias("learned"), F.col("_text").alias("text"))
    taught = source.where("learned")
    n_taught = taught.count()
    sample = taught.where(F.pmod(F.xxhash64("row"), F.lit(1_000_000)) < 1_000_000 * _SAMPLE_DOCS / max(1, n_taught))
    vocabulary = choose_vocabulary((text for (text,) in sample.select("text").toLocalIterator()), rank_file)
    shared = spark.sparkContext.broadcast(vocabulary)

    learned_texts = settle(taught.select("text").mapInArrow(_encode(shared), "kind int, key int, n bigint, ids binary"))
    counted = learned_texts.where("ids is null").groupBy("kind", "key").agg(F.sum("n").alias("n")).toPandas()
    counts = {kind: np.zeros(size, np.int64) for kind, size in ((_WORD, len(vocabulary.words) + 1), (_SUBWORD, vocabulary.end + 1), (_TOTAL, 2))}
    for kind, found in counted.groupby("kind"):
        counts[kind][found["key"]] = found["n"]
    ends = int(counts[_TOTAL][1])
    train_tokens = int(counts[_TOTAL].sum())

    encoded = learned_texts.where("ids is not null").select("ids")
    symbol_of = choose_symbols(encoded, counts[_SUBWORD])
    after = count_following(encoded, symbol_of)
    pairs = np.stack([np.bincount(symbol_of, row, minlength=_SYMBOLS) for row in after])
    smoothed = counts[_SUBWORD] + 0.5
    shares = smoothed / np.bincount(symbol_of, smoothed, minlength=_SYMBOLS)[symbol_of]
    attention = train_attention(AttentionModel.untrained(pairs), encoded, symbol_of)

    words = counts[_WORD]
    word_logs = np.log10(words + 0.5)
    word_logs[0], known = 0, words > 0
    known[0] = False
    rare = source.select("row", "learned", "text").mapInArrow(_rare_words(shared), "word bigint, row bigint, n int, learned boolean")
    weighed = rare.repartition("word").mapInArrow(_weigh_rare_words, "row bigint, known bigint, logs double, copies bigint, words bigint, alone_known bigint, alone_logs double")
    more = weighed.withColumns({"known": F.col("known") - F.col("alone_known"), "logs": F.col("logs") - F.col("alone_logs")})
    # Scoring takes each rare word to stand nowhere else, so only the others are returned to their documents.
    more = more.withColumn("_row", F.when((F.col("known") != 0) | (F.col("logs") != 0) | (F.col("copies") != 0), F.col("row")))
    rare_sums = settle(more.groupBy("_row").agg(*(F.sum(name).alias(f"_rare_{name}") for name in ("known", "logs", "copies", "words"))))
    distinct = int(known.sum()) + (ends > 0) + (rare_sums.agg(F.sum("_rare_words")).first()[0] or 0)

    model = spark.sparkContext.broadcast(CorpusModel(known, word_logs, attention, symbol_of, shares, after, pairs))
    scored = append_columns(whole, ["_text", "_learned"], "n_tokens bigint, _known bigint, _logs double, score double", lambda: _score(shared, model))
    end_log = float(np.log10(ends + 0.5))
    all_log = float(np.log10(train_tokens + 0.5 * (distinct + 1)))
    return scored.join(rare_sums, "_row").select(
        "_whole.*",
        "n_tokens",
        (F.col("_known") + (F.col("_rare_known") / F.col("_rare_copies")).cast("bigint") + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("_logs") + F.col("_rare_logs") / F.col("_rare_copies") + end_log - F.col("n_tokens") * all_log).alias("base_score"),
        "score",
    ).drop("_learned", "_text")
