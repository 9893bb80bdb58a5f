"""Word counts and token tables over a text corpus (``corpus_lines``: file, line number, text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.text import normalize_tokens, tokenize_text
from tidepool.operators.text import word_frequency as count_words
from tidepool.sources.tables import read_table

LINE_KEYS = ("file_name", "line_no")


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, n`` over every corpus line, most frequent first, ties by word; empty words kept."""
    return count_words(corpus(spark, tables_dir).select("value"), "value")


def corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per space-separated token: file, line, 0-based position and the token as split."""
    out = tokenize_text(corpus(spark, tables_dir), "value", keys=LINE_KEYS)
    return out.select(*LINE_KEYS, F.col("pos").cast("int"), "token")


def corpus_tokens_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token reduced to lowercase a-z (empty words kept), with file, line and position."""
    out = normalize_tokens(corpus_tokens(spark, tables_dir), "token", "word")
    return out.select(*LINE_KEYS, "pos", "word")


def corpus_word_frequency_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus file and normalized word: occurrences and the word's share of the file's words.

    Counts are aggregated per (file, word) with map-side combining; file totals are a second small
    aggregate joined back, so no task ever holds a whole file's words.
    """
    from tidepool.operators.text import count_by_key, words

    per_word = count_by_key(words(corpus(spark, tables_dir), "value", keys=["file_name"]), ["file_name", "word"])
    totals = per_word.groupBy("file_name").agg(F.sum("n").alias("_file_words"))
    joined = per_word.join(totals, "file_name")
    return joined.select("file_name", "word", "n", (F.col("n") / F.col("_file_words")).alias("share"))
