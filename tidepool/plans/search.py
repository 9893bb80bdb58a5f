"""A word index over current review bodies, to find reviews by words or phrases without reading their text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import split_words
from tidepool.plans.reviews import current
from tidepool.session import work_dir


def word_positions(words: Column) -> Column:
    """The distinct words of an array, but for the empty one, each with its ascending ``positions``.

    Words are sorted within the array, so that equal ones are neighbours and a long text costs little more per word.
    """

    def cut(placed: Column, starts: Column) -> Column:
        def entry(start: Column, i: Column) -> Column:
            end = F.coalesce(F.get(starts, i + 1), F.size(placed))
            return F.struct(F.get(placed, start)["word"].alias("word"), F.slice(placed, start + 1, end - start)["position"].alias("positions"))

        return F.transform(starts, entry)

    def group(placed: Column) -> Column:
        places = F.transform(placed, lambda _, i: i)
        starts = F.filter(places, lambda i: (i == 0) | (F.get(placed, i)["word"] != F.get(placed, i - 1)["word"]))
        return F.get(F.transform(F.array(starts), lambda found: cut(placed, found)), F.lit(0))

    placed = F.filter(F.transform(words, lambda word, i: F.struct(word.alias("word"), i.alias("position"))), lambda entry: entry["word"] != "")
    return F.get(F.transform(F.array(F.array_sort(placed)), group), F.lit(0))


def index_words(reviews: DataFrame) -> DataFrame:
    """``word``, ``review_id`` and the word's ascending ``positions`` in ``review_body`` (from 0).

    ``reviews`` holds each ``review_id`` once, so that a review's entries are made from its row alone,
    without gathering words again.
    """
    return reviews.select("review_id", F.inline(word_positions(split_words("review_body")))).select("word", "review_id", "positions")


def write_index(index: DataFrame, path: str) -> None:
    """Write the index in word order, so that a look-up skips all files and row groups without the word.

    A very frequent word spreads over several files by review.
    """
    index.repartitionByRange("word", "review_id").sortWithinPartitions("word", "review_id").write.parquet(path)


def find_phrase(index: DataFrame, phrase: str) -> DataFrame:
    """``review_id`` of the reviews that hold the words of ``phrase`` one after another."""
    words = phrase.split()
    if not words:
        raise ValueError("a phrase needs a word")
    starts = [
        index.where(F.col("word") == word).select("review_id", F.transform("positions", lambda p, i=i: p - i).alias(f"_{i}"))
        for i, word in enumerate(words)
    ]
    joined = reduce(lambda a, b: a.join(b, "review_id"), starts)
    common = reduce(F.array_intersect, [F.col(f"_{i}") for i in range(len(words))])
    return joined.where(F.size(common) > 0).select("review_id")


def review_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the word index of the current reviews as a table and return it."""
    path = work_dir(spark, "review-search-index")
    write_index(index_words(current(spark, tables_dir, "review_body")), path)
    return spark.read.parquet(path)
