"""Tokenizing and word counting on small hand-made sentences, including the awkward ones."""

from __future__ import annotations

import pytest

from tidepool.functions.text import split_tokens, split_words
from tidepool.operators.text import count_by_key, sort_by_count, tokenize_text, word_frequency

# Input text -> tokens after split, and -> words after normalizing.
SPLIT_CASES = [
    ("", [""], [""]),
    ("   ", [], []),
    ("a  b", ["a", "", "b"], ["a", "", "b"]),
    (" a", ["", "a"], ["", "a"]),
    ("a b  ", ["a", "b"], ["a", "b"]),
    ("a 42", ["a", "42"], ["a", ""]),
    ("x\ny", ["x\ny"], ["xy"]),
    ("Café No.1", ["Café", "No.1"], ["caf", "no"]),
    ("tab\there", ["tab\there"], ["tabhere"]),
    ("line\r", ["line\r"], ["line"]),
    ("KELVIN K", ["KELVIN", "K"], ["kelvin", "k"]),
    ("ﬁsh 日本 😀", ["ﬁsh", "日本", "😀"], ["sh", "", ""]),
]


@pytest.mark.parametrize("text,tokens,words", SPLIT_CASES)
def test_split_and_normalize(spark, text, tokens, words):
    row = spark.createDataFrame([(text,)], "t string").select(split_tokens("t").alias("a"), split_words("t").alias("w")).first()
    assert row["a"] == tokens
    assert row["w"] == words


def test_null_text_gives_no_tokens(spark):
    df = spark.createDataFrame([(None,), ("a b",)], "t string")
    out = tokenize_text(df, "t").collect()
    assert [(r["pos"], r["token"]) for r in out] == [(0, "a"), (1, "b")]


def test_word_frequency_order_and_totals(spark):
    lines = ["The cat, the HAT.", "the  end", "   ", "", "Cat 9"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = [(r["word"], r["n"]) for r in word_frequency(df, "value").collect()]
    # "" (double space, empty line, "9") and "the" both 3 times, ties by word; then "cat" twice.
    assert got == [("", 3), ("the", 3), ("cat", 2), ("end", 1), ("hat", 1)]
    n_tokens = sum(len(r[0]) for r in df.select(split_tokens("value")).collect() if r[0] is not None)
    assert sum(n for _, n in got) == n_tokens


def test_word_frequency_drop_empty(spark):
    df = spark.createDataFrame([("a  a 1",)], "value string")
    assert [(r["word"], r["n"]) for r in word_frequency(df, "value", drop_empty=True).collect()] == [("a", 2)]


def test_sort_by_count_limit(spark):
    df = spark.createDataFrame([(w,) for w in "b a c a b a".split()], "k string")
    top = sort_by_count(count_by_key(df, "k"), "k", limit=2).collect()
    assert [(r["k"], r["n"]) for r in top] == [("a", 3), ("b", 2)]


def test_word_frequency_plan_is_native(spark):
    df = spark.createDataFrame([("a b",)], "value string")
    plan = word_frequency(df, "value")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "HashAggregate" in plan
