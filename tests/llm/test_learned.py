"""Operators that learn from data: held-out accuracy, recall and laws of probability."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidepool.llm import scoring, toxicity
from tidepool.llm.attention import WINDOW, AttentionModel, cut_windows
from tidepool.llm.language import identify_languages, learn_languages
from tidepool.llm.neighbours import nearest_neighbours
from tidepool.llm.queries import document_languages, embedding_neighbours, rank_file
from tidepool.llm.scoring import score_texts, split_words, training_windows
from tidepool.llm.tokens import text_encoder
from tidepool.llm.toxicity import learn_toxicity, score_toxicity
from tidepool.sources.tables import read_table


def made_up_text(rng, words, n=60):
    return " ".join(rng.choices(words, k=n))


def test_toxicity_on_held_out_texts(spark):
    # Invented words; two of them, and every form that begins like a third, mark a toxic text.
    rng = random.Random(3)
    plain = ["".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 8))) for _ in range(800)]
    rows = []
    for i in range(900):
        toxic = i % 5 == 0
        text = made_up_text(rng, plain).split()
        if toxic:
            text[rng.randrange(60)] = rng.choice(["zzgrump", "vvsnarl", "kwexx" + rng.choice(plain)])
        rows.append((i, " ".join(text), "aa", int(toxic), "x"))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, score string")
    model = learn_toxicity(table.where("doc_id < 600"), table.select("doc_id", "toxic"))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "one " * 70_000 + "zzgrump")], "doc_id long, text string")
    scored = {row.doc_id: row for row in score_toxicity(table.drop("lang").unionByName(odd, allowMissingColumns=True), model).collect()}
    right = [scored[i].predicted == rows[i][3] for i in range(600, 900)]
    assert np.mean(right) > 0.95
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored.values())
    assert scored[-1].score == scored[-2].score and scored[-3].score > scored[-1].score
    nothing = learn_toxicity(table, table.select("doc_id", "toxic").limit(0))
    assert score_toxicity(table, nothing).where("predicted = 1").count() == 0


def test_toxicity_counts_every_labelled_text(spark):
    # Invented words: each toxic text has one of its own, seen nowhere else in training but in its copy.
    rows = [(i, f"plain text {'zz' + str(i // 8) if i % 8 < 2 else 'more'}", "aa", int(i % 8 < 2)) for i in range(8_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").repartition(4)
    coded = table.select("lang", F.col("toxic").alias("label"), F.col("lang").alias("language"), F.udf(lambda text: toxicity.pack_codes(toxicity.word_codes(text)), "binary")("text").alias("codes"))
    counts = toxicity.add_over_tasks(coded, toxicity._count_words)
    assert counts["label 0"][-1] == 6_000 and counts["label 1"][-1] == 2_000 and counts["language aa"].sum() == 24_000
    model = learn_toxicity(table, table.select("doc_id", "toxic"))
    found = score_toxicity(table, model).where("predicted = toxic").count()
    assert found > 0.99 * len(rows)


def test_languages_of_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    found = document_languages(spark, tables).join(read_table(spark, tables, "documents").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_mixed_and_odd_languages(spark):
    rng = random.Random(5)
    speech = {"aa": ["bano", "kanu", "bakano", "nuba"], "bb": ["tirle", "elti", "rilet", "letir"], "cc": ["soxyg", "ygso", "xyso", "goxy"]}
    learned = spark.createDataFrame([(made_up_text(rng, words), lang) for lang, words in speech.items() for _ in range(20)] + [("x", None)], "text string, lang string")
    mixed = made_up_text(rng, speech["aa"], 60) + " " + made_up_text(rng, speech["cc"], 30)
    rows = spark.createDataFrame([(1, mixed), (2, None), (3, "12 🙂!"), (4, "letir"), (5, "")], "doc_id long, text string").withColumn("score", F.lit("x"))
    found = {row.doc_id: row for row in identify_languages(rows, learn_languages(learned)).collect()}
    assert set(found[1].lang_shares) == {"aa", "cc"} and found[1].lang_pred == "aa" and abs(found[1].score - 2 / 3) < 0.05
    assert all((found[i].lang_pred, found[i].score) == ("und", 0) for i in (2, 3, 5)) and found[4].lang_pred == "bb"


def exact_neighbours(ids, vectors, queries, k=5):
    lengths = np.sqrt((vectors**2).sum(axis=1))
    for i in queries:
        score = (vectors * vectors[i]).sum(axis=1) / (lengths * lengths[i])
        score[i] = -2
        best = np.lexsort((ids, -score))[:k]
        yield ids[i], ids[best], score[best]


def test_neighbours_recall(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    rows = read_table(spark, tables, "embeddings").where("embedding is not null").toPandas()
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(np.float64)
    found = embedding_neighbours(spark, tables).toPandas().sort_values("rank").groupby("query_id")
    hits = [len(set(best) & set(found.get_group(query)["vec_id"])) / 5 for query, best, _ in exact_neighbours(ids, vectors, np.flatnonzero(ids % 50 == 0))]
    assert np.mean(hits) >= 0.9


def test_neighbours_of_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [2.0, 0.0]), (4, [0.0, 0.0]), (5, None), (6, [None, 1.0]), (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (9, [-1.0, 0.0]), (None, [1.0, 0.0]), (10, [1.0, 2.0, 3.0])]
    points = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("rank", F.lit(0))
    found = nearest_neighbours(points, points).collect()
    assert [(row["rank"], row["vec_id"]) for row in sorted(found) if row["query_id"] == 1] == [(1, 2), (2, 3), (3, 9)]
    assert {row["query_id"] for row in found} == {1, 2, 3, 9}


def test_windows_count_every_symbol_once():
    for size in (2, 3, WINDOW, WINDOW + 1, WINDOW + 2, 500):
        symbols = np.arange(size) % 251
        windows, counted = cut_windows(symbols)
        assert sorted(windows[:, 1:][counted]) == sorted(symbols[1:])


def test_attention_gives_probabilities_and_learns():
    random_ = np.random.default_rng(2)
    # A made-up language whose next symbol depends on the one three places before.
    windows = random_.integers(0, 8, (600, WINDOW + 1)).astype(np.uint8)
    for i in range(3, WINDOW + 1):
        windows[:, i] = windows[:, i - 3]
    model = AttentionModel.untrained(np.ones((8, 8)))
    ends = np.repeat(windows[:1], 8, axis=0)
    ends[:, -1] = np.arange(8)
    assert np.exp(model.log_probabilities(ends)[:, -1]).sum() == pytest.approx(1, abs=1e-3)
    before = model.log_probabilities(windows[500:]).mean()
    for turn in range(6):
        model.train(windows[:500], 0.1, turn)
    assert np.exp(model.log_probabilities(ends)[:, -1]).sum() == pytest.approx(1, abs=1e-3)
    assert model.log_probabilities(windows[500:]).mean() > before + 0.1


def test_token_counts_and_base_scores(spark, data_root):
    rows = [(row.doc_id, row.text) for row in read_table(spark, os.path.join(data_root, "odd"), "documents").limit(300).collect()]
    rows += [(9001, None), (9002, " \t"), (9003, "entirely unheard-of Wörter ÉÉ"), (9003, "entirely unheard-of Wörter ÉÉ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tokens = [(doc, [*split_words(text), None]) for doc, text in rows]
    counts = Counter(token for doc, own in tokens if doc % 3 for token in own)
    total = sum(counts.values())
    found = score_texts(docs, F.col("doc_id") % 3 != 0, rank_file()).collect()
    assert len(found) == len(rows)
    expected = {doc: own for doc, own in tokens}
    for row in found:
        own = expected[row.doc_id]
        base = sum(math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))) for token in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(token in counts for token in own), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_words_are_encoded_once_however_often_they_occur(monkeypatch):
    # Made-up texts: few different words, odd white space at their edges, and texts without words.
    texts = ["Ab  cd\u00a0 \u00a0ef\x0b", None, " ", "\u00a0 \u00a0 cd 's it's\x1cAB É", *["ab cd zzgrump"] * 500]
    encoding = text_encoder(rank_file()).encoding
    alone = [[scoring.choose_vocabulary([], rank_file()).end, *(i for word in split_words(text) for i in encoding.encode_ordinary(" " + word.decode()))] for text in texts]
    encoded = []
    monkeypatch.setattr(scoring, "encode_words", lambda words, ranks, own=scoring.encode_words: encoded.extend(words) or own(words, ranks))
    vocabulary = scoring.choose_vocabulary(["cd cd ab"], rank_file())
    numbers, ids, edges = vocabulary.read(scoring.Words.of(pa.array(texts)))
    assert [ids[start : end - 1].tolist() for start, end in pairwise(edges)] == alone and set(ids[edges[1:] - 1]) == {vocabulary.end}
    assert numbers.tolist() == [vocabulary.words.get(word, 0) for text in texts for word in split_words(text)]
    assert sorted(encoded) == sorted({word for text in texts for word in split_words(text)})


def test_every_id_is_counted_in_context(spark, monkeypatch):
    # Made-up texts in which each word is always followed by the same one.
    rng = random.Random(7)
    words = ["".join(rng.choices("abdeilmnorstu", k=6)) for _ in range(400)]
    rows = [(i, " ".join((words + words)[start : start + 60])) for i, start in enumerate(rng.choices(range(400), k=300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def scores():
        return [row.score for row in score_texts(docs, F.col("doc_id") % 5 != 0, rank_file()).orderBy("doc_id").collect()]

    expected = scores()
    monkeypatch.setattr(scoring, "_SAMPLE_DOCS", 0)
    assert scores() == pytest.approx(expected, rel=0.01)


def test_all_words_of_all_texts_train_the_attention():
    sizes = [2, 20, WINDOW + 1, 700, 3_000]
    texts = [np.arange(1, size + 1, dtype=np.uint16) for size in sizes]
    taught = [windows[:, 1:][counted] for windows, counted in training_windows((text.tobytes() for text in texts), np.arange(3_001))]
    assert sorted(np.concatenate(taught)) == sorted(np.concatenate([text[1:] for text in texts]))


def test_rare_words_are_weighed_alike_in_any_number_of_partitions():
    rows = [(word, doc, 1, doc != 3) for doc in range(4) for word in range(-2, doc + 2)] + [(10 + doc, doc, 0, doc != 3) for doc in range(4)]

    def weighed(parts):
        batches = [pa.RecordBatch.from_pylist([dict(zip(("word", "row", "n", "learned"), row, strict=True)) for row in rows if row[0] % parts == i]) for i in range(parts)]
        return [row for batch in batches for made in scoring._weigh_rare_words(iter([batch])) for row in made.to_pylist()]

    once = [(7, 0, 1, True), (8, 1, 2, False), (9, 0, 1, True), (9, 1, 1, False)]  # only the last word stands in two documents
    made = next(scoring._weigh_rare_words(iter([pa.RecordBatch.from_pylist([dict(zip(("word", "row", "n", "learned"), row, strict=True)) for row in once])]))).to_pylist()
    assert [(row["known"], row["logs"]) == (row["alone_known"], row["alone_logs"]) for row in made] == [True, True, True, False]
    for parts in (1, 3):
        found = weighed(parts)
        assert len(found) == len(rows)
        assert sum(row["words"] for row in found) == 6 and sum(row["known"] for row in found if row["row"] == 3) == 6
        assert sum(row["logs"] for row in found if row["row"] == 0) == pytest.approx(4 * math.log10(3.5))
