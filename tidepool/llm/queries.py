"""Reports of the corpus operators over the tables of a folder, one row per document, match or piece.

Each report runs its operator over a whole table and reduces long results (texts, ids, spans) to
counts and digests that can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.batches import fold
from tidepool.llm.chat import format_conversations, parse_conversation, unescape
from tidepool.llm.decontamination import find_benchmark_passages
from tidepool.llm.language import identify_languages, learn_languages
from tidepool.llm.line_dedup import drop_shared_lines
from tidepool.llm.neighbours import nearest_neighbours
from tidepool.llm.packing import pack_documents
from tidepool.llm.repeats import drop_repeated_passages
from tidepool.llm.resampling import resample_towards
from tidepool.llm.scoring import score_texts
from tidepool.llm.sharding import shard_documents
from tidepool.llm.simhash import group_near_duplicates
from tidepool.llm.toxicity import learn_toxicity, score_toxicity
from tidepool.llm.whitening import identity_error, learn_whitening, quantise, whiten
from tidepool.sources.tables import read_table

HELD_OUT = 1


def rank_file() -> str:
    """The vocabulary that token reports use, in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two folds of three."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", fold("doc_id", 3) == HELD_OUT)
    model = learn_toxicity(docs.where("not held_out"), read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "score", "predicted")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by cosine."""
    points = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(points, points.where("vec_id % 50 = 0"))


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses because others share them, and a digest of what stays."""
    cleaned = drop_shared_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document also stands in benchmark items, and in which."""
    found = find_benchmark_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
    n_hit = F.size("hit_words").cast("bigint")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document and its share, learned from two folds of three."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", fold("doc_id", 3) == HELD_OUT)
    model = learn_languages(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score", "lang_shares")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes."""
    sharded = shard_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), shards=40)
    return sharded.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of formatted conversations' turns and learned texts, both read back from the output."""
    formatted = format_conversations(conversations).withColumn("read_back", parse_conversation(F.col("formatted")))
    learned = F.array_join(F.transform(F.filter("segments", lambda piece: piece.learned), lambda piece: unescape(piece.text)), "")
    turns = F.array_join(F.transform("read_back", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))), "")
    return formatted.select(
        "conv_id", F.size("read_back").cast("bigint").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in sequences of 1,024 tokens, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), rank_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document under models of four folds of five."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text").withColumn("held_out", fold("doc_id", 5) == HELD_OUT)
    scored = score_texts(docs, ~F.col("held_out"), rank_file())
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document it is linked to."""
    groups = group_near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's words, with everyone's weight and score."""
    return resample_towards(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along its table's four main components, scaled to unit variance."""
    points = read_table(spark, tables_dir, "embeddings")
    model, fitted = learn_whitening(points, components=4)
    made = whiten(quantise(points, model.scale, "embedding").select("vec_id", "x"), model)
    explained = F.array(*map(F.lit, model.explained.tolist()))
    return made.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), F.col("deviation").cast("bigint").alias("deviation"),
        "whitened", explained[F.col("place")].alias("explained"), F.lit(identity_error(fitted, model)).alias("identity_error"),
    )


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands elsewhere too, in strings of 200 bytes, and a digest of what stays."""
    cleaned = drop_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
