"""A pipeline that turns raw documents into packed training sequences.

Each stage takes the documents its predecessor kept and is written before the next one reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.batches import fold
from tidepool.llm.decontamination import find_benchmark_passages
from tidepool.llm.line_dedup import drop_shared_lines
from tidepool.llm.packing import pack_documents
from tidepool.llm.queries import HELD_OUT, rank_file
from tidepool.llm.simhash import group_near_duplicates
from tidepool.llm.toxicity import learn_toxicity, score_toxicity
from tidepool.session import work_dir
from tidepool.sources.tables import read_table


def whole_rows(docs: DataFrame) -> DataFrame:
    """``docs`` as its id, its text and the whole row, so that stages can add columns and still return rows as they were."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject.

    Null and empty texts and rows without a label are scored like any other, repeated rows alike.
    Very long texts are scored whole; an empty table stays empty.
    """
    model = learn_toxicity(docs.where(fold("doc_id", 3) != HELD_OUT).select("doc_id", "text", "lang"), read_table(spark, sf_dir, "labels"))
    return score_toxicity(whole_rows(docs), model).where("predicted = 0").select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long lines that others share; their lengths follow.

    Every row stays.  A null text stays null and keeps a null length; rows with a null id lose nothing.
    """
    cleaned = drop_shared_lines(whole_rows(docs))
    changed = cleaned.withColumn("document", F.col("document").withField("text", F.col("text")).withField("n_chars", F.char_length("text").cast("bigint")))
    return changed.select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.

    Of rows that repeat that id one stays, and so does a single row of a group without any id.
    Texts without words are near duplicates of each other.
    """
    rows = whole_rows(docs).withColumn("key", F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", F.xxhash64("text").alias("content")))
    kept = group_near_duplicates(rows.select("key", "text"), id_col="key").where("key = component_id").select("key").distinct()
    return rows.join(kept, "key").dropDuplicates(["key"]).select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item; null and empty texts hold none."""
    found = find_benchmark_passages(whole_rows(docs), read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("hit_items") == 0).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 1,024 ids; each row is packed, null and empty texts as an end alone."""
    return pack_documents(docs, rank_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the folder's ``documents``, after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
