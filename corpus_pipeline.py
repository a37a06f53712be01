"""From raw documents to token ids: filter, remove repeats, deduplicate, mix, encode.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that the next one
works on; ``run`` writes every stage's result to the shared folder and reads it again.
All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import bpe, jobs, linededup, mixing, neardup, quality
from encore.llm.common import read_table
from encore.runtime import write_table


#: Overlap of word shingles, in percent of their union, from which documents count as near-duplicates.
NEAR_PERCENT = 80


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    judged = quality.judge_documents(docs, read_table(spark, data_dir, "labels"))
    return judged.where("kept").select("row.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove repeated passages from the texts, and documents of which nothing is left."""
    cleaned = linededup.remove_repeated_passages(docs)
    return cleaned.where("removed_chunks = 0 or trim(text) != ''").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    dropped = neardup.near_duplicates(docs, percent=NEAR_PERCENT).where("not kept").select("doc_id").distinct()
    return docs.join(write_table(dropped, "dropped_documents"), "doc_id", "left_anti").select(*docs.columns)


def mix_to_target(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares."""
    return mixing.mix_sources(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    return bpe.encode_documents(docs, jobs.rank_path()).drop("text").withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_to_target),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
