"""Jobs that apply the text operators to the delivered tables, one row per document, query or page.

Each job takes ``(spark, data_dir)``; ``data_dir`` holds ``documents``, ``labels``,
``embeddings`` and ``benchmark`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import ann, bpe, groupjoin, infill, langid, lexical, linededup, lm, mixing, neardup, quality, secrets, warc
from encore.llm.common import crc_remainder, read_table
from encore.runtime import new_table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def rank_path(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, by default that of the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of each document, and digests of its ids and of the text decoded from them."""
    return bpe.round_trip_digests(read_table(spark, data_dir, "documents"), rank_path())


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of them; ``held_out`` marks the others."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(crc_remainder("doc_id", 4) == 2, F.lit(False))
    trees = langid.fit_context_trees(docs.where(~held_out))
    marks = docs.select(F.struct("doc_id", held_out.alias("held_out")).alias("key"), "text")
    return langid.predict_language(marks, trees, key="key").select("key.doc_id", "key.held_out", "lang_pred", "score")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents mixed to tempered source shares, repeated and shuffled."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every 50th one."""
    return ann.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with passages removed that occur earlier in the corpus."""
    return linededup.remove_repeated_passages(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    judged = quality.judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("row.doc_id", "counts.*", "base_failed", "kept")


def converted_archives(archives: DataFrame, page_id: str) -> DataFrame:
    """Convert ARC files to WARC archives and report what reading those back finds.

    ``archives`` has one ARC file per row in ``content``; ``page_id`` is an SQL expression that
    takes a page's number from its response header ``http``.  Returns per record ``page_id``,
    ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``, the page that a
    revisit repeats.
    """
    spark, path = archives.sparkSession, new_table_path(archives.sparkSession, "warc")
    warc.write_warc(warc.mark_revisits(warc.convert_arc(archives), order=page_id), path)
    records = warc.read_warc(spark, path).select("record_id", F.expr(page_id).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").alias("first_id"))
    first = records.where("first_id is not null").select("first_id").distinct().join(records.where("first_id is null").select(F.col("record_id").alias("first_id"), F.col("page_id").alias("refers_to")).distinct(), "first_id")
    return records.join(first, "first_id", "left").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def found_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = secrets.scan_secrets(docs, secrets.learn_network(docs))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != secrets.LEARNED)
    return found.select("doc_id", *map(count, secrets.PATTERNS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of each document, and whether it is the one to keep."""
    return neardup.near_duplicates(read_table(spark, data_dir, "documents"))


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of each document, learned from six sevenths of them."""
    return lm.score_documents(read_table(spark, data_dir, "documents"), crc_remainder("doc_id", 7) == 2)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of documents that similar sets of four-word shingles link with each document."""
    return groupjoin.similar_documents(read_table(spark, data_dir, "documents"))


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle form of each document, with digests of the output and of the text restored from it."""
    made = infill.fill_in_middle(read_table(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(infill.restored_text("output", "form"), 256).alias("restored_sha256"))


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item by their shared terms."""
    return lexical.search_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
