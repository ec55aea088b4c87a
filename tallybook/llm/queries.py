"""One function per named query over the text tables: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm import (compression_classifier, language, line_dedup, mixing, near_duplicates,
                           ngram_trie, packing, phrases, quality_rules, simhash, warc)
from tallybook.session import run_dir
from tallybook.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    ledger = quality_rules.rule_ledger(_table(spark, data_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(F.col("fail_bits"), "base")).alias("base_failed"),
        quality_rules.passes(F.col("fail_bits"), "web-1").alias("kept"), "fail_bits")


def lines_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document after removal of the lines it shares with others."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's target."""
    docs = _table(spark, data_dir, "documents")
    plan = mixing.mixing_plan(docs.select(
        F.col("doc_id").alias("doc"), "source", mixing.word_count(F.col("text")).alias("size")))
    return (plan.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
            .select(F.col("doc").alias("doc_id"), "source", "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken")))


def near_duplicates_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, on four-word shingles."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), words=4)
    return groups.select(F.col("doc").alias("doc_id"), "n_shingles",
                         F.col("component").alias("component_id"),
                         (F.col("doc") == F.col("component")).alias("kept"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences, with a checksum of their ids."""
    pieces = packing.pack(_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def _remainder(divisor: int):
    """A fold of the documents that only their id decides."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score of every document, learnt from three quarters of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = compression_classifier.fit(docs, labels.filter(_remainder(4) != 2))
    return compression_classifier.score(docs, model).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to compressed web archives and read back from them."""
    files = warc.write_archives(_table(spark, data_dir, "pages"), _folder(run_dir(spark, "warc")))
    return warc.read_archives(files, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def _folder(path: str) -> str:
    """A path as the URI that tasks open."""
    return path if "://" in path else f"file://{path.removeprefix('file:')}"


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page, with texts of known language as the model."""
    return language.identify(_table(spark, data_dir, "pages"), _table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document under a model of four fifths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = ngram_trie.train(docs.filter(_remainder(5) != 1), _folder(run_dir(spark, "ngrams")))
    return ngram_trie.score(docs, model).select(
        "doc_id", (_remainder(5) == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group it links to."""
    groups = simhash.similar_groups(_table(spark, data_dir, "documents"))
    return groups.select(F.col("doc").alias("doc_id"),
                         F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def best_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two or three words in each language."""
    return phrases.collocations(_table(spark, data_dir, "documents"))
