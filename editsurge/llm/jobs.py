"""Jobs over the text tables of a folder: each takes (spark, tables) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editsurge.llm import decontamination, language, packing, pii, quality, retrieval, scoring, simhash, tokenfiles, toxicity, webtext
from editsurge.llm.common import crc_fold
from editsurge.llm.tokens import load_encoder
from editsurge.session import fresh_dir
from editsurge.sources.tables import read_table


def judge_document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text counts of every document, whether it fails the base rules, and whether it is kept."""
    judged = quality.judge_texts(read_table(spark, tables, "documents"), keep=["doc_id", "lang", "source"])
    return judged.select("row.doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols", "quality.n_dup_lines",
                         "quality.n_repeat_words", "base_failed", "kept")


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("group_id").alias("component_id"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_training_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Every piece of every document in its training window of at most 2048 tokens."""
    pieces = packing.pack_documents(read_table(spark, tables, "documents"), load_encoder(spark, _tokenizer("byte_bpe_50k.json")))
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "window", "step_group")


def store_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the written files."""
    folder = tokenfiles.write_token_files(read_table(spark, tables, "documents"),
                                          load_encoder(spark, _tokenizer("word_bpe_49k.json")), fresh_dir(spark, "token-files"))
    return tokenfiles.read_token_files(spark, folder).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def score_document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones."""
    docs, held_out = read_table(spark, tables, "documents"), crc_fold("doc_id", 5) == 0
    model = toxicity.fit_toxicity(docs, read_table(spark, tables, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        F.col("id").alias("doc_id"), (crc_fold("id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def identify_document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables, "documents")
    models = language.learn_languages(docs.where(crc_fold("doc_id", 4) != 2))
    return language.identify_languages(docs, models).select(
        F.col("id").alias("doc_id"), (crc_fold("id", 4) == 2).alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def find_leaked_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """Each benchmark item found in a document, with the share of its tokens that tiles cover."""
    found = decontamination.find_benchmark_passages(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "covered", "size",
                        (F.col("covered") / F.col("size")).alias("coverage"), "tiles")


def find_document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find_personal_data(read_table(spark, tables, "documents"), keep=["doc_id"])
    counts = [F.expr(f"CAST(size(filter(base, s -> s.kind = {k})) AS BIGINT)").alias(f"n_{name}") for k, name in enumerate(pii.KINDS)]
    return found.select("row.doc_id", *counts, F.sha2(pii.span_list("base"), 256).alias("base_sha256"),
                        pii.span_list("spans").alias("spans"))


def extract_page_text(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    return webtext.extract_main_text(read_table(spark, tables, "pages")).select(
        F.col("id").alias("page_id"), "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def score_document_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probability of every document, learned from six sevenths of them."""
    held_out = lambda c: crc_fold(c, 7) == 2
    docs = read_table(spark, tables, "documents").select("doc_id", "text", (~held_out("doc_id")).alias("learn"))
    return scoring.score_texts(docs).withColumn("held_out", held_out("id")).select(
        F.col("id").alias("doc_id"), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def find_nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others, in steps of 1/256."""
    step = lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 256))  # null for what is not finite
    vectors = read_table(spark, tables, "embeddings").select("vec_id", F.transform("embedding", step).alias("vector"))
    return retrieval.top_products(vectors, F.col("vec_id") % 50 == 0).select(
        "query_id", F.col("rank").cast("int"), F.col("id").alias("vec_id"), "score")
