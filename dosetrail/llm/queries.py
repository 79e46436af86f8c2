"""Corpus jobs over a folder of Parquet tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetrail.llm.compression_language import classify_languages, fit_languages
from dosetrail.llm.decontamination import contaminated
from dosetrail.llm.lexical_search import rank_documents
from dosetrail.llm.license_scan import license_notices
from dosetrail.llm.license_texts import TEMPLATES
from dosetrail.llm.near_texts import near_duplicate_texts
from dosetrail.llm.near_vectors import near_duplicate_vectors
from dosetrail.llm.packing import pack, tokenize
from dosetrail.llm.pitman_yor import fit_language_model, score_texts
from dosetrail.llm.repeats import remove_repeats
from dosetrail.llm.token_alignment import align_tokens
from dosetrail.llm.toxic_spans import fit_toxicity, score_toxicity
from dosetrail.llm.warc import page_records, read_archives, with_revisits, write_archives
from dosetrail.plans.storage import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(id_col: str, folds: int) -> Column:
    """A number below ``folds`` from the id's decimal text, to hold out rows for evaluation."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding its links with a cosine of 0.95 or more, and the component they join it to."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding", 0.95)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark question, reworded with other figures or not."""
    return contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document what is left once every string of 400 bytes that occurs elsewhere is removed."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs, 400).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document its place in the training sequences of 4096 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    tokens = tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return pack(tokens, 4096).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), F.col("n_tokens").alias("doc_tokens"), "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, equal pages once, and describe what is read back."""
    path = scratch_path(spark, "archives")
    write_archives(with_revisits(_table(spark, folder, "pages"), "page_id", "html"), path, "page_id", "url")
    return page_records(read_archives(spark, path))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the component of documents that share 80 percent of their word pairs."""
    return near_duplicate_texts(_table(spark, folder, "documents"), shingle_words=2, min_percent=80)


def documents_with_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in documents, with their coverage and place."""
    return license_notices(_table(spark, folder, "documents"), TEMPLATES)


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of each document under a language model; a seventh of them is held out."""
    docs = _table(spark, folder, "documents").select("doc_id", (_fold("doc_id", 7) == 2).alias("held_out"), "text")
    model = fit_language_model(docs.where("not held_out"))
    return score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labels, with the offending words."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(_fold("doc_id", 5) != 0)
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_spans",
    )


def documents_for_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Per benchmark item the 50 documents that share its rarest words most."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), top=50)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from two thirds of them; accepted tells a clear lead."""
    docs = _table(spark, folder, "documents")
    samples = fit_languages(docs.where(_fold("doc_id", 3) != 1).select("text", "lang"))
    return classify_languages(docs.select("doc_id", "text"), samples).select(
        "doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("certainty").alias("score"), "margin", "accepted",
    )


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how the tokens of a byte-level and a sentence-piece tokenizer line up."""
    tokenizers = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokens(_table(spark, folder, "documents"), *tokenizers)
