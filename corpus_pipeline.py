"""Turn raw documents into packed training text, stage by stage.

Each stage reads what its predecessor kept, written as Parquet, and looks at all of it. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetrail.llm.decontamination import contaminated
from dosetrail.llm.near_texts import near_duplicate_texts
from dosetrail.llm.packing import pack, tokenize
from dosetrail.llm.repeats import remove_repeats
from dosetrail.llm.toxic_spans import fit_toxicity, score_toxicity
from dosetrail.plans.storage import broadcast_if_small, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from all labels, scores below one half."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles."""
    gone = near_duplicate_texts(docs, shingle_words=5, min_percent=80).where("not kept").select("doc_id")
    return docs.join(broadcast_if_small(materialize(gone, "near-duplicates"), 64 << 20), "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages of 200 bytes or more that occur elsewhere; emptied ones go."""
    cut = remove_repeats(docs, 200)
    changed = F.coalesce(F.col("n_removed") > 0, F.lit(False))
    text = F.when(changed, F.col("kept_text")).otherwise(F.col("text"))
    left = cut.where(~changed | (F.trim("kept_text") != "")).withColumn("text", text)
    return left.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no question of the benchmark."""
    leaks = contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(broadcast_if_small(materialize(leaks, "leaks"), 64 << 20), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents, placed in training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(tokenize(docs.select("doc_id", "text"), tokenizer, end_id=2), 4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
