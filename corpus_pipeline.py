"""Turn raw documents into training sequences: grade, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the stage before
it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowcall.llm import mixing, packing, pii, quality, simhash
from slowcall.llm.common import read_table
from slowcall.llm.jobs import ratings, source_weight
from slowcall.session import ship_package, work_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model, trained on rated documents, rejects."""
    model = quality.fit_grades(read_table(spark, tables_dir, "documents"), ratings(spark, tables_dir))
    return quality.grade_documents(docs, model, into="graded_").where("graded_.keep").drop("graded_")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the least id."""
    ship_package(spark)
    return simhash.one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind; no document is dropped."""
    ship_package(spark)
    changed = docs.withColumn("text", pii.redact(F.col("text"), pii.fit_spans()))
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take or repeat documents so that each source has its share of words."""
    return mixing.mixed_documents(docs, source_weight)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of at most 2048.

    A sequence is the ``ids`` of the rows with its ``sequence_id``, in order of ``offset``.
    """
    ship_package(spark)
    return packing.pack(packing.token_pieces(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", with_ids=True))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates by SimHash", keep_one_of_each),
    ("personal data", redact_personal_data),
    ("source mix", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes its result, and the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
