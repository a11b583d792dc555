"""Corpus jobs over a folder of tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from slowcall.llm import (
    byte_model,
    clustering,
    contamination,
    fingerprints,
    infill,
    mixing,
    nearest,
    packing,
    pii,
    quality,
    simhash,
    token_counts,
    urls,
)
from slowcall.llm.common import read_table


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grades from labels: 0 for poor text, 1 for good but toxic text, 2 for good text."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return read_table(spark, tables_dir, "labels").select("doc_id", grade.alias("grade"))


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document and whether to keep it."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.fit_grades(docs, ratings(spark, tables_dir))
    return quality.grade_documents(docs.select("doc_id", "text"), model).select("doc_id", "graded.*")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def source_weight(position: int) -> int:
    """Weights of sources in order: 3, 1, 2, and so on again."""
    return (3, 1, 2)[position % 3]


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words to take of every document for a mix of half again as many words."""
    mix = mixing.mix_sources(read_table(spark, tables_dir, "documents"), source_weight)
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all documents in sequences of at most 2048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack(packing.token_pieces(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has over 2048 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json").drop("text")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of strict formats, their digest, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", pii.find_personal_data(F.col("text"), pii.fit_spans()).alias("found"))
    counts = [F.regexp_count("found.base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2("found.base", 256).alias("base_sha256"), "found.spans")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", nearest.scaled(F.col("embedding")).alias("vector"))
    return nearest.top_k(vectors, F.col("vec_id") % 100 == 0)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-sensitive fingerprints of every document and of an edited copy."""
    return fingerprints.edit_fingerprints(read_table(spark, tables_dir, "documents"))


#: Host words of gambling, adult, pharmacy, advertising and spam sites, which label URLs for training.
BLOCKED_HOSTS = r"(?i)^[^:]*://[^/?#]*(casino|bets|poker|adult|porn|pills|pharma|spam|ads-|track)"
#: Rules on hosts and the starts of paths; the longest that fits decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block the URL of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    model = urls.fit_urls(pages.select("url", F.col("url").rlike(BLOCKED_HOSTS).alias("blocked")))
    return urls.judge(pages, model, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under models of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return byte_model.score_texts(read_table(spark, tables_dir, "documents"), held_out)


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle: line and code-point counts, and digests of the text and its restored form."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = infill.fill_in_middle(docs, F.concat(F.lit("7:"), F.col("doc_id").cast("string"))).select("doc_id", "infill.*")
    again = infill.restored(F.col("output"), F.col("form"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(again, 256).alias("restored_sha256"),
    )


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of 16 centroids of every vector, after three rounds."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", clustering.scaled(F.col("embedding"), 64).alias("vector"))
    found, centroids = clustering.cluster(vectors, F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256))
    digests = [(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())]
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    clusters = spark.createDataFrame(digests, "cluster int, centroid string").join(sums, "cluster").select(
        "cluster", "cluster_inertia", F.sum("cluster_inertia").over(W.partitionBy()).alias("inertia"),
        F.sha2("centroid", 256).alias("centroid_sha256"),
    )
    return found.join(F.broadcast(clusters), "cluster").select(  # a row for each centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is in the benchmark, and in how many of its items."""
    found = contamination.contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
