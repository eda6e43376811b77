"""The corpus operators applied to the standard tables of a data folder.

Every function takes a session and a folder and reads the whole table; the
parameters here are the ones used in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm import (benchmark_overlap, jaccard_join, line_dedup, mixing, packing, page_text, quality_model,
                            quality_rules, top_k, toxicity)
from tablescope.llm.labelled import held_out, labelled_sample
from tablescope.sources.tables import read_table


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their sequence of at most 2048 tokens and the place in it."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by its nearest labelled examples; a quarter of the labels is held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels, fold = read_table(spark, data_dir, "labels"), held_out(F.col("doc_id"), 4, 2)
    model = toxicity.fit_toxicity_model(documents, labelled_sample(documents, labels, "toxic", ~fold, 2000))
    return (toxicity.score_toxicity(documents, model).withColumn("held_out", fold)
            .select("doc_id", "held_out", "score", "predicted", "evidence"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return page_text.extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines found in ten or more of them: line counts and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"), min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by learned subword embeddings; a third of the labels is held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels, fold = read_table(spark, data_dir, "labels"), held_out(F.col("doc_id"), 3, 1)
    model = quality_model.fit_quality_model(labelled_sample(documents, labels, "quality", ~fold, 1500))
    return (quality_model.score_quality(documents, model).withColumn("held_out", fold)
            .select("doc_id", "held_out", "score", "predicted"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures and the verdict of the line-first cleaning rules for every document."""
    judged = quality_rules.apply_quality_rules(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 90 % similar sets of 3-word shingles."""
    return jaccard_join.similar_documents(read_table(spark, data_dir, "documents"), width=3, percent=90)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150 % of the corpus takes from every document, by source weights 5, 2, 1."""
    documents = read_table(spark, data_dir, "documents")
    size = F.coalesce(F.size(quality_rules.split_words(F.col("text"))), F.lit(0))
    return (mixing.mix_sources(documents, F.when(F.col("text").isNull(), 0).otherwise(size))
            .select("doc_id", "size", "source_size", "target", "taken", "first_shard"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", top_k.quantise(F.col("embedding")).alias("vector"))
    return top_k.exact_top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of ten words or more shared with benchmark items, and those items."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_overlap.find_overlaps(documents, read_table(spark, data_dir, "benchmark"), width=10)
    return found.select("doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("overlap.items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("overlap.n_hit") > 0).alias("contaminated"))
