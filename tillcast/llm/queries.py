"""The operators applied to whole corpus tables of a folder."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.decontaminate import find_contamination, is_contaminated
from tillcast.llm.labels import held_out, labelled_texts
from tillcast.llm.main_text import extract_main_text
from tillcast.llm.nearest_vectors import top_products, usable_vectors
from tillcast.llm.ngram_join import similar_groups
from tillcast.llm.packing import pack_documents
from tillcast.llm.pseudonyms import pseudonymise
from tillcast.llm.quality_rules import fit_rules, score_quality
from tillcast.llm.secret_scan import find_secrets, judge_secrets
from tillcast.llm.storage import read_table, working_folder
from tillcast.llm.toxicity import fit_toxicity, score_toxicity
from tillcast.llm.warc import read_archives, write_archives


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding among all others."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return top_products(vectors.where(F.col("id") % 20 == 0), vectors, k=20)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every document repeats the benchmark's texts, and which items."""
    found = find_contamination(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                               read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by rules fitted on at most 20,000 labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_rules(labelled_texts(docs, read_table(spark, data_dir, "labels"), "quality",
                                     folds=3, fold=1, most_rows=20_000))
    return score_quality(docs, model).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model fitted on at most 20,000 labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(labelled_texts(docs, read_table(spark, data_dir, "labels"), "toxic",
                                        folds=4, fold=2, most_rows=20_000))
    return score_toxicity(docs, model).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, judged by how many documents and sources share them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    judged = judge_secrets(find_secrets(docs), repository=F.col("doc_id"), owner=F.col("source"))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    verdicts = lambda name: F.size(F.filter("verdicts", lambda v: v["verdict"] == name)).cast("long")
    return judged.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"), verdicts("live").alias("n_live"),
        verdicts("example").alias("n_example"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record in the web archives written from the table says.

    A record that can't be read back ends the query with an error.
    """
    folder = working_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    readable = F.when(F.col("problem").isNull(), F.col("page_id")).otherwise(
        F.raise_error(F.concat(F.lit("unreadable archive record: "), "problem")))
    return read_archives(spark, folder, with_payload=False).select(
        readable.alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of five permitted lengths that hold all documents."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pseudonym_key(spark: SparkSession) -> str:
    """The setting ``spark.tillcast.pseudonymKey``, or a new key that links values within one run."""
    return spark.conf.get("spark.tillcast.pseudonymKey", None) or secrets.token_hex(16)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal data."""
    return pseudonymise(read_table(spark, data_dir, "documents"), pseudonym_key(spark))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 85 % or more equal runs of four words."""
    return similar_groups(read_table(spark, data_dir, "documents"), width=4, percent=85)
