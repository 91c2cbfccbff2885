"""From raw documents to packed training sequences.

Low-quality texts go, one of each group of near copies stays, texts that repeat the benchmark go,
personal data is replaced by pseudonyms, and the rest is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.decontaminate import drop_contaminated
from tillcast.llm.labels import labelled_texts
from tillcast.llm.ngram_join import first_of_each_group
from tillcast.llm.packing import pack_documents
from tillcast.llm.pseudonyms import pseudonymise
from tillcast.llm.quality_rules import fit_rules, score_quality
from tillcast.llm.queries import pseudonym_key
from tillcast.llm.storage import read_table, stored


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score under 0.5; the rules are fitted on at most 20,000 labelled ones."""
    labels = read_table(spark, sf_dir, "labels")
    model = fit_rules(labelled_texts(docs, labels, "quality", folds=3, fold=1, most_rows=20_000))
    return score_quality(docs, model).where("score >= 0.5").select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group linked by 80 % or more equal runs of five words."""
    return first_of_each_group(docs, width=5, percent=80)


def uncontaminated_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymous_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in all texts; ``n_chars`` follows the new text."""
    return pseudonymise(docs, pseudonym_key(spark)).withColumn(
        "n_chars", F.when(F.col("text").isNotNull(), F.length("text").cast(docs.schema["n_chars"].dataType))
        .otherwise(F.col("n_chars")))


def packed_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack whole texts into training sequences of the permitted lengths."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_texts),
    ("near_duplicates", distinct_texts),
    ("decontamination", uncontaminated_texts),
    ("personal_data", pseudonymous_texts),
    ("packing", packed_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents; each stage's result is stored and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
