"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """True for documents whose labels are kept for evaluation; a null id counts as held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(True))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int,
                   most_rows: int) -> DataFrame:
    """``text, label`` of at most ``most_rows`` labelled documents outside the held-out fold.

    The documents are those with the smallest id hashes, so the sample does not depend on the
    order of the rows, and its size bound makes the broadcast of their ids safe.
    """
    chosen = labels.where(F.col(label).isNotNull() & ~held_out("doc_id", folds, fold)) \
        .select("doc_id", F.col(label).cast("double").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .join(F.broadcast(chosen), "doc_id").select("text", "label")
