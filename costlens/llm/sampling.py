"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, per_label: bool = False) -> DataFrame:
    """``id``, ``text`` and ``label`` of at most ``rows`` labelled documents (of each label if ``per_label``).

    ``docs`` has ``id`` and ``text``, ``labels`` has ``id`` and ``label``. The choice follows a hash of the id, so it
    is the same in every run. Rows with a null id or label are left out, and of labels that repeat an id the
    smallest counts. Only ids and labels, bounded by ``rows``, are sent to the tasks that read texts.
    """
    labels = labels.where("id is not null and label is not null").groupBy("id").agg(F.min("label").alias("label"))
    order = [F.xxhash64("id"), F.col("id")]
    if per_label:
        # Ranking a label's documents takes one task. It gets little more than the rows wanted, as ids whose hash is
        # too high are left out first; that too few stay has a chance below one in a billion. A row for each label.
        counts = labels.groupBy("label").agg(F.count("id").alias("documents"))
        share = (rows + 6 * rows**0.5 + 40) / F.col("documents")
        low = F.xxhash64("id").cast("double") <= share * 2.0**64 - 2.0**63
        labels = labels.join(F.broadcast(counts), "label").where(low).select("id", "label")
        place = F.row_number().over(Window.partitionBy("label").orderBy(*order))
        chosen = labels.withColumn("place", place).where(F.col("place") <= rows).drop("place")
    else:
        chosen = labels.orderBy(*order).limit(rows)
    return docs.join(F.broadcast(chosen), "id").select("id", "text", "label")
