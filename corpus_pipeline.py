"""Turning raw documents into training sequences, in five stages.

Toxic documents go, lines that many documents share stay in one of them, one document of each group of near
copies stays, documents that hold benchmark items go, and the rest is packed into sequences of tokens. Every
stage reads all that the one before it has kept, from a written table: a lost executor repeats one stage's
tasks at most.

The first stage numbers the rows. Later stages decide about rows by that number, as documents may lack an id
or share one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm.benchmark_leaks import find_benchmark_leaks
from costlens.llm.near_copies import link_near_copies
from costlens.llm.packing import pack_documents
from costlens.llm.queries import byte_tokenizer, read
from costlens.llm.repeated_lines import with_clean_texts
from costlens.llm.toxicity import fit_toxicity, without_toxic
from costlens.plans.staging import Stager


# Numbers each row; written with the first stage's table, so it stays the same from then on. The name is kept for
# the pipeline: a column of documents that bears it is replaced, any other is left as it is.
ROW = "_pipeline_row"


def with_row_numbers(docs: DataFrame) -> DataFrame:
    """The same rows, each with a number of its own. Only a written table holds them fast."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose expected severity of toxic language stays below the first grade.

    Null and empty texts stay; an empty table gives an empty one.
    """
    return with_row_numbers(without_toxic(docs, fit_toxicity(docs, read(spark, sf_dir, "labels"))))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines of 40 characters or more that five or more of them share.

    ``n_chars``, where documents have it, becomes the length of what is left. An empty table gives an empty one.
    """
    cleaned = with_clean_texts(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 80 % or more: the one with the smallest id.

    Of rows without words, which are like no others, one stays of those with equal id and text.
    """
    copies = Stager(spark).stage(link_near_copies(docs, id=ROW).where("not kept").select(ROW, "component_id"), "copies")
    members = copies.union(copies.select(F.col("component_id").alias(ROW), "component_id").distinct())
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", ROW))[ROW].alias(ROW)
    kept = members.join(docs.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(first)
    blank = docs.where(~F.coalesce(F.rlike("text", F.lit(r"[^ \t\n\x0B\f\r]")), F.lit(False))).select(ROW, "doc_id", "text")
    kept_blank = blank.groupBy("doc_id", "text").agg(F.min(ROW).alias(ROW))
    surplus = members.select(ROW).union(blank.select(ROW)).join(kept.select(ROW).union(kept_blank.select(ROW)), ROW, "left_anti")
    return docs.join(surplus, ROW, "left_anti").select(*docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, altered ones included. Null and empty texts hold none."""
    leaks = find_benchmark_leaks(docs, read(spark, sf_dir, "benchmark"), id=ROW).select(ROW)
    return docs.join(leaks, ROW, "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of up to 2,048 tokens: one row per piece of a document, with its ids and its place.

    Null and empty texts consist of the token that ends a document; an empty table gives no pieces.
    """
    return pack_documents(docs, byte_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("repeated lines", remove_repeated_lines),
    ("near copies", remove_near_copies),
    ("benchmark leaks", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each writing a table that the next one reads."""
    stager, docs = Stager(spark), read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stager.stage(stage(spark, docs, sf_dir), f"corpus_{number}")
    return docs
