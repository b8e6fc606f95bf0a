"""The named queries over the ``documents`` table: each applies one operator to all of its rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm.benchmark_leaks import find_benchmark_leaks
from costlens.llm.exact_copies import find_exact_copies
from costlens.llm.languages import fit_languages, identify_languages
from costlens.llm.licences import find_licences
from costlens.llm.near_copies import link_near_copies
from costlens.llm.packing import pack_documents
from costlens.llm.periodic_runs import find_periodic_runs
from costlens.llm.phrases import mine_phrases
from costlens.llm.quality import fit_quality, score_quality
from costlens.llm.repeated_lines import drop_repeated_lines
from costlens.llm.sharding import ROW_BYTES, shard_documents
from costlens.llm.token_counts import count_tokens
from costlens.llm.toxicity import fit_toxicity, score_toxicity


def byte_tokenizer() -> str:
    """Path of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# Size of the batches in which Spark hands texts to Python workers; its default of 64 MB counts several times in memory.
BATCH_BYTES = "4m"


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """A table of texts. Unless the session names a size of its own, its batches for Python workers become small."""
    if spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of 40 characters or more found in five documents stay only in the one with the largest id."""
    cleaned = drop_repeated_lines(read(spark, sf_dir, "documents"), min_length=40, min_documents=5)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by an overlap of 85 % of their three-word shingles."""
    return link_near_copies(read(spark, sf_dir, "documents"), shingle_words=3, similarity=0.85)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, one row per piece with a checksum of its ids."""
    pieces = pack_documents(read(spark, sf_dir, "documents"), byte_tokenizer(), room=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1,024 tokens."""
    counted = count_tokens(read(spark, sf_dir, "documents"), byte_tokenizer())
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document the copy that stays in its place, itself where it has no copy with a larger id."""
    copies = find_exact_copies(read(spark, sf_dir, "documents"))
    return copies.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("text_digest")).alias("text_sha256"))


def remainder(modulus: int) -> Column:
    """A stable number below ``modulus`` for each document, by which rows are held out of fitting."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def stated_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every place in a document that states a known licence."""
    return find_licences(read(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item: five-word shingles, similarity of 0.8 or more."""
    return find_benchmark_leaks(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of each document; a quarter of them is held out of fitting."""
    docs, held_out = read(spark, sf_dir, "documents"), remainder(4) == 2
    trees = fit_quality(docs, read(spark, sf_dir, "labels").where(~held_out))
    scored = score_quality(docs, trees)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document; a fifth of them is held out of fitting."""
    docs, held_out = read(spark, sf_dir, "documents"), remainder(5) == 0
    found = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity of toxic language in each document."""
    docs = read(spark, sf_dir, "documents")
    return score_toxicity(docs, fit_toxicity(docs, read(spark, sf_dir, "labels")))


def even_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal size, with the place of each in its shard."""
    text = F.coalesce("text", F.lit(""))
    return shard_documents(read(spark, sf_dir, "documents"), 40).select(
        "doc_id", (F.octet_length(text) + F.lit(ROW_BYTES).cast("long")).alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """How many periodic runs each document has, the longest one, and digests of all runs and of the collapsed text."""
    # The longest run; of equally long ones that with the smallest start, then period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    start, length, period = -longest["col2"], longest["length"], -longest["col3"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return find_periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(length * 1000 / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language that hold together most."""
    return mine_phrases(read(spark, sf_dir, "documents"))
