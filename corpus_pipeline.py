"""From raw documents to packed training sequences.

Quality rules, near-duplicate removal, redaction of personal data, mixing of the sources and
packing run one after the other; each stage works on all that the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import mixing, near_duplicates, packing, personal_data, quality_rules
from cadence.sinks.files import intermediates_removed, materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles, the one with the
    smallest doc_id; of rows that repeat an id, one."""
    found = near_duplicates.near_duplicates(docs).where("kept").select("doc_id")
    kept = docs.join(found, "doc_id", "left_semi").select(*docs.columns)
    repeated = not docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    return kept.dropDuplicates(["doc_id"]) if repeated else kept


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    clean = personal_data.redact(docs, personal_data.find_personal_data(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, or up to three times. Rows that
    repeat an id are taken equally often."""
    mix = mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("_id"))
    passes = mix.agg(F.ceil(F.count_if("taken") / F.count_if(F.col("copy") == 0)).cast("int").alias("_passes"))
    taken = docs.join(passes.where("_passes > 0"), F.col("doc_id") == F.col("_id"))
    return taken.select(*docs.columns, F.explode(F.array_repeat(F.lit(0), F.col("_passes"))).alias("_pass")).drop("_pass")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, in pieces with their place in sequences of 2048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.tokenize(docs, tokenizer))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        with intermediates_removed():
            docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"), keep=True)
    return docs
