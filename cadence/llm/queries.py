"""Named queries over the corpus tables: each applies one operator to a whole table and
reports its result as ids, counts and digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import chat, credentials, language, lexical_search, mixing, near_duplicates, packing, personal_data, quality_model, quality_rules, repeated_passages, vector_duplicates


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def chat_formatting(spark: SparkSession, tables_dir: str, turns: DataFrame | None = None) -> DataFrame:
    """Format every conversation; counts and digests are read back from the formatted text.

    ``turns`` replaces the stored conversations, e.g. to add some.
    """
    turns = _table(spark, tables_dir, "conversations") if turns is None else turns
    texts = chat.format_conversations(turns).select(
        "conv_id", "valid", chat.formatted_text(F.col("segments")).alias("text"), chat.loss_text(F.col("segments")).alias("loss")
    )
    read = texts.withColumn("turns", chat.parse_turns(F.col("text")))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "valid",
    )


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 in turn takes."""
    mix = mixing.mix_sources(_table(spark, tables_dir, "documents"))
    taken = F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).cast("long")
    return mix.groupBy("doc_id", "size", "source_size", "target").agg(taken.alias("taken"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    judged = quality_rules.apply_rules(_table(spark, tables_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    how = near_duplicates.Similarity(shingle_words=3, percent=85)
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), how)


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that repeat in the corpus."""
    left = repeated_passages.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return left.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of the same label with a cosine of at least 0.98."""
    return vector_duplicates.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def sequence_packing(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.tokenize(_table(spark, tables_dir, "documents"), tokenizer, packing.Capacity().tokens)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _fold(folds: int) -> Column:
    """A fixed fold of each document, from its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw a quarter of them."""
    docs = _table(spark, tables_dir, "documents")
    model = language.fit_languages(docs.where(_fold(4) != 2))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, by a model that never saw a fifth of the labels."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").where(_fold(5) != 0).select("doc_id", "quality")
    scores = quality_model.score_quality(docs, quality_model.fit_quality(docs.join(labels, "doc_id")))
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def _listed(spans: str | Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count_of(spans: str | Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of pattern matches, and where all of it is."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    counts = [_count_of("seeds", kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("seeds"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find what leaked into the corpus."""
    return lexical_search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of pattern matches, where all secrets are, and how many
    of them are live. A source owns its documents, and each distinct text is a repository."""
    found = credentials.find_secrets(_table(spark, tables_dir, "documents"), owner=F.col("source"), repository=F.col("text"))
    matched = F.filter("spans", lambda s: s["matched"])
    counts = [_count_of(matched, kind).alias(f"n_{kind}") for kind in credentials.KINDS]
    live = F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live")
    return found.select("doc_id", *counts, F.sha2(_listed(matched), 256).alias("base_sha256"), _listed("spans").alias("spans"), live)
