"""Ready-made queries over a folder of tables: ``documents``, ``pages``, ``labels``,
``benchmark``, ``conversations`` and ``embeddings``.

Each takes ``(spark, tables_dir)``, applies one operator of this package to its
whole table and returns a row per document, page or conversation, with digests
where the operator's own output is text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import (
    chat, conversation_repair, decontaminate, exact_dedup, hard_negatives, html_extract, line_dedup, packing, quality, secrets, sharding, simhash, toxicity,
)
from tallyworks.sources.tables import read_table


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents for toxicity; one labelled document in five is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = docs.where(~held_out).join(labels, "doc_id").select(F.col("doc_id").alias("row_id"), "text", "toxic")
    model = toxicity.train_toxicity(labelled)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines that five or more documents hold; digest of what is left of each document."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: counts by kind, and every span as ``kind:start:end``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", secrets.find_secrets("text").alias("_spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("_spans", lambda s: s["kind"] != "literal")
    return docs.select(
        "doc_id", count("assign"), count("access"), count("hex"), _sha256(listed(fixed)).alias("base_sha256"), listed(F.col("_spans")).alias("spans"), count("literal")
    )


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_extract.extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight contiguous shards of near equal bytes."""
    placed = sharding.shard_by_bytes(read_table(spark, tables_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of all documents and whether each is kept."""
    judged = quality.judge_quality(read_table(spark, tables_dir, "documents"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & F.col("kept")).alias("kept"), "failed_rules",
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash of all documents and the group of near-duplicates each is in."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048, 4096 or 8192 bytes."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in 13-word windows of benchmark items."""
    found = decontaminate.contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), window_words=13)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"), decontaminate.is_contaminated().alias("contaminated"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) for training, then read turns and loss text back from the result."""
    made = chat.format_conversations(turns)
    read = made.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("_turns"), chat.read_loss(F.col("formatted"), F.col("loss_spans")).alias("_loss"))
    told = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"), _sha256(told).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"), _sha256(F.col("_loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts among all documents, and the one document of each that stays."""
    return exact_dedup.exact_duplicate_groups(read_table(spark, tables_dir, "documents"))


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each of ``conversations`` (conv_id) from its ``turns``; one without turns has zeros and empty texts."""
    told = F.array_join(F.transform("repaired", lambda turn: F.concat_ws(":", turn["role"], turn["text"])), "\n")
    repaired = conversation_repair.repair_conversations(turns)
    joined = conversations.select("conv_id").distinct().join(repaired, "conv_id", "left")
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), _sha256(F.coalesce(told, F.lit(""))).alias("repaired_sha256"))


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth row of ``embeddings`` (vec_id, label, embedding), searched among all rows."""
    rows = embeddings.select("vec_id", "label", F.col("embedding").alias("vector"))
    return hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 100 == 0)
