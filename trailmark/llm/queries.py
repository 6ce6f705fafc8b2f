"""Corpus jobs over a folder of tables: each takes (spark, root) and returns a result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm.chat import digest_conversations, format_conversations
from trailmark.llm.decontamination import contamination_report
from trailmark.llm.filter_audit import audit_filters
from trailmark.llm.importance import importance_ranks
from trailmark.llm.line_dedup import drop_repeated_lines
from trailmark.llm.near_dedup import near_duplicates
from trailmark.llm.nearest import nearest_vectors
from trailmark.llm.packing import Limits, pack_documents
from trailmark.llm.passages import repeated_passages
from trailmark.llm.pieces import tokenizer_text
from trailmark.llm.sharding import shard_by_size
from trailmark.llm.storage import new_folder, read
from trailmark.llm.token_counts import count_tokens
from trailmark.llm.token_files import read_token_files, write_token_files
from trailmark.llm.toxicity import score_toxicity, train

# Sequences of up to 2048 tokens, however short the documents in them.
FULL = Limits(tokens=2048, segments=2048, loss_tokens=2048)
WORD_TOKENIZER, BYTE_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json"


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return count_tokens(read(spark, root, "documents"), tokenizer_text(WORD_TOKENIZER))


def token_file_digest(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token-id files and check-sum what is read back."""
    path = new_folder(spark, "token-files")
    write_token_files(read(spark, root, "documents"), path, tokenizer_text(BYTE_TOKENIZER), end_id=0)
    return read_token_files(spark, path, with_ids=False)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines kept and dropped per document, with a digest of the text that stays."""
    return (drop_repeated_lines(read(spark, root, "documents"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut and packed into training sequences of 2048 tokens."""
    return pack_documents(read(spark, root, "documents"), tokenizer_text(WORD_TOKENIZER), end_id=1, limits=FULL, with_ids=False)


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of other documents, and where."""
    return repeated_passages(read(spark, root, "documents"))


def size_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document in one of eight shards of near equal bytes."""
    return (shard_by_size(read(spark, root, "documents"), shards=8)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document comes from benchmark items, and whether that is too much."""
    report = contamination_report(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return report.select("doc_id", "n_words", "n_hit", "n_items",
                         F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that a fifth of the documents is held out from."""
    docs = read(spark, root, "documents")
    model = train(docs, read(spark, root, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return nearest_vectors(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles."""
    return near_duplicates(read(spark, root, "documents"), least=0.85)


def filter_effects(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove, per language and order of application."""
    return audit_filters(read(spark, root, "documents"), read(spark, root, "labels"))


def conversation_digest(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Store ``turns`` as token ids with a loss mask and check-sum what is read back."""
    path, tokenizer = new_folder(spark, "conversations"), tokenizer_text(BYTE_TOKENIZER)
    format_conversations(turns, tokenizer).write.parquet(path)
    return digest_conversations(spark, path, tokenizer)


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """The tenth of all documents drawn to resemble the benchmark, with every document's weight."""
    return importance_ranks(read(spark, root, "documents"), read(spark, root, "benchmark"), percent=10)
