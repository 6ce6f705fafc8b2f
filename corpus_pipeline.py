"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, root): ``docs`` is what the stage
before it kept, ``root`` the folder with the other tables.  All stages but the
last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm.decontamination import without_contaminated
from trailmark.llm.line_dedup import without_repeated_lines
from trailmark.llm.near_dedup import without_near_duplicates
from trailmark.llm.packing import Limits, pack_documents
from trailmark.llm.pieces import tokenizer_text
from trailmark.llm.storage import read, stored
from trailmark.llm.toxicity import train, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    return without_toxic(docs, train(docs, read(spark, root, "labels")))


def drop_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that an earlier document holds; n_chars follows the text."""
    out = without_repeated_lines(docs)
    return out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if (
        "n_chars" in docs.columns) else out


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that do not hold too much of a benchmark."""
    return without_contaminated(docs, read(spark, root, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, cut and placed in sequences of 2048."""
    return pack_documents(docs, tokenizer_text("word_bpe_49k.json"), end_id=1,
                          limits=Limits(tokens=2048, segments=2048, loss_tokens=2048))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``, each stored before the next one reads it."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
