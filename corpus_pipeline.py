"""From raw documents to packed training sequences, one written table after another.

Each stage takes ``(spark, docs, folder)``: the documents the stage before it kept, and the folder
of input tables. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import language, line_dedup, packing, personal_data, simhash
from wattline.session import settle
from wattline.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars`` as it is after a change of the texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a recognised language; the others are empty or hold no letter."""
    return language.keep_recognised(docs, language.fit(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first of equal or nearly equal lines; documents left without any text go."""
    return _measured(line_dedup.drop_repeated_lines(docs).where("trim(translate(text, '\t\r\n', '   ')) <> ''"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest ``doc_id``, of several
    texts under it the first by hash. Rows that repeat count as near duplicates too."""
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    near = simhash.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    near = settle(near.groupBy(F.col("doc_id").alias("row_key"), "component_id").agg(F.count("*").alias("rows")), "near_rows")
    named = near.join(keyed.select("row_key", "doc_id").distinct(), "row_key")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    others = near.join(first, near.row_key == F.col("first.row_key"), "left_anti").select("row_key")
    again = near.where("rows > 1").select("row_key")
    kept = keyed.select("row", "row_key").join(others, "row_key", "left_anti")
    once = kept.join(again, "row_key", "left_anti").unionByName(kept.join(again, "row_key", "left_semi").dropDuplicates(["row_key"]))
    return once.select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _measured(personal_data.mask(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``; each result is written and reread."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, folder), f"corpus-{name}")
    return docs
