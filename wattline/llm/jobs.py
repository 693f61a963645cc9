"""Jobs over a folder of tables: each applies one operator to a whole table.

They return digests and counts of what the operators produce, so that results can be compared
without moving the texts themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import (alignment, byte_bpe, chat, exact_search, html_text, infill, language, line_dedup, nearest, packing,
                          personal_data, simhash)
from wattline.session import settle
from wattline.sources.tables import read_table


def _per_row(df: DataFrame, make: Callable[..., tuple], columns: list[tuple[str, pa.DataType, str]]) -> DataFrame:
    """One output row for each row of ``df``: its first column, then what ``make`` gives for the rest."""
    first = df.schema.fields[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [make(*(v.as_py() for v in row)) for row in zip(*batch.columns[1:])]
            values = zip(*made) if made else [()] * len(columns)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(v, kind) for v, (_, kind, _) in zip(values, columns))],
                                             [first.name, *(name for name, _, _ in columns)])

    return df.mapInArrow(run, ", ".join([f"{first.name} {first.dataType.simpleString()}", *(f"{n} {t}" for n, _, t in columns)]))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = html_text.extract(read_table(spark, folder, "pages"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest document it is linked to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and digests of their ids and of the bytes they decode to."""
    decoded = byte_bpe.decode(byte_bpe.encode(read_table(spark, folder, "documents")))
    return decoded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back: digests of all turns and of what is learned."""

    def digests(text: str, generated: list[dict]) -> tuple:
        turns = chat.read_back(text)
        learned = "".join(chat.unescape(text[s["start"]:s["end"]]) for s in generated)
        said = hashlib.sha256("".join(f"{role}\n{words}\n" for role, words in turns).encode())
        return len(turns), said.hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)

    return _per_row(chat.format_conversations(turns), digests, [
        ("n_turns", pa.int64(), "bigint"), ("turns_sha256", pa.string(), "string"), ("loss_chars", pa.int64(), "bigint"),
        ("loss_sha256", pa.string(), "string"), ("formatted_chars", pa.int64(), "bigint")])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.identify(docs, language.fit(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of pattern matches, and all spans."""

    def digest(patterns: list[dict], spans: list[dict]) -> tuple:
        base, every = ([(s["kind"], s["start"], s["end"]) for s in found] for found in (patterns, spans))
        return (*(sum(kind == k for kind, _, _ in base) for k in personal_data.KINDS), personal_data.digest(base),
                personal_data.listed(every))

    return _per_row(personal_data.spans_of(read_table(spark, folder, "documents")), digest, [
        *((f"n_{kind}", pa.int64(), "bigint") for kind in personal_data.KINDS),
        ("base_sha256", pa.string(), "string"), ("spans", pa.string(), "string")])


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with only those lines that no earlier line equals or nearly equals."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every tokenised document in sequences of at most 2048 tokens."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"))
    pieces = settle(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "token_pieces")
    return packing.pack(pieces)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of tokens by two tokenizers in every document, and how common their links are."""
    aligned = alignment.align(read_table(spark, folder, "documents"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    found = alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and restored from that."""
    made = infill.fill_in_middle(read_table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(infill.restored(), 256).alias("restored_sha256"))


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors with the highest integer inner product for every fiftieth vector."""
    return exact_search.highest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
