"""Byte-level BPE encoding and decoding of texts of any length.

A long text is read in overlapping chunks, all at once. Each chunk is split into pre-tokens from
its own start; where two neighbouring chunks have a pre-token boundary in common within their
overlap, both go on alike, so the text can be cut there. Chunks that do not meet, because one
pre-token spans the overlap, are cut at the first run of letters or digits that ends in the later
one. The pieces between cuts are encoded independently and their ids put together. A text of one
chunk is one piece and is not shuffled.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS = "byte_bpe_50k.tiktoken"
#: Splits a text into pre-tokens, as published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A run of letters or digits ends its pre-token, wherever splitting began.
CERTAIN = r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})"
CHUNK = 32_768
OVERLAP = 1_024


def encoding(path: str | None = None) -> tiktoken.Encoding:
    """The encoding of a file of ranks, by default the one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _boundaries(chunks: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Pre-token starts within the overlaps at a chunk's start (``head``) and end (``tail``), and the
    first that does not depend on where splitting began (``sure``). ``tail`` begins after that one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, certain = regex.compile(PATTERN), regex.compile(CERTAIN)
        for batch in batches:
            start = [m * chunk for m in batch.column(1).to_pylist()]
            sure = [m and s + m.start() for s, m in zip(start, map(certain.search, batch.column(2).to_pylist()))]
            # White space is split by what follows it, so a piece must not end in it.
            found = [[x for m in split.finditer(t) if not t[(x := m.start()) - 1:x].isspace()]
                     for t in batch.column(2).to_pylist()]
            head = [[s + x for x in xs if x < overlap] for s, xs in zip(start, found)]
            # A contraction cut off by the chunk's end looks like two pre-tokens, so the last characters don't count.
            tail = [[s + x for x in xs if chunk <= x < chunk + overlap - 3 and (s == 0 or first is not None and s + x >= first)]
                    for s, xs, first in zip(start, found, sure)]
            places = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(head, places), pa.array(tail, places),
                                              pa.array(sure, pa.int64())], ["body", "k", "head", "tail", "sure"])

    return chunks.mapInArrow(run, "body bigint, k int, head array<bigint>, tail array<bigint>, sure bigint")


def _pieces(long: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """``doc_id``, ``body``, ``k`` and ``text`` of the pieces of long texts."""
    chunks = long.select("body", F.expr(f"explode(sequence(0, int((length(text) - 1) div {chunk})))").alias("k"), "text").select(
        "body", "k", F.expr(f"substring(text, k * {chunk} + 1, {chunk + overlap})").alias("text")).repartition("body", "k")
    cuts = (_boundaries(chunks, chunk, overlap).groupBy("body")
            .agg(F.array_sort(F.collect_set(F.struct("k", "head", "tail", "sure"))).alias("c"))
            .selectExpr("body", "transform(slice(c, 2, size(c)), (x, i) -> coalesce(array_min("
                                "array_intersect(c[i].tail, x.head)), x.sure)) as met")
            .selectExpr("body", "array_sort(array_distinct(array_compact(concat(array(0L), met)))) as cuts"))
    return (long.join(cuts, "body").select("doc_id", "body", "text", "cuts", F.posexplode("cuts").alias("k", "start"))
            .selectExpr("doc_id", "body", "k", "substring(text, int(start) + 1, "
                        "int(coalesce(get(cuts, k + 1), length(text)) - start)) as text"))


def _encoded(rows: DataFrame, path: str | None) -> DataFrame:
    """``rows`` with ``ids`` in place of their last column, ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoding(path)
        for batch in batches:
            ids = [np.array(known.encode_ordinary(t.as_py() or ""), "<u4").tobytes() for t in batch.columns[-1]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(ids, pa.binary())], [*batch.schema.names[:-1], "ids"])

    return rows.mapInArrow(run, ", ".join(f"{n} {t}" for n, t in rows.dtypes[:-1]) + ", ids binary")


def encode(docs: DataFrame, path: str | None = None, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id`` and ``ids``, four little-endian bytes each, of every row's whole text.

    Null counts as empty; strings that name special tokens are ordinary text. ``path`` names the
    file of ranks on the executors.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    long = docs.where(is_long).select("doc_id", F.xxhash64("text").alias("body"), "text")
    parts = _encoded(_pieces(long, chunk, overlap).repartition("body", "k"), path)
    # Repeated rows have each piece several times; they are told apart again by their number.
    whole = (parts.groupBy("doc_id", "body").agg(F.array_sort(F.collect_set(F.struct("k", "ids"))).alias("parts"),
                                                 F.count_if(F.col("k") == 0).alias("rows"))
             .selectExpr("doc_id", "unhex(array_join(transform(parts, p -> hex(p.ids)), '')) as ids",
                         "explode(sequence(1L, rows)) as row").drop("row"))
    return _encoded(docs.where(~is_long), path).unionByName(whole)


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``encoded`` with ``data``: the bytes of its ``ids`` one after another."""
    at = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoding(path)
        for batch in batches:
            data = [known.decode_bytes(np.frombuffer(x.as_py(), "<u4").tolist()) for x in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], [*batch.schema.names, "data"])

    return encoded.mapInArrow(run, ", ".join(f"`{n}` {t}" for n, t in encoded.dtypes) + ", data binary")
