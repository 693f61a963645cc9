"""Alignment of the tokens that two tokenizers give for one text.

Both token sequences cover the same bytes. Where a token of each ends at the same byte, the text is
cut, and the tokens between two cuts form a group. Most groups are one token of each, so the end
positions are compared in stretches at the present shift between the two sequences, each stretch
twice as long as the last; at a difference, the next common end is found token by token and the
shift follows from it.

Tokens that share a group are linked. How many documents link a pair is counted for blocks of
documents first, so that what is shuffled grows with the distinct pairs of blocks, not with tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm import byte_bpe
from wattline.session import settle

PIECES = "piece_bpe_32k.model"
#: Tokens whose documents are returned at a time, and distinct links of documents that share a block.
TOKENS = 200_000
BLOCK_LINKS = 4_000_000
#: Links of a group from which on equal ones are counted instead of listed.
MANY_LINKS = 65_536
COLUMNS = [("doc_id", pa.int64(), "bigint"), ("n_a", pa.int64(), "bigint"), ("n_b", pa.int64(), "bigint"),
           ("n_groups", pa.int64(), "bigint"), ("n_links", pa.int64(), "bigint"), ("groups", pa.string(), "string"),
           ("block", pa.int64(), "bigint"), ("links", pa.binary(), "binary"), ("times", pa.binary(), "binary"),
           ("pairs", pa.list_(pa.int64()), "array<bigint>"), ("docs", pa.list_(pa.int64()), "array<bigint>")]


def irregular_groups(a: list[int], b: list[int]) -> list[tuple[int, int, int, int]]:
    """Groups that aren't one token of each, as slices of both sequences, from their tokens' ends."""
    found, i, shift, n = [], 0, 0, len(a)
    while i < n:
        step = 2
        while i < n and a[i:i + step] == b[i + shift:i + shift + step]:
            i += step
            step *= 2
        while step > 1:
            step //= 2
            if a[i:i + step] == b[i + shift:i + shift + step]:
                i += step
        if i >= n:
            break
        first, start, j = i, i + shift, i + shift
        while a[i] != b[j]:
            if a[i] < b[j]:
                i += 1
            else:
                j += 1
        i, j = i + 1, j + 1
        shift = j - i
        found.append((first, i, start, j))
    return found


def group_starts(tokens: int, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Where groups start in a sequence whose irregular groups are given."""
    starts, inner = np.ones(tokens, bool), end - first - 1
    starts[np.repeat(first + 1 - np.cumsum(inner) + inner, inner) + np.arange(inner.sum())] = False
    return np.flatnonzero(starts)


def linked_pairs(a: np.ndarray, b: np.ndarray, starts_a: np.ndarray, starts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked pairs of ids, as ``a * 2 ** 32 + b``, and how often each is linked."""
    a, b = a.astype(np.int64) << 32, b.astype(np.int64)
    high, wide = np.diff(starts_a, append=len(a)), np.diff(starts_b, append=len(b))
    size = high * wide
    few = size <= MANY_LINKS
    of = np.repeat(np.flatnonzero(few), size[few])
    at = np.arange(len(of)) - np.repeat(np.cumsum(size[few]) - size[few], size[few])
    pairs, times = np.unique(a[starts_a[of] + at // wide[of]] + b[starts_b[of] + at % wide[of]], return_counts=True)
    if few.all():
        return pairs, times
    keys, counts = [pairs], [times]
    for k in np.flatnonzero(~few).tolist():
        (x, of_x), (y, of_y) = (np.unique(ids[start:start + n], return_counts=True) for ids, start, n in (
            (a, starts_a[k], high[k]), (b, starts_b[k], wide[k])))
        keys.append(np.add.outer(x, y).ravel())
        counts.append(np.multiply.outer(of_x, of_y).ravel())
    pairs, at = np.unique(np.concatenate(keys), return_inverse=True)
    times = np.zeros(len(pairs), np.int64)
    np.add.at(times, at, np.concatenate(counts))
    return pairs, times


class Aligner:
    """Both tokenizers, with the bytes and the decimal number of every token."""

    def __init__(self, ranks: str | None = None, pieces: str | None = None):
        self.a = byte_bpe.encoding(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces or os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
        size = self.b.get_piece_size()
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()
                        for k, piece in enumerate(map(self.b.id_to_piece, range(size)))]
        self.width_b = np.array([*map(len, self.bytes_b)])
        self.width_a = np.array([len(self.a.decode_single_token_bytes(k)) for k in range(self.a.n_vocab)])
        self.inner, self.last_a, self.last_b = (np.array([f"{k}{mark}".encode() for k in range(max(size, self.a.n_vocab))]) for mark in ",|;")

    def align(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids by both tokenizers and where groups start; none if the bytes they stand for differ."""
        b = self.b.encode(text) if text else []
        if b"".join(map(self.bytes_b.__getitem__, b)) != f" {text}".encode():
            return (np.zeros(0, np.int64),) * 4
        a, b = np.array(self.a.encode_ordinary(f" {text}")), np.array(b)
        groups = irregular_groups(self.width_a[a].cumsum().tolist(), self.width_b[b].cumsum().tolist())
        first_a, end_a, first_b, end_b = np.array(groups, np.int64).reshape(-1, 4).T
        return a, b, group_starts(len(a), first_a, end_a), group_starts(len(b), first_b, end_b)

    def written(self, a: np.ndarray, b: np.ndarray, starts_a: np.ndarray, starts_b: np.ndarray) -> str:
        """All groups: ids joined by commas, a bar between the two tokenizers, semicolons between groups."""
        if not len(a):
            return ""
        ends_a, ends_b = np.append(starts_a[1:], len(a)), np.append(starts_b[1:], len(b))
        at_a = np.arange(len(a)) + np.repeat(starts_b, ends_a - starts_a)
        at_b = np.arange(len(b)) + np.repeat(ends_a, ends_b - starts_b)
        out = np.empty(len(a) + len(b), self.inner.dtype)
        out[at_a], out[at_b] = self.inner[a], self.inner[b]
        out[at_a[ends_a - 1]], out[at_b[ends_b - 1]] = self.last_a[a[ends_a - 1]], self.last_b[b[ends_b - 1]]
        return out.tobytes().translate(None, b"\0")[:-1].decode()


class PairNumbers:
    """Numbers pairs in the order they first come, and counts the documents that hold each."""

    def __init__(self):
        self.pairs, self.numbers, self.docs, self.links = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), 0

    def of(self, pairs: np.ndarray) -> np.ndarray:
        self.links += len(pairs)
        pairs, place, docs = np.unique(pairs, return_inverse=True, return_counts=True)
        at = np.searchsorted(self.pairs, pairs)
        new = np.append(self.pairs, -1)[at] != pairs
        numbers = np.append(self.numbers, 0)[at]
        numbers[new] = len(self.pairs) + np.arange(new.sum())
        self.pairs, self.numbers = np.insert(self.pairs, at[new], pairs[new]), np.insert(self.numbers, at[new], numbers[new])
        self.docs = np.append(self.docs, np.zeros(new.sum(), np.int64))
        self.docs[numbers] += docs
        return numbers[place]


def packed(numbers: np.ndarray) -> bytes:
    """Four bytes a number, the lowest bytes of all numbers first, as most others are zero."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def align(docs: DataFrame, ranks: str | None = None, pieces: str | None = None) -> DataFrame:
    """Each row's tokens by a byte-level and a piece tokenizer, in ``groups`` that cover the same bytes.

    The piece tokenizer puts a space before a text, so the other gets one too. Returns ``doc_id``,
    the numbers of tokens, groups and links, and ``groups`` as text. Rows whose text is null, empty
    or changed by a tokenizer have no tokens. ``ranks`` and ``pieces`` name the tokenizers' files on
    the executors. The other columns, and rows with ``pairs``, are for ``count_links``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, numbers, block = Aligner(ranks, pieces), PairNumbers(), TaskContext.get().partitionId() << 32
        names, kinds = [name for name, _, _ in COLUMNS], [kind for _, kind, _ in COLUMNS]

        def made(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        def numbered(rows: list[tuple], found: list[np.ndarray]) -> pa.RecordBatch:
            ends = np.cumsum([len(pairs) for pairs, _ in found])
            out = []
            for row, (_, times), own in zip(rows, found, np.split(numbers.of(np.concatenate([p for p, _ in found])), ends[:-1])):
                order = np.argsort(own)
                out.append((*row, block, packed(np.diff(own[order], prepend=0)), packed(times[order]), None, None))
            return made(out)

        rows, found, tokens = [], [], 0
        for batch in batches:
            for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                aligned = aligner.align(text or "")
                found.append(linked_pairs(*aligned))
                rows.append((doc, *map(len, aligned[:3]), int(found[-1][1].sum()), aligner.written(*aligned)))
                tokens += len(aligned[0]) + 100
                if tokens > TOKENS:
                    yield numbered(rows, found)
                    rows, found, tokens = [], [], 0
                    if numbers.links > BLOCK_LINKS:
                        yield made([(*[None] * 6, block, None, None, numbers.pairs[np.argsort(numbers.numbers)], numbers.docs)])
                        numbers, block = PairNumbers(), block + 1
        if rows:
            yield numbered(rows, found)
        yield made([(*[None] * 6, block, None, None, numbers.pairs[np.argsort(numbers.numbers)], numbers.docs)])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, ", ".join(f"{name} {kind}" for name, _, kind in COLUMNS))


def count_links(aligned: DataFrame) -> DataFrame:
    """The documents of ``align`` with ``n_best`` and ``count_sum``.

    A pair's count is the number of documents that link it. ``count_sum`` adds it up over a
    document's links, and ``n_best`` counts links than which none of their first token has a higher
    count. Columns added to the result of ``align`` are kept, dropped ones may only be ``groups``.
    """
    aligned = settle(aligned, "aligned_tokens")
    held = aligned.where("pairs is not null").select(F.col("block").alias("of"), F.posexplode(F.arrays_zip("pairs", "docs")).alias("number", "x")).select(
        "of", "number", F.col("x.pairs").alias("pair"), F.col("x.docs").alias("docs"))
    counts = held.groupBy("pair").agg(F.sum("docs").alias("count"))
    most = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("count").alias("most"))
    counts = counts.join(most, F.shiftright("pair", 32) == F.col("a")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    known = held.join(counts, "pair").select("of", "number", "count", "best")
    own = [c for c in aligned.columns if c not in ("block", "links", "times", "pairs", "docs")]

    def look_up(rows: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("number")
        count, best = known["count"].to_numpy(), known["best"].to_numpy().astype(np.int64)
        sums = []
        for links, times in zip(rows["links"].to_pylist(), rows["times"].to_pylist()):
            at, times = unpacked(links).cumsum(), unpacked(times)
            sums.append((int(times @ best[at]), int(times @ count[at])))
        n_best, count_sum = zip(*sums) if sums else ((), ())
        return (rows.select(own).append_column("n_best", pa.array(n_best, pa.int64()))
                .append_column("count_sum", pa.array(count_sum, pa.int64())))

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in aligned.select(own).dtypes)
    return (aligned.where("links is not null").groupBy("block").cogroup(known.groupBy("of"))
            .applyInArrow(look_up, f"{kinds}, n_best bigint, count_sum bigint"))
