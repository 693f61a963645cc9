"""Packing tokenised documents into as few fixed-length sequences as possible.

Sequences are completed one at a time around the largest document left. Fillings are tried in order
of waste, those of few and large documents first; one is left out if another dominates it, that is
if a document left over could join it or take the place of some of its documents. A branch ends once
its waste shows that it cannot need fewer sequences than the best packing so far, which at first is
the best-fit one. The search ends after a number of look-ups, and the best packing found stands.
Documents are dealt to groups by a hash, and each group is packed by one task; a group has
thousands of sequences, so what it can waste at its end is small.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattline.session import settle

CAPACITY = 2048
TOKENIZER = "word_bpe_49k.json"
END_ID = 0
#: About so many pieces are packed together.
GROUP_PIECES = 10_000
#: Look-ups of lengths in the search for a better packing: in all, and for fillings of one sum.
LOOKS = 20_000
LOOKS_PER_SUM = 2_000
#: Words whose ids a task remembers.
WORDS_KEPT = 500_000


class WordTokens:
    """Ids of texts, as the tokenizer gives them, put together from those of their words.

    The tokenizer never joins characters across white space, so each word is encoded once and
    remembered. Words of letters only, most of those in a text, are merged by ``tiktoken`` from the
    same vocabulary, which is several times faster; NUL stands for the end of a word there.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        # Printable Latin-1 bytes are written as themselves, the others as U+0100 onwards.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
        ranks = {}
        for token, rank in vocabulary.items():
            ends = token.endswith("</w>") and token != "</w>"
            token = token.removesuffix("</w>") if ends else token
            if all(c in byte for c in token):
                ranks.setdefault(bytes(byte[c] for c in token) + b"\0" * ends, rank)
        self.merges = tiktoken.Encoding("words", pat_str="[^\0]+\0", mergeable_ranks=ranks, special_tokens={})
        self.last = np.zeros(max(ranks.values()) + 1, bool)
        self.last[[rank for token, rank in ranks.items() if token.endswith(b"\0") and len(token) > 1]] = True
        self.mark = {c: self._other([c])[0] for c in ".,"}
        self.known: dict[str, bytes] = {}

    def _other(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, words: list[str]) -> None:
        letters, marks, others = [], [], []
        for word in words:
            stem, mark = (word[:-1], self.mark[word[-1]]) if word[-1:] in self.mark else (word, b"")
            plain = (stem if stem.isascii() else unicodedata.normalize("NFC", stem)).lower()
            # Both steps can add combining marks, where the tokenizer splits. Lower-casing a capital
            # sigma depends on what follows it in Python, but not in the tokenizer.
            if stem.isalpha() and plain.isalpha() and "\u03a3" not in stem:
                letters.append((word, plain))
                marks.append(mark)
            else:
                others.append(word)
        if letters:
            ids = np.array(self.merges.encode_ordinary("\0".join(w for _, w in letters) + "\0"), "<u4")
            ends = (np.flatnonzero(self.last[ids]) + 1) * 4
            data, start = ids.tobytes(), 0
            for (word, _), mark, end in zip(letters, marks, ends.tolist(), strict=True):
                self.known[word] = data[start:end] + mark
                start = end
        if others:
            self.known.update(zip(others, self._other(others)))

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        for text in texts:
            words = (text or "").replace("\n", " ").split(" ")
            try:
                data = b"".join(map(self.known.__getitem__, words))
            except KeyError:
                if len(self.known) > WORDS_KEPT:
                    self.known = {}
                self._learn([w for w in {*words} if w not in self.known])
                data = b"".join(map(self.known.__getitem__, words))
            yield np.frombuffer(data, "<u4")


def token_pieces(docs: DataFrame, path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Per piece ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian, 4 bytes each).

    Every text, null as an empty one, ends in the id 0. Only longer ones are cut, every
    ``capacity`` tokens. ``path`` names the tokenizer's file on the executors.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(path)
        for batch in batches:
            rows: list[tuple] = []
            for doc, ids in zip(batch.column(0).to_pylist(), tokens.encode(batch.column(1).to_pylist())):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                rows += [(doc, at // capacity, at, min(capacity, len(ids) - at), ids[at:at + capacity].tobytes())
                         for at in range(0, len(ids), capacity)]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 5, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def best_fit(counts: Counter, capacity: int) -> list[list[int]]:
    """Each length, largest first, goes where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fits = rooms >> length
            if fits:
                room = length + (fits & -fits).bit_length() - 1
                k = by_room[room].pop()
                rooms ^= (not by_room[room]) << room
                bins[k].append(length)
            else:
                room, k = capacity, len(bins)
                bins.append([length])
            by_room.setdefault(room - length, []).append(k)
            rooms |= 1 << (room - length)
    return bins


def sums(lengths: list[int]) -> int:
    """Sums that some of the lengths give, as bits."""
    found = 1
    for length in lengths:
        found |= found << length
    return found


def raised(bits: int, most: int) -> int:
    """The numbers given as bits, and those up to ``most`` higher."""
    done = 0
    while done < most:
        step = min(done + 1, most - done)
        bits, done = bits | bits << step, done + step
    return bits


class Remaining:
    """Lengths not yet packed: how many of each, and sets of them as bits, in both directions."""

    def __init__(self, counts: Counter, capacity: int, looks: int):
        self.counts, self.capacity, self.looks, self.bits, self.mirrored = Counter(), capacity, looks, 0, 0
        for length, n in counts.items():
            self.add([length], n)

    def add(self, lengths: list[int], n: int) -> None:
        for length in lengths:
            before = self.counts[length]
            self.counts[length] = before + n
            if (before > 0) != (before + n > 0):
                self.bits ^= 1 << length
                self.mirrored ^= 1 << (self.capacity - length)

    def largest(self, most: int) -> int:
        """The largest length left of at most that many tokens, or -1."""
        self.looks -= 1
        return (self.bits & ((2 << most) - 1)).bit_length() - 1 if most > 0 else -1

    def reachable(self, room: int) -> int:
        """Sums up to ``room`` that the lengths left can give, as bits; all, once ``room`` is one."""
        found, every = 1, (2 << room) - 1
        bits = self.bits & every
        while bits and not found >> room:
            length = (bits & -bits).bit_length() - 1
            bits &= bits - 1
            for _ in range(min(self.counts[length], room // length)):
                found |= found << length & every
        return every if found >> room else found

    def pairs(self, total: int, most: int) -> Iterator[list[int]]:
        """Pairs of that sum, of lengths up to ``most``, the largest first."""
        self.looks -= 1
        both = self.bits & (self.mirrored >> (self.capacity - total)) & ((2 << min(most, total)) - 1)
        while both:
            a = both.bit_length() - 1
            if 2 * a < total:
                return
            if 2 * a != total or self.counts[a] > 1:
                yield [a, total - a]
            both ^= 1 << a

    def exactly(self, total: int) -> Iterator[list[int]]:
        """Fillings of that sum, fewer and larger lengths first."""
        least, tries = (self.bits & -self.bits).bit_length() - 1, LOOKS_PER_SUM
        for size in range(max(2, -(-total // max(1, self.largest(total)))), total // least + 1):
            chosen, rest, most = [], total, total
            while tries > 0 and self.looks > 0:
                tries, wanted, length = tries - 1, size - len(chosen), 0
                if wanted > 2:
                    length = self.largest(min(most, rest - least * (wanted - 1)))
                else:
                    for pair in self.pairs(rest, most):
                        self.add(pair, -1)
                        yield [*chosen, *pair]
                        self.add(pair, 1)
                if length * wanted >= rest:
                    self.add([length], -1)
                    chosen.append(length)
                    rest, most = rest - length, length
                elif chosen:
                    length = chosen.pop()
                    self.add([length], 1)
                    rest, most = rest + length, length - 1
                else:
                    break
            self.add(chosen, 1)

    def dominated(self, filling: list[int], waste: int) -> bool:
        """Whether a length left could take the place of some of the filling, or join it."""
        self.looks -= 1
        if self.bits & ((2 << waste) - 1):
            return True
        alone = sum(1 << length for length in {*filling}) | 1
        return bool(self.bits & (raised(sums(filling) & ~alone, waste) | raised(alone, waste) & ~alone))

    def fillings(self, room: int, spare: int) -> Iterator[list[int]]:
        """Undominated ways to fill ``room`` that waste at most ``spare``, from the least waste up.

        What this yields, like what ``exactly`` does, isn't left until it is asked for more.
        """
        if self.largest(room) <= 0:
            yield []
            return
        reachable = self.reachable(room)
        for total in range(room, max(0, room - spare - 1), -1):
            if self.bits >> total & 1:
                self.add([total], -1)
                yield [total]
                self.add([total], 1)
                return
            if reachable >> total & 1:
                yield from (f for f in self.exactly(total) if not self.dominated(f, room - total))


def complete(counts: Counter, capacity: int = CAPACITY, looks: int = LOOKS) -> list[list[int]]:
    """Lengths of each sequence, by bin completion; at worst the best-fit packing.

    ``looks`` bounds the look-ups beyond a few for each sequence.
    """
    best, total = best_fit(counts, capacity), sum(length * n for length, n in counts.items())
    left = Remaining(counts, capacity, looks + 20 * len(best))
    spare = (len(best) - 1) * capacity - total
    path: list[tuple[int, Iterator[list[int]], list[int]]] = []
    while spare >= 0 and left.looks > 0:
        largest = left.largest(capacity)
        if largest <= 0:
            best, spare = [[first, *filling] for first, _, filling in path], spare - capacity
        else:
            left.add([largest], -1)
            path.append((largest, left.fillings(capacity - largest, spare), [capacity - largest]))
        while path:
            largest, ways, before = path.pop()
            spare += capacity - largest - sum(before)
            filling = next((f for f in ways if capacity - largest - sum(f) <= spare), None)
            if filling is not None:
                path.append((largest, ways, filling))
                spare -= capacity - largest - sum(filling)
                break
            left.add([largest], 1)
        else:
            break
    return best


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, its place in that sequence, without gaps.

    Needs the columns ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); all columns are
    returned. An empty table gives an empty result.
    """
    groups = max(1, round(pieces.count() / group_pieces))
    own = pieces.columns

    def run(rows: pa.Table) -> pa.Table:
        group = rows.column("packed_with")[0].as_py()
        lengths = rows.column("length").to_numpy()
        order = np.lexsort((rows.column("piece").to_numpy(), rows.column("doc_id").to_numpy(), lengths))[::-1]
        at = np.searchsorted(-lengths[order], -np.arange(capacity + 1)).tolist()
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for k, filled in enumerate(complete(Counter(lengths.tolist()), capacity)):
            used = 0
            for length in filled:
                row, at[length] = order[at[length]], at[length] + 1
                sequence[row], offset[row] = (group << 32) + k, used
                used += length
        return rows.select(own).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes) + ", sequence_id bigint, offset bigint"
    dealt = pieces.withColumn("packed_with", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("packed_with").applyInArrow(run, schema)


def pack_documents(docs: DataFrame, path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise ``docs`` and pack all pieces; ``ids`` holds each piece's tokens."""
    return pack(settle(token_pieces(docs, path, capacity), "token_pieces"), capacity)
