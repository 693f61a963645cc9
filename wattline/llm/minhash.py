"""One-permutation MinHash fingerprints of texts, and how alike two fingerprints are.

The hashes of a text's word shingles are computed once and dealt to bins, of which each keeps its
least hash. An empty bin takes the value of the first filled bin in a fixed random order of its
own, which keeps the bins' agreement an even-handed estimate. Only low bits are stored; agreement
by chance is subtracted again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BINS = 512
BITS = 4


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit hash of each run of ``words`` words; of all words, if there are fewer.

    A-Z are lower-cased and words are separated by ASCII white space.
    """
    tokens = (text or "").encode().lower().split()
    hashes = np.array([*map(xxhash.xxh64_intdigest, tokens)] or [0], dtype=np.uint64)
    count = max(1, len(hashes) - words + 1)
    with np.errstate(over="ignore"):
        mixed = np.zeros(count, np.uint64)
        for k in range(min(words, len(hashes))):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + count]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return mixed ^ (mixed >> np.uint64(29))


@cache
def _donors(bins: int) -> np.ndarray:
    """For each bin, all bins in a random order of its own."""
    return np.argsort(np.random.default_rng(11).random((bins, bins)), axis=1).astype(np.int32)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS, bins: int = BINS, bits: int = BITS) -> np.ndarray:
    """The lowest ``bits`` bits of every bin. ``bins`` is a power of two."""
    hashes = np.sort(shingle_hashes(text, words))
    bin_of = (hashes >> np.uint64(64 - bins.bit_length() + 1)).astype(np.int64)
    first = np.r_[True, bin_of[1:] != bin_of[:-1]]
    filled, least = np.zeros(bins, bool), np.zeros(bins, np.uint8)
    filled[bin_of[first]] = True
    least[bin_of[first]] = (hashes[first] & np.uint64(2 ** bits - 1)).astype(np.uint8)
    out, empty, at, wide = least.copy(), np.flatnonzero(~filled), 0, 8
    while len(empty):
        order = _donors(bins)[empty, at:at + wide]
        good = filled[order]
        found = good.any(axis=1)
        out[empty[found]] = least[order[found, good[found].argmax(axis=1)]]
        empty, at, wide = empty[~found], at + wide, 4 * wide
    return out


def packed(values: np.ndarray, bits: int = BITS) -> str:
    """The bins' bits one after another, as hexadecimal digits."""
    return np.packbits(np.unpackbits(values[:, None], axis=1)[:, 8 - bits:]).tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray, bits: int = BITS) -> float:
    """Estimated share of common shingles, 0 to 1, freed of agreement by chance."""
    chance = 2.0 ** -bits
    return float(np.clip(((a == b).mean() - chance) / (1 - chance), 0, 1))


def compare(rows: DataFrame, text: str = "text", others: dict[str, str] | None = None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Fingerprint ``text`` of every row, and its likeness to other texts of the same row.

    ``others`` maps a name to a column; for each there are ``<name>_fingerprint`` and
    ``near_<name>``. Null counts as empty, and an empty text is like other empty texts only.
    ``keep`` names columns to return in front.
    """
    others = others or {}
    fields = [f for f in rows.schema.fields if f.name in keep]
    names = [f.name for f in fields] + ["fingerprint"] + [x for n in others for x in (f"{n}_fingerprint", f"near_{n}")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [batch.column(len(fields) + k) for k in range(1 + len(others))]
            own = [fingerprint(t.as_py()) for t in texts[0]]
            out = [pa.array([packed(p) for p in own], pa.string())]
            for column in texts[1:]:
                prints = [fingerprint(t.as_py()) for t in column]
                out += [pa.array([packed(p) for p in prints], pa.string()),
                        pa.array([likeness(a, b) for a, b in zip(own, prints)], pa.float64())]
            yield pa.RecordBatch.from_arrays(batch.columns[:len(fields)] + out, names)

    kinds = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] + ["fingerprint string"]
                      + [f"{n}_fingerprint string, near_{n} double" for n in others])
    return rows.select(*[f.name for f in fields], *[F.col(c).cast("string").alias(f"text_{k}")
                                                    for k, c in enumerate((text, *others.values()))]).mapInArrow(run, kinds)
