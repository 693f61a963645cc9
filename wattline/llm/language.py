"""Language identification with a small convolutional network over bytes.

A text is read in fixed windows of bytes. Filters two, three and four bytes wide slide over a
window, each filter keeps its strongest response, and a softmax over those gives the language.
The network is trained in numpy on a bounded sample of labelled texts; a text's scores are the
mean over all its windows, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: About so many labelled texts per language are learned from, one piece of each.
SAMPLE_PER_LANGUAGE = 1_000
PIECE_CHARS = 1_024
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """``table`` has a row for each byte with its share in every filter at every offset."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray
    pairs: list | None = None

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width the filters' responses: window, position, filter."""
        looked_up, col = self.table[windows], 0
        for width in WIDTHS:
            span = windows.shape[1] - width + 1
            total = looked_up[:, :span, col:col + FILTERS].copy()
            for k in range(1, width):
                total += looked_up[:, k:k + span, col + k * FILTERS:col + (k + 1) * FILTERS]
            col += width * FILTERS
            yield total

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Softmax of each window; two bytes are looked up at once."""
        if self.pairs is None:
            self.pairs = [self._looked_up(at, width) for at, width in zip(np.cumsum((0, *WIDTHS)), WIDTHS)]
        single = windows.astype(np.intp)
        double = single[:, :-1] * 256 + single[:, 1:]
        pooled = []
        for width, tables in zip(WIDTHS, self.pairs):
            span, total = windows.shape[1] - width + 1, None
            for k, table in tables:
                part = np.take(table, (double if len(table) > 256 else single)[:, k:k + span], axis=0)
                total = part if total is None else np.add(total, part, out=total)
            pooled.append(total.max(axis=1))
        return _softmax(np.maximum(np.concatenate(pooled, axis=1) + self.bias, 0) @ self.dense + self.offset)

    def _looked_up(self, at: int, width: int) -> list[tuple[int, np.ndarray]]:
        own = [self.table[:, (at + k) * FILTERS:(at + k + 1) * FILTERS] for k in range(width)]
        return [(k, (own[k][:, None] + own[k + 1][None]).reshape(-1, FILTERS) if k + 1 < width
                 else np.ascontiguousarray(own[k])) for k in range(0, width, 2)]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def windows_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's bytes, A-Z lower-cased, in rows of ``WINDOW`` padded with zeros; their lengths."""
    data = np.frombuffer(text.encode().lower(), dtype=np.uint8)
    rows = max(1, -(-len(data) // WINDOW))
    out = np.zeros(rows * WINDOW, dtype=np.uint8)
    out[:len(data)] = data
    return out.reshape(rows, WINDOW), np.minimum(WINDOW, len(data) - WINDOW * np.arange(rows))


def train(texts: list[str], labels: list[str], steps: int = 500, batch: int = 64, seed: int = 7) -> ByteNetwork:
    """Fit the network by Adam on random windows, as many of each language, some of them short."""
    rng, languages = np.random.default_rng(seed), sorted(set(labels))
    of = [[t.encode().lower() for t, x in zip(texts, labels) if x == lang and t] or [b" "] for lang in languages]
    columns, filters = sum(WIDTHS) * FILTERS, len(WIDTHS) * FILTERS
    net = ByteNetwork(languages, rng.normal(0, 0.3, (256, columns)).astype(np.float32), np.zeros(filters, np.float32),
                      rng.normal(0, 0.1, (filters, len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32))
    weights = [net.table, net.bias, net.dense, net.offset]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        y, x = rng.integers(0, len(languages), batch), np.zeros((batch, WINDOW), np.uint8)
        for row, lang in enumerate(y):
            text = of[lang][rng.integers(len(of[lang]))]
            size = int(rng.integers(24, WINDOW + 1))
            start = int(rng.integers(0, max(1, len(text) - size + 1)))
            piece = text[start:start + size]
            x[row, :len(piece)] = np.frombuffer(piece, np.uint8)
        tops, places = [], []
        for r in net.responses(x):
            places.append(r.argmax(axis=1))
            tops.append(np.take_along_axis(r, places[-1][:, None], axis=1)[:, 0])
        pooled = np.concatenate(tops, axis=1) + net.bias
        hidden = np.maximum(pooled, 0)
        error = _softmax(hidden @ net.dense + net.offset)
        error[np.arange(batch), y] -= 1
        error /= batch
        back = (error @ net.dense.T) * (pooled > 0)
        table, col, rows, one = np.zeros_like(net.table), 0, np.arange(batch)[:, None], np.arange(FILTERS)
        for k, (width, place) in enumerate(zip(WIDTHS, places)):
            for j in range(width):
                np.add.at(table, (x[rows, place + j], col + j * FILTERS + one), back[:, k * FILTERS:(k + 1) * FILTERS])
            col += width * FILTERS
        rate = 0.01 * min(1.0, 2 * (1 - (step - 1) / steps))
        for w, g, m, s in zip(weights, (table, back.sum(0), hidden.T @ error, error.sum(0)), mean, square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return net


def fit(docs: DataFrame, learn: Column | None = None, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork | None:
    """Train on rows of ``docs`` with a ``lang`` and a text, where ``learn`` holds if it is given.

    Of each language about ``per_language`` texts are drawn by a hash of ``doc_id`` (all, if there
    are fewer), and of each text one piece of ``PIECE_CHARS`` characters from anywhere in it. No
    such rows: None.
    """
    rows = docs.where("lang is not null and text is not null and length(text) > 0")
    rows = rows.where(learn) if learn is not None else rows
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    piece = F.expr(f"substring(text, 1 + pmod(hash(doc_id), greatest(length(text) - {PIECE_CHARS}, 1)), {PIECE_CHARS})")
    sample = sorted(rows.where(draw < share[F.col("lang")]).select(piece, "lang").toPandas().itertuples(index=False, name=None))
    return train([text for text, _ in sample], [lang for _, lang in sample]) if sample else None


def predict(texts: list[str | None], network: ByteNetwork | None, rows: int = 32) -> list[tuple[str, float]]:
    """Language and score of each text, the whole of it; ``und`` and 0 for null or no letter."""
    known = [k for k, t in enumerate(texts) if network and t and regex.search(r"\p{L}", t)]
    out = [(UNKNOWN, 0.0)] * len(texts)
    sums = {k: 0.0 for k in known}
    held: list[tuple[int, np.ndarray, np.ndarray]] = []

    def flush() -> None:
        if held:
            prob = network.probabilities(np.concatenate([w for _, w, _ in held]))
            at = 0
            for k, w, size in held:
                sums[k] = sums[k] + size @ prob[at:at + len(w)]
                at += len(w)
            held.clear()

    waiting = 0
    for k in known:
        windows, sizes = windows_of(texts[k])
        for at in range(0, len(windows), rows):
            held.append((k, windows[at:at + rows], sizes[at:at + rows]))
            waiting += len(held[-1][1])
            if waiting >= rows:
                flush()
                waiting = 0
    flush()
    for k in known:
        best = int(np.argmax(sums[k]))
        out[k] = network.languages[best], float(min(1.0, sums[k][best] / sums[k].sum()))
    return out


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row, from ``text`` alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = predict(batch.column(1).to_pylist(), network)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, lang_pred string, score double")


def keep_recognised(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """The rows of ``docs``, all columns, whose text has a language: all but those null or without a letter."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            good = ([bool(regex.search(r"\p{L}", t or "")) for t in texts] if network is None
                    else [name != "und" for name, _ in predict(texts, network)])
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
