"""Personal data in texts: fixed patterns, and a linear-chain random field for freer forms.

The patterns find e-mail addresses, IP addresses, payment cards and international phone numbers
exactly. The field labels the words around digits and at-signs from their shapes and adds forms
that the patterns miss, such as national phone numbers and spelled-out addresses. It is trained in
numpy from the labelled sentences beside this module.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = ("", *(f"{side}{kind}" for kind in KINDS for side in ("B-", "I-")))
EXAMPLES = Path(__file__).with_name("personal_data_examples.txt")
#: Words on either side of one with a digit or at-sign that are labelled with it.
CONTEXT = 4

Span = tuple[str, int, int]

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*")
# A match always ends where a run of digits ends, so the next can only start where one starts.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TRIGGER = re.compile(r"[0-9@]|[(\[]at[)\]]")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _is_card(text: str) -> bool:
    return 13 <= len(digits := _digits(text)) <= 19 and luhn(digits)


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, found from their at-signs, in time linear in the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at - LOCAL_END.match(text[done:at][::-1]).end()
        if start < at and (domain := DOMAIN.match(text, at)):
            yield "email", start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by kind and start; ends are exclusive."""
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in IP.finditer(text) if _is_ip(m[0])]
    found += [("card", *m.span()) for m in CARD.finditer(text) if _is_card(m[0])]
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


@dataclass
class RandomField:
    """Weights of features for each label, and of each label after another."""

    features: dict[str, int]
    emit: np.ndarray
    follow: np.ndarray

    def scores(self, words: list[str]) -> np.ndarray:
        known = [[i for f in fs if (i := self.features.get(f)) is not None] for fs in features(words)]
        return np.array([self.emit[i].sum(axis=0) for i in known]).reshape(-1, len(LABELS))

    def decode(self, runs: list[list[str]], most: int = 100_000) -> list[np.ndarray]:
        """Best labels of each run of words, by Viterbi over runs of like length at once."""
        out, batch = [np.zeros(0, int)] * len(runs), []
        for k in sorted(range(len(runs)), key=lambda k: -len(runs[k])):
            batch.append(k)
            if len(batch) * len(runs[batch[0]]) >= most:
                self._decode(runs, batch, out)
                batch = []
        if batch:
            self._decode(runs, batch, out)
        return out

    def _decode(self, runs: list[list[str]], batch: list[int], out: list[np.ndarray]) -> None:
        longest = len(runs[batch[0]])
        emit = np.zeros((longest, len(batch), len(LABELS)))
        for row, k in enumerate(batch):
            emit[:len(runs[k]), row] = self.scores(runs[k])
        best, came = emit[0] + START, np.zeros(emit.shape, np.int8)
        ends = np.array([len(runs[k]) for k in batch]) - 1
        last = np.where((ends == 0)[:, None], best, 0)
        for t in range(1, longest):
            total = best[:, :, None] + self.follow
            came[t] = total.argmax(axis=1)
            best = total.max(axis=1) + emit[t]
            last = np.where((ends == t)[:, None], best, last)
        label, path = last.argmax(axis=1), np.zeros((longest, len(batch)), int)
        for t in range(longest - 1, -1, -1):
            label = np.where(t < ends, came[min(t + 1, longest - 1), np.arange(len(batch)), label], label)
            path[t] = label
        for row, k in enumerate(batch):
            out[k] = path[:len(runs[k]), row]


#: A run cannot start inside a span, nor can one kind go on as another.
START = np.array([-1e4 * label.startswith("I-") for label in LABELS])
BARRED = np.array([[-1e4 * (b.startswith("I-") and a[2:] != b[2:]) for b in LABELS] for a in LABELS])


def shape(word: str) -> str:
    """Digits as ``9``, letters as one ``a``, the rest as it is; long runs of digits as ``9+``."""
    return re.sub(r"[^\W\d_]+", "a", re.sub("9{6,}", "9+", re.sub("[0-9]", "9", word[:60])))


def features(words: list[str]) -> list[list[str]]:
    shapes = ["<", *map(shape, words), ">"]
    return [["any", f"is {shapes[k]}", f"after {shapes[k - 1]}", f"before {shapes[k + 1]}",
             f"pair {shapes[k - 1]} {shapes[k]}", f"pair {shapes[k]} {shapes[k + 1]}",
             f"bare {shapes[k].strip('.,;:!?')}", f"digits {min(7, shapes[k].count('9'))}"]
            for k in range(1, len(words) + 1)]


def _labelled(line: str) -> tuple[list[str], list[int]]:
    words, labels = [], []
    for part in re.finditer(r"<(\w+)>(.*?)</\1>|([^<]+)", line):
        own = (part[2] or part[3]).split()
        if part[1] is None and words and own and not part[3][0].isspace():
            words[-1] += own.pop(0)
        words += own
        labels += [LABELS.index(f"{'I' if k else 'B'}-{part[1]}") if part[1] else 0 for k in range(len(own))]
    return words, labels


@cache
def field(examples: str | None = None, steps: int = 150, weight: float = 0.02) -> RandomField:
    """Fit the field to labelled sentences, one a line, by gradient ascent on their likelihood."""
    rows = [_labelled(line) for line in (examples or EXAMPLES.read_text()).splitlines() if line.strip()]
    names: dict[str, int] = {}
    ids = [[[names.setdefault(f, len(names)) for f in fs] for fs in features(words)] for words, _ in rows]
    model = RandomField(names, np.zeros((len(names), len(LABELS))), BARRED.copy())
    length = max(len(words) for words, _ in rows)
    place = [(r, t, f) for r, row in enumerate(ids) for t, fs in enumerate(row) for f in fs]
    row, time, feature = np.array(place).T
    gold = np.zeros((length, len(rows), len(LABELS)))
    for r, (_, labels) in enumerate(rows):
        gold[np.arange(len(labels)), r, labels] = 1
    real = gold.sum(axis=2, keepdims=True)
    pairs = np.einsum("tra,trb->ab", gold[:-1], gold[1:])
    mean, square = [0.0, 0.0], [0.0, 0.0]
    for step in range(1, steps + 1):
        emit = np.zeros_like(gold)
        np.add.at(emit, (time, row), model.emit[feature])
        ahead, back = np.zeros_like(gold), np.zeros_like(gold)
        ahead[0] = emit[0] + START
        for t in range(1, length):
            ahead[t] = np.where(real[t], emit[t] + np.logaddexp.reduce(ahead[t - 1][:, :, None] + model.follow, axis=1), ahead[t - 1])
        total = np.logaddexp.reduce(ahead[-1], axis=1)[:, None]
        both = np.zeros_like(model.follow)
        for t in range(length - 2, -1, -1):
            onward = model.follow + (emit[t + 1] + back[t + 1])[:, None, :]
            back[t] = np.where(real[t + 1], np.logaddexp.reduce(onward, axis=2), 0)
            both += (np.exp(ahead[t][:, :, None] + onward - total[:, :, None]) * real[t + 1][:, :, None]).sum(axis=0)
        left = gold - np.exp(ahead + back - total) * real
        slope = np.zeros_like(model.emit)
        np.add.at(slope, feature, left[time, row])
        for k, (w, g) in enumerate(((model.emit, slope - weight * model.emit),
                                    (model.follow, np.where(BARRED < 0, 0, pairs - both - weight * model.follow)))):
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            w += 0.1 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return model


def _plausible(kind: str, text: str) -> bool:
    if kind == "card":
        return _is_card(text)
    if kind == "phone":
        return 7 <= len(_digits(text)) <= 15
    if kind == "ip":
        return len(text.split(".")) == 4 and re.fullmatch(r"[0-9. ]+", text) is not None and _is_ip(text.replace(" ", ""))
    return re.search(r"\w\s*(?:@|\(at\)|\[at\])\s*\w", text) is not None


def _runs(text: str) -> Iterator[list[re.Match]]:
    """Words around digits and at-signs, line by line."""
    done, hit = 0, TRIGGER.search(text)
    while hit:
        start, end = text.rfind("\n", done, hit.start()) + 1 or done, text.find("\n", hit.start())
        end = len(text) if end < 0 else end
        words, run, upto = list(re.finditer(r"\S+", text[start:end])), [], -1
        for k in [k for k, w in enumerate(words) if TRIGGER.search(w[0])]:
            if run and k - CONTEXT > upto:
                yield start, run
                run = []
            run += words[max(upto, k - CONTEXT):k + CONTEXT + 1] if run else words[max(0, k - CONTEXT):k + CONTEXT + 1]
            upto = min(len(words), k + CONTEXT + 1)
        if run:
            yield start, run
        done = end
        hit = TRIGGER.search(text, done)


def find(texts: list[str | None], model: RandomField) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans of the patterns, and those with the field's additions."""
    base = [pattern_spans(t) if t and TRIGGER.search(t) else [] for t in texts]
    runs = [(k, start, run) for k, t in enumerate(texts) if t for start, run in _runs(t)]
    extra: dict[int, list[Span]] = {}
    for (k, start, run), labels in zip(runs, model.decode([[w[0] for w in run] for _, _, run in runs])):
        begin = [t for t, label in enumerate(labels) if label % 2]
        for t in begin:
            last = t
            while last + 1 < len(run) and labels[last + 1] == labels[t] + 1:
                last += 1
            kind, a, b = LABELS[labels[t]][2:], start + run[t].start(), start + run[last].end()
            b -= len(texts[k][a:b]) - len(texts[k][a:b].rstrip(".,;:!?\"'"))
            if _plausible(kind, texts[k][a:b]) and all(b <= x or y <= a for _, x, y in base[k]):
                extra.setdefault(k, []).append((kind, a, b))
    order = lambda span: (KINDS.index(span[0]), span[1])
    return [(spans, sorted(spans + extra.get(k, []), key=order)) for k, spans in enumerate(base)]


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def spans_of(docs: DataFrame, model: RandomField | None = None) -> DataFrame:
    """Per row ``doc_id``, ``pattern_spans`` and ``spans``, each an array of kind, start and end.

    Positions count characters of the whole text. Null and empty texts have no spans.
    """
    model = model or field()
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find(batch.column(1).to_pylist(), model)
            arrays = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in one[k]] for one in found], span) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", "pattern_spans", "spans"])

    kind = "array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id bigint, pattern_spans {kind}, spans {kind}")


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans as one."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def mask(docs: DataFrame, model: RandomField | None = None) -> DataFrame:
    """All rows and columns of ``docs``, with personal data in ``text`` replaced by its kind."""
    model, at = model or field(), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            found = find(texts, model)
            clean = [masked(t, spans) if spans else t for t, (_, spans) in zip(texts, found)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(clean, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def digest(spans: list[Span]) -> str:
    return hashlib.sha256(listed(spans).encode()).hexdigest()
