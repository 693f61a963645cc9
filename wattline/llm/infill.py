"""Fill-in-the-middle texts: cut into prefix, middle and suffix, and put in another order.

A text's lines form an indexable skip list. Every link of a lane spans several links of the lane
below and carries how many lines and how many characters it spans. Descending from the top lane by
the accumulated line counts reaches a cut's line, and the accumulated characters are its place.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNIT = re.compile(r"[^\n]*\n|[^\n]+")
#: Links of a lane that one link of the next lane spans.
SPAN = 4
SEED = 7


class Lanes:
    """An indexable skip list over the widths of a text's units."""

    def __init__(self, widths: list[int]):
        self.lanes = [([1] * len(widths), widths)]
        while len(widths) > SPAN:
            self.lanes.append(tuple([sum(lane[k:k + SPAN]) for k in range(0, len(lane), SPAN)] for lane in self.lanes[-1]))
            widths = self.lanes[-1][1]

    def reach(self, rank: int) -> int:
        """Characters before the unit of that rank, counted from 0; before the end if there is none."""
        link = units = chars = 0
        for unit_widths, char_widths in reversed(self.lanes):
            link *= SPAN
            while link < len(unit_widths) and units + unit_widths[link] <= rank:
                units += unit_widths[link]
                chars += char_widths[link]
                link += 1
        return chars


def rearrange(text: str, key: str, rate: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """Number of lines, form, characters of prefix and middle, and the text in that form."""
    widths = [len(unit) for unit in UNIT.findall(text)]
    digest = hashlib.sha256(key.encode()).hexdigest()
    one, other, whether, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or whether % 100 >= rate:
        return len(widths), "plain", None, None, text
    lanes = Lanes(widths)
    a, b = sorted(lanes.reach(x % (len(widths) + 1)) for x in (one, other))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first:
        return len(widths), "spm", a, b - a, "".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return len(widths), "psm", a, b - a, "".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def fill_in_middle(docs: DataFrame, rate: int = 100, suffix_first: int = 50, seed: int = SEED) -> DataFrame:
    """Each row's ``doc_id``, with ``n`` lines, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Both cuts lie between lines and, like the form, follow from ``seed`` and ``doc_id`` (null: an
    empty one). ``rate`` per cent of the texts are rearranged, ``suffix_first`` per cent of those in
    the form ``spm``, the others in ``psm``. Empty or null texts and those that hold a mark are
    ``plain``. Every row is handled by itself, so repeated rows give equal results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [rearrange(text or "", f"{seed}:{'' if doc is None else doc}", rate, suffix_first)
                    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            kinds = pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 5, kinds))],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text of an output. Only the first character of a mark is ``<``, so no mark can
    begin in the text before it."""
    text = F.col(output)
    middle = F.substring_index(text, MIDDLE, -1)
    outer = F.substring_index(text, MIDDLE, 1)
    psm = F.concat(F.substring_index(F.substr(text, F.lit(len(PREFIX) + 1)), SUFFIX, 1), middle,
                   F.substring_index(outer, SUFFIX, -1))
    spm = F.concat(F.substring_index(outer, PREFIX, -1), middle,
                   F.substring_index(F.substr(text, F.lit(len(SUFFIX) + 1)), PREFIX, 1))
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(text)
