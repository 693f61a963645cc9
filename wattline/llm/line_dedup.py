"""Removal of lines that repeat, exactly or nearly, anywhere in a table of texts.

Two lines are nearly equal if they are one edit apart. An edit is one character; in long lines it
is also a word left out, or a word in place of one or two others, if those words make up at most a
tenth of their line. So every line emits the hashes of what is left without each part that an edit
may change, equal hashes meet in a join, and the lines that met are compared. Only lines that share
their first or their last half with another line do so: one edit always leaves one half untouched.
"""

from __future__ import annotations

import os.path
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.session import settle

#: Lines shorter than this count as repeated only if they are equal.
NEAR_CHARS = 20
#: From this length on, words count as edits too.
LONG_CHARS = 60
#: A changed word takes up at most this part of its line.
WORD_PART = 10
#: Lines without words of 14 characters have no two words, with the space and a new character, of over
#: 28. From 300 characters on that is within a tenth, so there every changed character is a changed word.
ONLY_WORDS = "chars >= 300 and not line rlike '[^ ]{14}'"
#: Variants that a task returns at a time.
HELD = 200_000
BLANK = "ltrim(' \t\r', line) = ''"
PLACE = ["doc_id", "body", "line_no"]
HALVES = [f"k{i}" for i in range(8)]


def _lines(docs: DataFrame) -> DataFrame:
    """Non-blank lines with their place; ``body`` tells texts under one ``doc_id`` apart."""
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("body"),
                        F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
            .where(f"not {BLANK}"))


def _halves() -> list[str]:
    """Hashes of the first and last half, for the line's own length and for one less: four by
    characters, then four by words. Needs the columns ``chars`` and ``spaces``, how many a line has, and
    ``by_chars``, whether a character is an edit."""
    half = "if(by_chars, xxhash64({side}, chars - {less}, {part}), null)"
    chars = [half.format(side=side, less=less, part=part.format(less=less))
             for less in (0, 1) for side, part in (
                 (0, "left(line, int((chars - {less}) div 2))"), (1, "right(line, int(chars - {less} - (chars - {less}) div 2))"))]
    half = "if(chars >= {min} and {count} > 0, xxhash64({side}, {count}, substring_index(line, ' ', int({part}))), null)"
    words = [half.format(min=LONG_CHARS, side=side, count=count, part=part.format(count=count))
             for count in ("(spaces + 1)", "spaces") for side, part in ((2, "{count} div 2"), (3, "{count} div 2 - {count}"))]
    return chars + words


BASE = 0xD6E8FEB86659FD93
BACK = pow(BASE, -1, 2 ** 64)


def _sums(line: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points, and the hash of the line up to each of them and of the whole line."""
    codes = np.frombuffer(line.encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    with np.errstate(over="ignore"):
        mixed = (codes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        powers = np.cumprod(np.r_[np.uint64(1), np.full(len(codes), BASE, np.uint64)], dtype=np.uint64)[:-1]
        return codes, np.r_[np.uint64(0), np.cumsum(mixed * powers, dtype=np.uint64)]


def variant_hashes(line: str) -> tuple[np.ndarray, int]:
    """Hash of the line without each of its characters in turn, and of the whole line."""
    _, sums = _sums(line)
    with np.errstate(over="ignore"):
        return sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(BACK), int(sums[-1])


def word_variants(line: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash, with the place, of the line without each short enough word; and without each two
    adjacent ones or none."""
    codes, sums = _sums(line + " ")
    starts = np.r_[0, np.flatnonzero(codes == 32) + 1]
    found = []
    with np.errstate(over="ignore"):
        longest = len(line) // WORD_PART + 1
        back = np.cumprod(np.r_[np.uint64(1), np.full(longest, BACK, np.uint64)], dtype=np.uint64)
        for words in range(3):
            a, b = starts[:len(starts) - words], starts[words:]
            short = b - a <= longest
            a, b = a[short], b[short]
            rest = sums[a] + (sums[-1] - sums[b]) * back[b - a]
            found.append((rest ^ (a + 1).astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD95))
    return found[1], np.r_[found[0], found[2]]


def nearly_equal(line: str, other: str) -> bool:
    """Whether two different lines are one edit apart."""
    a, b = line.split(" "), other.split(" ")
    for _ in range(2):  # without the words both end in, then without those both start with
        a.reverse()
        b.reverse()
        same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        del a[:same], b[:same]
    x, y = " ".join(a), " ".join(b)
    if (min(len(line), len(other)) >= LONG_CHARS and sorted((len(a), len(b))) in ([0, 1], [1, 1], [1, 2])
            and len(x) * WORD_PART <= len(line) and len(y) * WORD_PART <= len(other)):
        return True
    if abs(len(line) - len(other)) > 1 or min(len(line), len(other)) < NEAR_CHARS - 1:
        return False
    at = len(os.path.commonprefix([x, y]))
    return x[at + (len(x) >= len(y)):] == y[at + (len(y) >= len(x)):]


def _variants(lines: DataFrame) -> DataFrame:
    """Keys under which lines one edit apart meet. ``role`` 0: a character or word replaced at the
    same place, meets its like; 1: the whole line, meets 2: a longer line without one character.
    Two words or none in place of one have the role 2 too, and meet the one word's 0."""

    def made(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)], ["variant", "role", "at"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for at, line, by_chars, by_words in zip(*(column.to_pylist() for column in batch.columns)):
                keys, roles = [], []
                if by_chars:
                    less, whole = variant_hashes(line)
                    with np.errstate(over="ignore"):
                        placed = (less ^ np.arange(1, len(less) + 1, dtype=np.uint64)) * np.uint64(0x94D049BB133111EB)
                        shorter = np.unique(np.r_[less, np.uint64(whole)][:-1]) * np.uint64(0xFF51AFD7ED558CCD)
                        own = np.array([whole], np.uint64) * np.uint64(0xFF51AFD7ED558CCD)
                    keys, roles = [placed, own, shorter], [0, 1, 2]
                if by_words:
                    keys, roles = [*keys, *word_variants(line)], [*roles, 0, 2]
                roles = np.repeat(np.array(roles, np.int32), [len(k) for k in keys])
                found.append((np.concatenate(keys).view(np.int64), roles, np.full(len(roles), at)))
                held += len(roles)
                if held > HELD:
                    yield made(found)
                    found, held = [], 0
        if found:
            yield made(found)

    return lines.select("at", "line", "by_chars", "by_words").mapInArrow(run, "variant bigint, role int, at bigint")


def _compared(met: DataFrame) -> DataFrame:
    """Numbers of those lines that are one edit from the other line they met."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [nearly_equal(*pair) for pair in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield batch.select(["at"]).filter(pa.array(near, pa.bool_()))

    return met.select("at", "line", "other").mapInArrow(run, "at bigint")


def _near_repeats(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """Places of lines with an earlier line one edit away."""
    halves = firsts.select(*PLACE, "h1", F.posexplode(F.array(*HALVES)).alias("k", "half")).where("half is not null")
    shared = halves.groupBy("half").agg(F.min("h1").alias("a"), F.max("h1").alias("b")).where("a <> b").select("half")
    wanted = (halves.join(shared, "half", "left_semi").groupBy("doc_id", "body")
              .agg(F.expr("collect_set(if(k < 4, line_no, null))").alias("chars"),
                   F.expr("collect_set(if(k >= 4, line_no, null))").alias("words")))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("body"), "text")
    lines = settle(texts.join(wanted, ["doc_id", "body"]).dropDuplicates(["doc_id", "body"])
                   .select("doc_id", "body", "chars", "words", F.explode(F.array_union("chars", "words")).alias("line_no"),
                           F.split("text", "\n", -1).alias("all"))
                   .select(*PLACE, F.expr("all[line_no]").alias("line"), F.expr("array_contains(chars, line_no)").alias("by_chars"),
                           F.expr("array_contains(words, line_no)").alias("by_words"))
                   .orderBy(*PLACE).withColumn("at", F.monotonically_increasing_id()), "similar_lines")
    # Numbers in the order of places, so that finding the earliest line needs no sorting.
    variants = _variants(lines)
    shared = settle(variants.groupBy("variant").agg(F.min(F.expr("if(role <> 2, at, null)")).alias("one"),
                                                    F.min(F.expr("if(role <> 1, at, null)")).alias("other"), F.max("at").alias("last"))
                    .where("least(one, other) < last"), "shared_variants")
    met = (variants.join(shared, "variant").selectExpr("at", "if(role = 2, one, other) as other_at")
           .where("other_at < at").distinct())
    near = _compared(met.join(lines.select("at", "line"), "at")
                     .join(lines.select(F.col("at").alias("other_at"), F.col("line").alias("other")), "other_at"))
    return lines.join(near.distinct(), "at", "left_semi").select(*PLACE)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with, in ``text``, only lines that no earlier line equals or nearly equals.

    Lines are ordered by ``doc_id`` and place. Blank lines stay, and lines of fewer than
    ``NEAR_CHARS`` characters go only if equal. A null text stays null. Repeated rows (same
    ``doc_id`` and text) are treated alike; rows without a ``doc_id`` come back unchanged. Other
    columns are returned as they are.
    """
    lines = _lines(docs.where("doc_id is not null")).selectExpr(
        *PLACE, "line", "length(line) as chars", "octet_length(line) - octet_length(replace(line, ' ', '')) as spaces")
    lines = lines.withColumn("by_chars", F.expr(f"chars >= {NEAR_CHARS} and not ({ONLY_WORDS})"))
    hashed = lines.selectExpr(
        *PLACE, "xxhash64(line) as h1", "xxhash64(1, line) as h2", *[f"{e} as {k}" for k, e in zip(HALVES, _halves())])
    firsts = settle(hashed.groupBy("h1", "h2").agg(
        F.min(F.struct(*PLACE)).alias("place"), *[F.first(k).alias(k) for k in HALVES])
        .select("place.*", "h1", *HALVES), "distinct_lines")
    near = settle(_near_repeats(docs.where("doc_id is not null"), firsts), "near_lines")
    kept = firsts.join(near, PLACE, "left_anti").groupBy("doc_id", "body").agg(F.collect_set("line_no").alias("kept"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("body"))
    text = F.expr("array_join(filter(split(row.text, '\n', -1), (line, n) -> "
                  "array_contains(kept, n) or " + BLANK + "), '\n')")
    text = F.when(F.col("doc_id").isNull(), F.col("row.text")).otherwise(text)
    # The numbers of a text's lines are far smaller than the text, so they are hashed and texts needn't be sorted.
    rows = rows.join(kept.withColumn("kept", F.array_sort("kept")).hint("shuffle_hash"), ["doc_id", "body"], "left")
    rows = rows.withColumn("kept", F.coalesce("kept", F.array().cast("array<int>")))
    return rows.select(F.col("row").withField("text", text).alias("row")).select("row.*")
