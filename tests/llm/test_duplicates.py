"""Near-duplicate fingerprints, repeated lines and MinHash against brute force."""

import random

import pytest
import xxhash

from wattline.llm import line_dedup, minhash, simhash
from wattline.llm.components import components

DOCS = "doc_id bigint, text string, line string, row string, kept int"


def _signed(x):
    return x - 2**64 if x >= 2**63 else x


def _groups(count, linked):
    """Smallest member of each index's component, by trying all pairs."""
    root = list(range(count))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(count):
        for j in range(i):
            if linked(i, j):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(count)]


def test_fingerprint_counts_bits_of_shingles():
    text = "The  cat\tsat ON the mat the cat sat on É"
    words = [w for w in "the cat sat on the mat the cat sat on É".split(" ")]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint("One two") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("a b c d") == xxhash.xxh64_intdigest("a b c d", 42)


@pytest.mark.parametrize("node_limit", [simhash.NODE_LIMIT, 3])
def test_links_connect_all_near_fingerprints(spark, node_limit):
    rng = random.Random(5)
    prints = set()
    for _ in range(30):
        start = rng.getrandbits(64)
        for _ in range(20):
            near = start
            for _ in range(rng.randint(0, 4)):
                near ^= 1 << rng.randrange(64)
            prints.add(near)
    prints = sorted(prints, key=lambda _: rng.random())
    rows = spark.createDataFrame([(_signed(p), i) for i, p in enumerate(prints)], "bits bigint, doc_id bigint")
    found = {r.node: r.component for r in components(simhash.links(rows, node_limit=node_limit)).collect()}
    want = _groups(len(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    assert [found.get(i, i) for i in range(len(prints))] == want


def test_near_duplicates_of_odd_rows(spark):
    rows = [(5, "a b c d", "x", "y", 1), (9, "A b\nc d", None, None, None), (7, None, None, None, 0), (3, "", "", "", 0),
            (None, "a b c d", "x", "y", 1), (5, "a b c d", "x", "y", 1), (8, "wholly other words here", None, None, 1)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(3, 3), (5, 5), (5, 5), (7, 3), (8, 8), (9, 5)]
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = random.Random(3).sample(range(100), 100)
    links = spark.createDataFrame([*zip(chain, chain[1:]), (4, 4), (None, 3)], "a bigint, b bigint")
    assert {tuple(r) for r in components(links).collect()} == {(n, 0) for n in range(1, 100)}


def _one_edit(a, b):
    if a == b:
        return True
    a, b = sorted((a, b), key=len)
    if len(a) < line_dedup.NEAR_CHARS or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def test_repeated_lines_against_all_pairs(spark):
    rng = random.Random(1)
    known = ["".join(rng.choice("abcdeé ") for _ in range(rng.randint(16, 30))) for _ in range(40)]

    def line():
        text = rng.choice(known)
        for _ in range(rng.choice([0, 0, 1, 2])):
            i, insert = rng.randrange(len(text)), rng.random() < 0.5
            text = text[:i] + rng.choice(["x", "y", ""]) + text[i + (not insert):]
        return rng.choice([text, text, text, " ", "short"])

    docs = [(d, "\n".join(line() for _ in range(rng.randint(0, 5))) if d != 5 else None, "l", "r", d) for d in range(70)]
    seen, want = [], []
    for doc_id, text, *rest in docs:
        kept = []
        for part in (text or "").split("\n"):
            if not part.strip() or not any(_one_edit(part, other) for other in seen):
                kept.append(part)
            if part.strip():
                seen.append(part)
        want.append((doc_id, None if text is None else "\n".join(kept), *rest))
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(docs, DOCS))
    assert sorted(map(tuple, found.collect())) == want


def _word_edit(a, b):
    """Whether leaving out a word of one line, and up to two adjacent ones of the other, gives the same."""
    def rests(line, counts):
        words = line.split(" ")
        return {(i, *words[:i], None, *words[i + n:]) for n in counts for i in range(len(words) - n + 1)
                if 10 * len(" ".join(words[i:i + n])) <= len(line)}

    return min(len(a), len(b)) >= 60 and bool(rests(a, [1]) & rests(b, [0, 1, 2]) or rests(a, [0, 2]) & rests(b, [1]))


def test_long_lines_with_a_changed_word_against_all_pairs(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.choice([1, 3, 5, 9, 15])))
    known = [" ".join(word() for _ in range(rng.choice([9, 12, 30, 90]))) for _ in range(30)]

    def line():
        words = rng.choice(known).split(" ")
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            i = rng.randrange(len(words))
            words[i:i + rng.randint(0, 2)] = [word() for _ in range(rng.randint(0, 2))]
        text = " ".join(words)
        i = rng.randrange(len(text))
        return rng.choice([text, text, text[:i] + rng.choice(["x", " ", ""]) + text[i + 1:]])

    docs = [(d, line(), "", "", 0) for d in range(300)]
    want = {d for d, a, *_ in docs if any(_one_edit(a, b) or _word_edit(a, b) for _, b, *_ in docs[:d])}
    assert 60 < len(want) < 270
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(docs, DOCS)).collect()
    assert {r.doc_id for r in found if not r.text} == want


def test_repeated_lines_of_odd_rows(spark):
    rows = [(1, "same\nsame", "", "", 0), (1, "same\nsame", "", "", 0), (None, "same", "", "", 0)]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, "same"), (1, "same"), (1, "same")]
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_minhash_estimates_common_shingles(spark):
    rng = random.Random(2)
    rows = []
    for k in range(60):
        words = [str(rng.randrange(10**6)) for _ in range(400)]
        cut = rng.randint(0, 400)
        rows.append((k, " ".join(words), " ".join(words[:cut] + [str(rng.randrange(10**6)) for _ in range(400 - cut)])))
    rows += [(100, None, ""), (101, "", "some words"), (102, "One word", "one  WORD")]
    found = minhash.compare(spark.createDataFrame(rows, "doc_id bigint, text string, other string"), others={"other": "other"})
    near = {r.doc_id: r.near_other for r in found.collect()}

    def shingles(text):
        words = text.split()
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    for k, a, b in rows[:60]:
        a, b = shingles(a), shingles(b)
        assert abs(near[k] - len(a & b) / len(a | b)) < 0.12
    assert near[100] == near[102] == 1 and near[101] < 0.1
