"""SimHash fingerprints of texts and the groups they form under a small bit distance.

Fingerprints that differ in at most ``MAX_BITS`` bits agree in one of ``MAX_BITS + 1`` bands of
their bits. For each band the fingerprints form a binary trie with that band on top; nodes below
one band value are traversed in pairs, adding up differing bits and dropping a pair once it has
more than the budget. A trie node that holds very many fingerprints is divided into pairs of its
children before it reaches a task, as often as needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.components import components
from wattline.session import settle

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Fingerprints below one node that one task traverses; larger nodes are divided first.
NODE_LIMIT = 100_000
#: Node pairs traversed at once.
FRONTIER = 200_000


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64 majority bits over the XXH64 hashes (seed 42) of the text's word shingles.

    A-Z are lower-cased, words are separated by ASCII white space, repeated shingles count each
    time. A text with fewer words is one shingle; one without words has the fingerprint zero.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    runs = map(b" ".join, zip(*(tokens[k:] for k in range(words)))) if len(tokens) > words else [b" ".join(tokens)]
    hashes = np.array([xxhash.xxh64_intdigest(run, 42) for run in runs], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 65_536):
        octets = hashes[part:part + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed 64-bit integer) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, bits bigint")


def _union(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of ``a`` and ``b``; ``root`` names each index's smallest member."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root != (above := root[root])).any():
            root = above
    return root


def _count_bits(x: np.ndarray) -> np.ndarray:
    return np.bitwise_count(x).astype(np.int64)


def trie_links(values: np.ndarray, starts: np.ndarray, budget: int = MAX_BITS) -> np.ndarray:
    """Smallest linked index for each of ``values``.

    ``values`` are distinct unsigned 64-bit integers, sorted within each trie. ``starts`` has one
    row per pair of nodes to start from: first and end index of the one, the same of the other,
    bits common to all values of each, and differing bits so far.
    """
    root = np.arange(len(values))
    stack = [starts.astype(np.int64)]
    while stack:
        pairs = stack.pop()
        if len(pairs) > FRONTIER:
            stack += [pairs[:len(pairs) // 2], pairs[len(pairs) // 2:]]
            continue
        a0, a1, b0, b1, depth, spent = pairs.T
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        x, y = a0[single], b0[single]
        near = (x != y) & (_count_bits(values[x] ^ values[y]) <= budget)
        root = _union(root, x[near], y[near])
        pairs = pairs[~single & (depth < 64)]
        if not len(pairs):
            continue
        a0, a1, b0, b1, depth, spent = pairs.T
        am, bm = (_first_one(values, lo, hi, depth) for lo, hi in ((a0, a1), (b0, b1)))
        same = a0 == b0
        below = np.concatenate([
            np.stack([a0, am, b0, bm, depth + 1, spent], axis=1),
            np.stack([am, a1, bm, b1, depth + 1, spent], axis=1),
            np.stack([a0, am, bm, b1, depth + 1, spent + 1], axis=1),
            np.stack([am, a1, b0, bm, depth + 1, spent + 1], axis=1)[~same]])
        below = below[(below[:, 1] > below[:, 0]) & (below[:, 3] > below[:, 2]) & (below[:, 5] <= budget)]
        stack.append(below)
    return root


def _first_one(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """First index in each sorted range whose bit at ``depth`` (from the top) is set, or its end."""
    lo, hi, bit = lo.copy(), hi.copy(), (63 - depth).astype(np.uint64)
    while (open_ := lo < hi).any():
        mid = (lo + hi) // 2
        one = (values[np.minimum(mid, len(values) - 1)] >> bit & np.uint64(1)).astype(bool)
        hi = np.where(open_ & one, mid, hi)
        lo = np.where(open_ & ~one, mid + 1, lo)
    return lo


def _divide(tasks: DataFrame, budget: int) -> DataFrame:
    """Send each fingerprint to the pairs of child nodes, three bits further down, that it is in."""
    step = (tasks.withColumn("own", F.expr("shiftrightunsigned(turned, 61 - depth) & 7"))
            .withColumn("other", F.explode(F.expr(
                f"filter(sequence(0L, 7L), x -> spent + bit_count(x ^ own) <= {budget})"))))
    on_a = "shiftrightunsigned(turned, 64 - depth) = a"
    return step.selectExpr(
        "band", "depth + 3 as depth", "cast(spent + bit_count(own ^ other) as int) as spent",
        f"a * 8 + case when a = b then least(own, other) when {on_a} then own else other end as a",
        f"b * 8 + case when a = b then greatest(own, other) when {on_a} then other else own end as b",
        "turned", "doc_id")


def links(prints: DataFrame, budget: int = MAX_BITS, node_limit: int = NODE_LIMIT) -> DataFrame:
    """Pairs of documents that connect all fingerprints within ``budget`` differing bits.

    ``prints`` has one row per distinct fingerprint: ``bits`` and ``doc_id``. Pairs that add no
    connection within a task are left out.
    """
    bands = budget + 1
    edge = [64 * k // bands for k in range(bands + 1)]
    widths = F.array(*[F.struct(F.lit(k).alias("band"), F.lit(edge[k]).alias("turn"),
                                F.lit(edge[k + 1] - edge[k]).alias("depth")) for k in range(bands)])
    tasks = prints.select("bits", "doc_id", F.inline(widths)).selectExpr(
        "band", "depth", "0 as spent",
        "if(turn = 0, bits, shiftleft(bits, turn) | shiftrightunsigned(bits, 64 - turn)) as turned", "doc_id")
    tasks = tasks.selectExpr("band", "depth", "spent", "shiftrightunsigned(turned, 64 - depth) as a",
                             "shiftrightunsigned(turned, 64 - depth) as b", "turned", "doc_id")
    key = ["band", "depth", "spent", "a", "b"]
    done = None
    while True:
        full = settle(tasks.groupBy(*key).count().where((F.col("count") > node_limit) & (F.col("depth") < 61)),
                      "full_nodes").drop("count")
        some = not full.isEmpty()
        ready = tasks.join(full, key, "left_anti") if some else tasks
        done = ready if done is None else done.unionByName(ready)
        if not some:
            break
        tasks = settle(_divide(tasks.join(full, key, "left_semi").select(tasks.columns), budget), "node_pairs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        col = {c: table.column(c).to_numpy() for c in table.column_names}
        values = col["turned"].view(np.uint64)
        order = np.lexsort((values, *(col[c] for c in key)))
        values, doc = values[order], col["doc_id"][order]
        keys = np.stack([col[c][order] for c in key], axis=1)
        cut = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1), True])
        first, last = cut[:-1], cut[1:]
        depth, spent, a, b = keys[first, 1], keys[first, 2], keys[first, 3], keys[first, 4]
        # Within a cross pair the node with the smaller prefix comes first in value order.
        top = (values >> (64 - keys[:, 1]).astype(np.uint64)).astype(np.int64)
        in_low = np.add.reduceat((top == np.minimum(keys[:, 3], keys[:, 4])).astype(np.int64), first)
        own = a == b
        middle = first + in_low
        pairs = np.stack([first, np.where(own, last, middle), np.where(own, first, middle), last, depth, spent], axis=1)
        pairs = pairs[(pairs[:, 1] > pairs[:, 0]) & (pairs[:, 3] > pairs[:, 2]) & (last - first > 1)]
        root = trie_links(values, pairs, budget)
        linked = np.flatnonzero(root != np.arange(len(root)))
        yield pa.RecordBatch.from_arrays([pa.array(doc[linked]), pa.array(doc[root[linked]])], ["a", "b"])

    return done.repartition(*key).mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, budget: int = MAX_BITS,
                    node_limit: int = NODE_LIMIT) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id`` of every row of ``docs``.

    The component is the smallest ``doc_id`` reachable over fingerprints that differ in at most
    ``budget`` bits. Only ``doc_id`` and ``text`` are read; a null text counts as empty. Rows
    without a ``doc_id`` take no part. An empty table gives an empty result; repeated rows stay.
    """
    prints = settle(fingerprints(docs.where("doc_id is not null"), words), "fingerprints")
    firsts = settle(prints.groupBy("bits").agg(F.min("doc_id").alias("doc_id")), "distinct_fingerprints")
    linked = components(links(firsts, budget, node_limit))
    named = (firsts.join(linked, firsts.doc_id == linked.node, "left")
             .select("bits", F.coalesce("component", "doc_id").alias("component_id")))
    return prints.join(named, "bits").select("doc_id", "bits", "component_id")
