"""Nearest neighbours, packing, and the corpus pipeline."""

import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from wattline.llm import nearest, packing
from wattline.sources.tables import read_table


def test_nearest_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(8, 16))
    data = centres[rng.integers(0, 8, 900)] + 0.5 * rng.normal(size=(900, 16))
    data[:200] = data[0]
    rows = [(k, v.tolist()) for k, v in enumerate(data)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = defaultdict(list)
    for r in nearest.nearest(table, F.col("vec_id") % 20 == 0, k=10, block=128).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 900, 20))
    hits = 0
    for query, got in found.items():
        scores = (data * data[query]).sum(axis=1)
        best = [k for k in np.lexsort((np.arange(900), -scores)) if k != query][:10]
        hits += len({*best} & {v for v, _ in got})
        assert all(score == scores[v] for v, score in got)
        assert [v for v, _ in got] == [v for v, _ in sorted(got, key=lambda x: (-x[1], x[0]))]
    assert hits >= 0.9 * 10 * len(found)
    long = int((data * data).sum(axis=1).argmax())
    again = table.where(F.col("vec_id") == long).unionByName(table)
    twin = nearest.nearest(again, F.col("vec_id") == long, k=10, block=128).where("rank = 1").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in twin] == 2 * [(long, long, float((data[long] * data[long]).sum()))]
    assert nearest.nearest(table.where("vec_id > 999"), F.lit(True)).count() == 0


def _fewest(lengths, capacity):
    best = len(lengths)

    def go(k, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if k == len(lengths):
            best = len(bins)
            return
        for i in range(len(bins)):
            if bins[i] + lengths[k] <= capacity:
                go(k + 1, bins[:i] + [bins[i] + lengths[k]] + bins[i + 1:])
        go(k + 1, bins + [lengths[k]])

    lengths = sorted(lengths, reverse=True)
    go(0, [])
    return best


def test_completion_needs_the_fewest_sequences():
    rng = random.Random(2)
    for _ in range(150):
        capacity = rng.choice([20, 50, 100])
        lengths = [rng.randint(1, capacity // rng.choice([1, 2])) for _ in range(rng.randint(0, 9))]
        filled = packing.complete(Counter(lengths), capacity)
        assert sorted(x for f in filled for x in f) == sorted(lengths) and all(sum(f) <= capacity for f in filled)
        assert len(filled) == _fewest(lengths, capacity)


def test_completion_tries_every_undominated_filling():
    assert len(packing.complete(Counter([50, 48, 46, 34, 30, 25, 25, 22, 20]), 100)) == 3


@pytest.mark.parametrize("pieces", [300, 1_000, 10_000])
def test_completion_of_large_groups_ends(pieces):
    rng = random.Random(pieces)
    for _ in range(3):
        lengths = [min(2048, int(rng.expovariate(1 / 900)) + 1) for _ in range(pieces)]
        start = time.process_time()
        filled = packing.complete(Counter(lengths))
        assert time.process_time() - start < 20
        assert sorted(x for f in filled for x in f) == sorted(lengths) and all(sum(f) <= 2048 for f in filled)
        assert len(filled) <= len(packing.best_fit(Counter(lengths), 2048))


def test_word_ids_equal_the_tokenizers(spark, sf001):
    import os

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    whole.encode_special_tokens = True
    texts = [r.text or "" for r in read_table(spark, sf001, "documents").limit(200).collect()]
    texts += ["Á e ́x ΣΑΣ  it's don't 'S x\t\r\n\x1c\x85y z　q a.b,c!!  12 34½ ²", "", "  \n ", "<|endoftext|> hi.", "É́\n'll ,."]
    texts += ["\u0130stanbul D\u0130YARBAKIR, \u09b9\u09df \u09b8\u09ae\u09df. \u0938\u095c\u0915 \u092a\u095d"]
    for text, ids in zip(texts, packing.WordTokens().encode(texts)):
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids


def test_sequences_have_no_gaps_and_keep_all_tokens(spark):
    rng = random.Random(6)
    docs = [(k, " ".join(rng.choice(["sun", "rain", "unforeseeable"]) for _ in range(rng.randint(0, 90)))) for k in range(80)] + [(99, None)]
    rows = packing.pack_documents(spark.createDataFrame(docs, "doc_id bigint, text string"), capacity=32).collect()
    places, ids = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.length == len(r.ids) // 4 and r.start == 32 * r.piece
        places[r.sequence_id].append((r.offset, r.length))
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 32
    assert dict(ids) == {k: [*x.tolist(), 0] for (k, _), x in zip(docs, packing.WordTokens().encode([t for _, t in docs]))}


def test_near_duplicates_go_by_row(spark):
    rng = random.Random(9)
    text = lambda: " ".join(f"{rng.choice('abcdefgh')}{rng.randint(0, 99)}" for _ in range(400))
    one, other, third = text(), text(), text()
    # One text changed in its last word, one repeated row, one doc_id with two texts, one row without any.
    rows = [(5, one), (3, one + " end"), (9, other), (9, other), (9, third), (12, third), (None, other), (20, text())]
    docs = spark.createDataFrame([(*r, k) for k, r in enumerate(rows)], "doc_id bigint, text string, row_key int")
    stage = dict(corpus_pipeline.STAGES)["near_duplicates"]
    left = stage(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in left.collect()) == sorted([(3, one + " end"), (9, other), (9, third), rows[-1]])


def test_pipeline_keeps_clean_documents(spark):
    rng = random.Random(8)
    vocabulary = ["sun", "rain", "river", "stone", "bird", "tree", "night", "road", "glass", "paper", "field", "cloud"]
    text = lambda: " ".join(rng.choice(vocabulary) + str(rng.choice("abcdefgh")) for _ in range(80))
    clean = [(k, text(), "en", "s", 0, "own") for k in range(30)]
    # Invented address.
    docs = clean + [(40, clean[3][1], "en", "s", 0, ""), (41, None, None, None, None, None), (42, "12 34", None, "s", 5, ""),
                    (43, text() + "\nmail ann@example.org", "en", "s", 0, "")]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint, line string")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, "")
        assert left.columns == docs.columns
    kept = {r.doc_id: r.text for r in left.collect()}
    assert {k: kept.get(k) for k in range(30)} == {k: t for k, t, *_ in clean}
    assert sorted(kept) == [*range(30), 43] and kept[43].endswith("\nmail [EMAIL]")
    assert {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, left, "").collect()} == {*kept}
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, "")
    assert empty.count() == 0
