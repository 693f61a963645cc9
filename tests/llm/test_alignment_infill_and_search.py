"""Token alignment, fill-in-the-middle texts and exact search against plain restatements of their rules."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import data_dir
from wattline.llm import alignment, exact_search, infill, jobs
from wattline.sources.tables import read_table

# Made up for the test.
ODD_TEXTS = [None, "", "a▁b", "  \n\t<|endoftext|></s> <0x0A> \U0001f600é́ ", "a" * 3000 + " " * 3000, "x<P>y", "one\n\n", "<\n<P\n", "é\n" * 99]


def _with_odd_texts(spark, folder):
    docs = read_table(spark, data_dir(folder), "documents").select("doc_id", "text")
    more = [(None, "x"), (5, "x"), (5, "x")] + [(10 ** 9 + k, text) for k, text in enumerate(ODD_TEXTS)]
    return docs.unionByName(spark.createDataFrame(more, "doc_id bigint, text string"))


def _aligned_by_brute_force(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    shown = [x for x in range(256) if 33 <= x <= 126 or 161 <= x <= 172 or x >= 174]
    byte = {chr(x): x for x in shown} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in shown)}

    def piece(k):
        text = b.id_to_piece(k)
        return bytes([int(text[3:5], 16)]) if re.fullmatch("<0x..>", text) else text.replace("▁", " ").encode()

    def parts(ids, of, cuts):
        found, at = [[]], 0
        for k in ids:
            found[-1].append(k)
            at += len(of(k))
            if at in cuts:
                found.append([])
        return found[:-1]

    def ends(ids, of):
        return set(np.cumsum([len(of(k)) for k in ids]).tolist())

    docs = []
    for text in texts:
        of_a, want = lambda k: bytes(byte[c] for c in a.id_to_token(k)), f" {text}".encode()
        x, y = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text or "")
        if not text or b"".join(map(of_a, x)) != want or b"".join(map(piece, y)) != want:
            docs.append([])
            continue
        cuts = ends(x, of_a) & ends(y, piece)
        docs.append([*zip(parts(x, of_a, cuts), parts(y, piece, cuts))])
    links = [[(i, j) for x, y in groups for i in x for j in y] for groups in docs]
    count, most = Counter(link for own in links for link in {*own}), defaultdict(int)
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    for groups, own in zip(docs, links):
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        yield (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(own),
               sum(count[link] == most[link[0]] for link in own), sum(count[link] for link in own),
               hashlib.sha256(text.encode()).hexdigest() if text else "")


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_alignment_against_brute_force(spark, folder, tmp_path):
    _with_odd_texts(spark, folder).write.parquet(f"{tmp_path}/documents.parquet")
    rows = read_table(spark, str(tmp_path), "documents").collect()
    want = Counter((r.doc_id, *found) for r, found in zip(rows, _aligned_by_brute_force([r.text for r in rows])))
    assert Counter(map(tuple, jobs.aligned_tokens(spark, str(tmp_path)).collect())) == want


def test_links_of_large_groups_are_counted():
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 9, 700), rng.integers(0, 9, 600)
    starts_a, starts_b = np.array([0, 1, 400, 401]), np.array([0, 2, 500, 501])
    want = Counter()
    for k in range(4):
        for x in a[starts_a[k]:[*starts_a, 700][k + 1]]:
            want.update(int(x) << 32 | int(y) for y in b[starts_b[k]:[*starts_b, 600][k + 1]])
    pairs, times = alignment.linked_pairs(a, b, starts_a, starts_b)
    assert dict(zip(pairs.tolist(), times.tolist())) == want


def test_alignment_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.count_links(alignment.align(docs)).count() == 0


def test_lanes_reach_every_rank():
    rng = random.Random(4)
    for n in [*range(20), 64, 65, 1000]:
        widths = [rng.randint(1, 9) for _ in range(n)]
        assert [infill.Lanes(widths).reach(k) for k in range(n + 1)] == [sum(widths[:k]) for k in range(n + 1)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_infilling_against_its_rules(spark, folder, tmp_path):
    _with_odd_texts(spark, folder).write.parquet(f"{tmp_path}/documents.parquet")

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    want, forms = Counter(), Counter()
    for doc_id, text in read_table(spark, str(tmp_path), "documents").collect():
        text, key = text or "", "7:" + ("" if doc_id is None else str(doc_id))
        lines, h = re.findall(r"[^\n]*\n|[^\n]+", text), [int(sha(key)[k:k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
        prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
        form = "plain" if not text or re.search("<[PSM]>", text) else "spm" if h[3] % 100 < 50 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        chars = (None, None) if form == "plain" else (len(prefix), len(middle))
        want[doc_id, len(lines), form, *chars, sha(output), sha(text)] += 1
        forms[form] += 1
    assert len(forms) == 3
    assert Counter(map(tuple, jobs.infilled_documents(spark, str(tmp_path)).collect())) == want


def _highest(rows, step, k):
    """(query, rank, vec_id, score) over all pairs, with whole numbers of any size."""
    rows = [(i, [int(np.floor(x * 256)) for x in v]) for i, v in rows
            if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    for at, (query, own) in enumerate(rows):
        if query % step == 0:
            scores = sorted((-max(-2 ** 63, min(2 ** 63 - 1, sum(x * y for x, y in zip(own, v)))), i)
                            for place, (i, v) in enumerate(rows) if place != at)
            yield from ((query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_highest_products_of_a_table(spark, folder):
    rows = [tuple(r) for r in read_table(spark, data_dir(folder), "embeddings").select("vec_id", "embedding").collect()]
    assert Counter(map(tuple, jobs.highest_products(spark, data_dir(folder)).collect())) == Counter(_highest(rows, 50, 5))


@pytest.mark.parametrize("size", [1.0, 1e9])
def test_exact_search_with_ties_over_many_shards(spark, size):
    rng = random.Random(5)
    rows = [(k, [size * rng.choice([-1.0, 0.0, 0.25, 1.0]) for _ in range(4)]) for k in range(400)]
    rows += [(7, rows[7][1]), (10, [size] * 4), (10, [size] * 4), (401, None), (402, [None] * 4), (403, [float("nan")] * 4), (404, []),
             (None, [1.0]), (405, [size])]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id bigint, embedding array<double>, row int")
    found = exact_search.highest(table, F.col("vec_id") % 10 == 0, k=7, shard=20)
    assert Counter(map(tuple, found.collect())) == Counter(_highest(rows, 10, 7))
    assert exact_search.highest(table.limit(0), F.lit(True)).count() == 0
    assert exact_search.highest(table.where("vec_id = 5"), F.lit(True)).count() == 0
