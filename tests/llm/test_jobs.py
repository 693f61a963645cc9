"""Every column of the jobs over a folder of tables against plain loops, on small tables with nulls,
repeated rows and repeated keys."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from tests.conftest import data_dir
from wattline.llm import byte_bpe, jobs, packing
from wattline.sources.tables import read_table

sha = lambda data: hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


@pytest.fixture(scope="module")
def docs(folder):
    return [(r["doc_id"], r["text"] or "") for r in pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pylist()]


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]).encode(), 42) for k in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_and_their_groups(spark, folder, docs):
    prints = [_fingerprint(text) for _, text in docs]
    bits, group = np.array(prints, np.uint64), [doc_id for doc_id, _ in docs]
    near = [np.flatnonzero(np.bitwise_count(bits ^ b) <= 2) for b in bits]
    changed = True
    while changed:
        least = [min(group[j] for j in own) for own in near]
        # Rows of one doc_id are one document.
        by_id = {}
        for (doc_id, _), g in zip(docs, least):
            by_id[doc_id] = min(g, by_id.get(doc_id, g))
        least = [by_id[doc_id] for doc_id, _ in docs]
        changed, group = least != group, least
    found = Counter(map(tuple, jobs.near_duplicate_documents(spark, folder).collect()))
    assert found == Counter((doc_id, f"{p:016x}", g) for (doc_id, _), p, g in zip(docs, prints, group))


def test_byte_tokens(spark, folder, docs):
    encoding: tiktoken.Encoding = byte_bpe.encoding()
    ids = [np.array(encoding.encode_ordinary(text), "<u4").tobytes() for _, text in docs]
    want = Counter((doc_id, len(i) // 4, sha(i), sha(text)) for (doc_id, text), i in zip(docs, ids))
    assert Counter(map(tuple, jobs.byte_tokens(spark, folder).collect())) == want


def _luhn(digits):
    doubled = [int(d) * (2 if k % 2 else 1) for k, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def _base_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and _luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return [(kind, *m.span()) for kind, pattern, good in kinds for m in re.finditer(pattern, text) if good(m)]


def test_personal_data(spark, folder, docs):
    want, listed = Counter(), lambda spans: ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
    for doc_id, text in docs:
        base = _base_spans(text)
        want[doc_id, *(sum(k == kind for k, _, _ in base) for kind in ("email", "ip", "card", "phone")), sha(listed(base))] += 1
    rows = jobs.personal_data_spans(spark, folder).collect()
    assert Counter(tuple(r)[:6] for r in rows) == want and sum(r.n_email for r in rows)
    for r in rows:
        spans = [s.split(":") for s in r.spans.split(",") if s]
        assert len(spans) >= r.n_email + r.n_ip + r.n_card + r.n_phone
        assert spans == sorted(spans, key=lambda s: (("email", "ip", "card", "phone").index(s[0]), int(s[1])))


def test_packed_documents(spark, folder, docs):
    tokenizer, want = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), Counter()
    total = 0
    for doc_id, text in docs:
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        total += len(ids)
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start:start + 2048]
            want[doc_id, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    rows, sequences = jobs.packed_documents(spark, folder).collect(), defaultdict(list)
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    assert len(sequences) <= -(-total // packing.CAPACITY) + 1


def test_nearest_vectors(spark, folder):
    rows = [(r.vec_id, r.embedding if "embedding" in r else r[1]) for r in read_table(spark, folder, "embeddings").collect()]
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    found = defaultdict(list)
    for r in jobs.nearest_vectors(spark, folder).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    assert found.keys() == {i for i in good if i % 20 == 0}
    hits = 0
    for query, near in found.items():
        near.sort()
        best = sorted(((-float(good[query] @ v), i) for i, v in good.items() if i != query))[:20]
        assert [k for k, _, _ in near] == [*range(1, len(best) + 1)] and near == sorted(near, key=lambda x: (-x[2], x[1]))
        assert all(abs(score - good[query] @ good[i]) < 1e-9 for _, i, score in near)
        hits += len({i for _, i in best} & {i for _, i, _ in near}) / len(best)
    assert hits / len(found) >= 0.9


def test_conversations(spark, folder):
    rows, turns = read_table(spark, folder, "conversations"), defaultdict(list)
    for r in rows.collect():
        turns[r.conv_id].append((-1 if r.turn is None else r.turn, r.role or "", r.text or ""))
    found = {r.conv_id: tuple(r) for r in jobs.conversation_digests(rows).collect()}
    assert found.keys() == turns.keys()
    for conv_id, own in turns.items():
        own.sort()
        learned = "".join(text for _, role, text in own if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for _, role, text in own)
        assert found[conv_id][:5] == (conv_id, len(own), sha(said), len(learned), sha(learned)) and found[conv_id][5] >= len(learned)


def test_languages_of_all_documents(spark, folder, docs):
    rows, labels = jobs.document_languages(spark, folder).collect(), {r.lang for r in read_table(spark, folder, "documents").select("lang").collect()}
    assert Counter((r.doc_id, r.held_out) for r in rows) == Counter((d, zlib.crc32(str(d).encode()) % 4 == 2) for d, _ in docs)
    letters = Counter(d for d, text in docs if any(c.isalpha() for c in text))
    assert Counter(r.doc_id for r in rows if r.lang_pred != "und") == letters
    assert all(0 <= r.score <= 1 and r.lang_pred in labels | {"und"} for r in rows)
