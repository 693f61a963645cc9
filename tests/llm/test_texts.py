"""Page text, tokens, chat formats, languages and personal data."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattline.llm import byte_bpe, chat, html_text, language, personal_data
from wattline.sources.tables import read_table


def test_page_lines_keep_the_article_only():
    page = """<!DOCTYPE html><head><title>t</title><script>if (a < b) "</p>"</script></head><body class="has-menu"><nav>menu</nav>
      <div class="ad">buy<p>now</div><article><header><h1>Head &amp; tail</h1></header><p>a <b>b</b>
      c<p hidden>no<p>d<ul><li>e<li>f</ul><section id="comments"><p>I agree</section></article><!-- x --><footer>end</footer>"""
    assert html_text.page_lines(page) == [(x, True) for x in ("Head & tail", "a b c", "d", "e", "f")]
    assert html_text.page_lines(None) == html_text.page_lines("") == []


@pytest.mark.parametrize("wrapper", ['div class="content-sidebar-wrap"', 'div class="layout has-sidebar"', "form action=/", "main><div id=nav-page"])
def test_elements_around_the_article_are_kept(wrapper):
    page = f"""<nav>menu</nav><{wrapper}><p>before<article class="post share"><h1>Head</h1><p>text<div class="ad">buy</div></article>
      <div class="comments"><article>I agree</article></div><aside><article>teaser</article></aside>"""
    lines = html_text.page_lines(page)
    assert [text for text, _ in lines if text != "before"] == ["Head", "text"] and lines[0][0] == "before"
    assert html_text.page_lines("<div hidden><article>no</article></div><template><main>no</main></template>") == []


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(500):
        a, b = ([rng.choice("abcd" + own) for _ in range(rng.randint(0, 12))] for own in ("x", "y"))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found, rest = sorted(html_text.shared_lines(a, b)), iter(b)
        assert len(found) == best[-1][-1] and all(a[k] in rest for k in found)


def test_pages_lose_what_the_nearest_page_shares(spark):
    frame = "<div>Site name</div><div>{}</div><div>All rights</div>"
    rows = [(k, f"http://h.example/{k // 3}/{k}", frame.format(f"text {k}")) for k in range(40)]
    rows += [(50, None, None), (51, "no address", "<p>alone</p>"), (52, "http://h.example/z", "<article>Site name</article>")]
    found = html_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    want = {k: f"text {k}" for k in range(40)} | {50: "", 51: "alone", 52: "Site name"}
    assert {r.page_id: r.text for r in found.collect()} == want and found.count() == len(rows)
    assert html_text.extract(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_chunked_encoding_equals_whole_texts(spark):
    rng = random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "'ll", "é", "!!", "12", "\t", " x", "<|endoftext|>"]
    docs = [(k, "".join(rng.choice(parts) for _ in range(rng.randint(0, 400)))) for k in range(300)]
    docs += [(900, None), (901, "a" * 700), (902, "x y " * 50 + "b" * 300 + " z q" * 90), (903, "twice " * 60), (903, "twice " * 60)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    found = byte_bpe.decode(byte_bpe.encode(table, chunk=100, overlap=20)).collect()
    whole = byte_bpe.encoding()
    assert (sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.data).decode()) for r in found)
            == sorted((k, whole.encode_ordinary(t or ""), t or "") for k, t in docs))


def test_long_texts_are_cut_again_after_a_long_word(spark):
    text = "x y " * 50 + "b" * 300 + " z q" * 500
    long = spark.createDataFrame([(1, 7, text)], "doc_id bigint, body bigint, text string")
    pieces = [r.text for r in byte_bpe._pieces(long, 100, 20).orderBy("k").collect()]
    assert "".join(pieces) == text and len(pieces) > 18 and max(map(len, pieces)) < 550


def test_chat_texts_and_marks_survive_formatting():
    rng, render = random.Random(4), chat.compile_template(chat.TEMPLATE)
    # Made-up messages full of whole and broken control strings.
    parts = [*chat.CONTROLS, "<", "|", "\\", "start|>", "|end|>", "</s", "INST]", "[", "a", "\n", ">", "<\\|end|>"]
    say = lambda: "".join(rng.choice(parts) for _ in range(rng.randint(0, 7)))
    for _ in range(3000):
        messages = [{"role": rng.choice(["user", "assistant", say()]), "text": say()} for _ in range(rng.randint(1, 3))]
        text, spans = render(messages)
        assert chat.read_back(text) == [(m["role"], m["text"]) for m in messages]
        assert [chat.unescape(text[a:b]) for a, b in spans] == [m["text"] for m in messages if m["role"] == "assistant"]
        assert not any(c in chat.escape(m["text"]) for c in chat.CONTROLS for m in messages)


def test_templates_are_folded_and_sandboxed():
    render = chat.compile_template("{% if 1 == 2 %}a{% elif 'b' in 'abc' %}{{ 'x' + 'y' | upper }}{% else %}c{% endif %}"
                                   "{% for m in messages %}{{ m['text'] if not m.role == 'a' else '-' }}{% endfor %}")
    assert render([{"role": "b", "text": "T"}, {"role": "a", "text": "U"}]) == ("XYT-", [])
    for template in ("{{ open('x') }}", "{{ [1] }}", "{% if 1 %}", "{% endfor %}", "{{ (lambda: 1)() }}"):
        with pytest.raises(ValueError):
            chat.compile_template(template)
    with pytest.raises((KeyError, TypeError)):
        chat.compile_template("{{ messages.__class__ }}")([])


def test_conversations_in_order_of_turn(spark):
    rows = [(1, 1, "assistant", "yes"), (1, 0, "user", "well?"), (2, None, None, None), (1, 1, "assistant", "yes")]
    found = {r.conv_id: r for r in chat.format_conversations(
        spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()}
    assert chat.read_back(found[1].text) == [("user", "well?"), ("assistant", "yes"), ("assistant", "yes")]
    assert chat.read_back(found[2].text) == [("", "")]
    assert [found[1].text[s.start:s.end] for s in found[1].generated] == ["yes", "yes"]


def test_language_of_held_out_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    network = language.fit(docs, ~held_out)
    rows = language.identify(docs, network).join(docs, "doc_id").where(held_out & F.col("lang").isNotNull()).collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 !", "x"), (4, "the " * 50_000, "x")],
                                "doc_id bigint, text string, score string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(odd, network).collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0) and found[4][0] == "en"
    kept = language.keep_recognised(odd, network)
    assert kept.columns == odd.columns and [r.doc_id for r in kept.collect()] == [4]
    assert language.fit(odd.selectExpr("doc_id", "text", "string(null) as lang")) is None
    assert [r.doc_id for r in language.keep_recognised(odd, None).collect()] == [4]


def test_patterns_match_leftmost_and_without_overlap():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choice("a1@.@. +-") for _ in range(rng.randint(0, 25)))
        assert [s[1:] for s in personal_data.pattern_spans(text) if s[0] == "email"] == [m.span() for m in email.finditer(text)]
        text = text.replace("a", ".").replace("+", "2")
        assert [m.span() for m in personal_data.IP.finditer(text)] == [m.span() for m in ip.finditer(text)]


def test_field_adds_forms_that_patterns_miss(spark):
    # Invented addresses and numbers.
    texts = ["ring (212) 555-0187 today", "write bob (at) example (dot) org now", "Licensed under Version 2.0.",
             "é +1 (727) 555-6430, 10.0.0.1", "card 4111 1111 1111 1111 or 4111 1111 1111 1112", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in personal_data.spans_of(rows).collect()}
    assert spans == {0: [("phone", "(212) 555-0187")], 1: [("email", "bob (at) example (dot) org")], 2: [],
                     3: [("ip", "10.0.0.1"), ("phone", "+1 (727) 555-6430")], 4: [("card", "4111 1111 1111 1111")], 5: [], 6: []}
    masked = {r.doc_id: r.text for r in personal_data.mask(rows).collect()}
    assert masked[3] == "é [PHONE], [IP]" and masked[2] == texts[2] and masked[5] is None
