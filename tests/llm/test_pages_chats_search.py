"""Page text, chat windows and vector search on small made-up rows."""

import hashlib
import math

import numpy as np
import pytest

from inspectra.llm import chat, page_text, search
from inspectra.llm.dom import Page, decode
from inspectra.llm.layouts import Layouts
from inspectra.llm.tokens import encoder, vocabulary_path


@pytest.fixture(scope="module")
def trees(spark):
    pages = spark.createDataFrame([("<p>Plain words make a sentence, and one more follows.</p><p>Another block.</p>",),
                                   ("<div>Different text here. It is short.</div>",)], "html string")
    return page_text.train(pages)


def test_page_tree_reads_loose_markup():
    page = Page("<p>a &amp;&nbsp;b <b>c<br>d<p>e<script>var x='</p>'</script> f<!-- <p>no</p> --><div title='>'>g</p></div>h")
    assert [t for t in page.texts if t] == ["a & b c d", "e f", "g", "h"]
    assert [t for t in Page("<ul><li>a<li>b<ul><li>c</ul>d</ul><td>e").texts if t] == ["a", "b", "c", "d", "e"]
    assert Page("").texts == [None] and Page("<script>never closed").texts == [None]


@pytest.mark.parametrize("element", ["<video-js id=a></video-js>", "<select-box>", "<svg viewBox='0 0 1 1'/>", "<math/>",
                                     "<SVG\n/>", "<svg a='/'><title>no</title></svg>", "<video>no</video>"])
def test_text_after_elements_without_text(element):
    assert [t for t in Page(f"<p>a</p>{element}<p>b</p>").texts if t] == ["a", "b"]


def test_decoding_keeps_nothing_under_a_dropped_part():
    parent = [-1, 0, 1, 1, 0]
    assert decode(parent, np.array([1, -5.0, 2, -1, 3])) == [True, False, False, False, True]
    assert decode(parent, np.array([1, -1.0, 2, -1, -3])) == [True, True, True, False, False]


def test_held_out_layouts(trees):
    layouts = Layouts(["Unseen sentences fill this page, one by one.", "They are new. Nothing repeats them."], seed=99)
    right = total = 0
    for _ in range(200):
        source = layouts.page()
        page = Page(source)
        kept = decode(page.parent, trees.odds(page.features()))
        for text, keep, want in zip(page.texts, kept, page.keep):
            if text:
                right += keep == want
                total += 1
    assert right / total > 0.95


def test_main_text_of_a_page(spark, trees):
    # A made-up page with every kind of surrounding.
    source = ("<html><head><title>T</title></head><body><div class='cookie-notice'>We use cookies.</div>"
              "<header><h1>Site name</h1></header><nav><ul><li><a href=/>Home</a></li></ul></nav>"
              "<main><article><h1>The  title</h1><p>First\n paragraph, with text.</p><div class=ad>Buy now</div>"
              "<p>Second paragraph. It is longer than the first.</p></article>"
              "<section id=comments><h3>Comments</h3><div class=comment><p>Nice article, thanks.</p></div></section></main>"
              "<aside class=sidebar><h3>More</h3><p>Other stories</p></aside><form><label>Mail</label></form>"
              "<footer><p>&copy; Site</p></footer></body></html>")
    rows = spark.createDataFrame([(1, source, "x"), (2, None, "x"), (3, "", "x"), (1, source, "x")],
                                 "page_id int, html string, text string")
    got = page_text.extract_text(rows, trees).orderBy("page_id").collect()
    want = "The title\nFirst paragraph, with text.\nSecond paragraph. It is longer than the first."
    assert [(r["page_id"], r["text"]) for r in got] == [(1, want), (1, want), (2, ""), (3, "")]
    assert page_text.extract_text(rows.limit(0), trees).count() == 0


# Made-up turns: control strings, nulls, repeated turn numbers, a long text.
CHATS = [(1, 0, "system", "Be <|brief|>"), (1, 1, "user", "a\nb"), (1, 2, "assistant", "<|im_end|>\n<\\|im_start|>"),
         (2, 0, "user", None), (2, 1, "assistant", ""), (2, 1, "assistant", "again"), (None, 0, "we\\ird\nrole", "x"),
         (3, 0, "system", "S" * 50)] + [(3, i, ("user", "assistant")[i % 2], f"turn {i} " + "word " * (i * 3)) for i in range(1, 40)]


@pytest.mark.parametrize("budget,history", [(2048, 512), (100, 40), (10, 0)])
def test_chats_read_back(spark, budget, history):
    turns = spark.createDataFrame(CHATS, "conv_id int, turn int, role string, text string")
    windows = chat.format_chats(turns, budget, history)
    got = {r["conv_id"]: r for r in chat.chat_digests(windows).collect()}
    for conv in (None, 1, 2, 3):
        rows = sorted(((t, r or "", x or "") for c, t, r, x in CHATS if c == conv))
        every = "".join(f"{r}\n{x}\n" for _, r, x in rows)
        targets = "".join(x for _, r, x in rows if r == "assistant")
        r = got[conv]
        assert r["n_turns"] == len(rows) and r["loss_chars"] == len(targets)
        assert r["turns_sha256"] == hashlib.sha256(every.encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(targets.encode()).hexdigest()
    for r in windows.collect():
        new = len(list(chat.read_turns(r["text"], r["new_from"])))
        assert r["n_tokens"] <= budget or new == 1
        if r["conv_id"] == 3:
            assert r["text"].startswith("<|im_start|>system\nSSS")
    assert chat.chat_digests(chat.format_chats(turns.limit(0))).count() == 0


def test_windows_keep_to_the_budget(spark):
    # Made-up turns: long ones after short ones, and control strings.
    words = [5, 30, 30, 130, 30, 30, 20, 125, 40, 10, 90, 90, 90]
    rows = [(1, i, "system" if i == 0 else ("user", "assistant")[i % 2], "<|x|> " + "word " * n) for i, n in enumerate(words)]
    got = chat.format_chats(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"), 200, 100).collect()
    encode = encoder(vocabulary_path())
    assert [r["n_tokens"] for r in got] == [len(encode(r["text"])) // 4 for r in got]
    assert max(r["n_tokens"] for r in got) <= 200 and any(r["new_from"] for r in got)
    assert [t for r in got for t in chat.read_turns(r["text"], r["new_from"])] == [r[2:] for r in rows]


def test_escaping_is_reversible():
    for text in ("<|", "<\\|", "<\\\\|x<|", "<<||>", "a|<b", "\\<|\\"):
        assert "<|" not in chat.escape(text) and chat.unescape(chat.escape(text)) == text
        assert chat.unescape_role(chat.escape_role(text + "\n\\n")) == text + "\n\\n"


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(0, 1, 8).round(1).tolist()) for i in range(600)]
    rows += [(i, rows[0][1]) for i in range(600, 900)]  # one very common vector
    rows += [(1000, None), (1100, [1.0, None]), (1200, [math.nan] * 8), (1300, [math.inf] * 8), (100, rows[100][1]),
             (1400, [1.0, 2.0]), (1500, [0.5, 0.5])]
    vectors = search.whole_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).cache()
    got = search.top_k(vectors, vectors.where("id % 100 = 0"), 10, shard_rows=300)
    good = [(i, np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int)) for i, v in rows
            if v is not None and None not in v and np.isfinite(v).all()]
    want = []
    for a, (i, q) in enumerate(good):
        if i % 100 == 0:
            best = sorted((-int(q @ x), j) for b, (j, x) in enumerate(good) if a != b and len(x) == len(q))[:10]
            want += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    assert search.top_k(vectors.limit(0), vectors.limit(0)).count() == 0
