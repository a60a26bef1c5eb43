"""Chats, web pages and vectors, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import time
from html.parser import HTMLParser

import numpy as np
import pytest

from fleetlens.llm import chat, page_text, vector_links
from fleetlens.llm.page_blocks import blocks, made_up_page

#: Made-up turns: control strings inside texts, nulls, and every kind of part.
TURNS = [
    (1, 0, "user", [("text", 'see </turn> & "this" &lt;', None, None), ("image", None, "a.png", 6.0), ("audio", None, "b.wav", 1.5)]),
    (1, 1, "assistant", [("text", '<turn role="user">', None, None), ("text", " \\ ok", None, None)]),
    (2, 1, "assistant", [("text", None, None, None)]),
    (2, None, None, None),
    (3, 0, 'a"b', [("document", None, None, None)]),
]


def test_chats_are_read_back(spark):
    turns = spark.createDataFrame(TURNS, f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    chats = chat.formatted_chats(turns)
    rows = {r["conv_id"]: r for r in chats.collect()}
    assert [(a["kind"], a["ref"], a["tokens"]) for a in rows[1]["attachments"]] == [("image", "a.png", 6), ("audio", "b.wav", 38)]
    assert rows[1]["attachment_tokens"] == 44 and rows[3]["attachment_tokens"] == 800
    read = {r["conv_id"]: r for r in chat.chat_digests(chats).collect()}
    loss = '<turn role="user"> \\ ok'
    assert (read[1]["loss_chars"], read[1]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    said = 'user\nsee </turn> & "this" &lt;<image/><audio/>\nassistant\n' + loss + "\n"
    assert (read[1]["n_turns"], read[1]["turns_sha256"]) == (2, hashlib.sha256(said.encode()).hexdigest())
    assert read[2]["turns_sha256"] == hashlib.sha256(b"\n\nassistant\n\n").hexdigest()
    assert chat.chat_digests(chat.formatted_chats(turns.limit(0))).count() == 0


def test_a_turn_can_have_many_attachments(spark):
    parts = [("image", None, f"{k}.png", 1.0) for k in range(20_000)] + [("text", "done", None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts, "clash", 1)], f"conv_id long, turn long, role string, parts array<{chat.PART}>, segments string, attachments int")
    chats = chat.formatted_chats(turns)
    assert chats.selectExpr("size(attachments)").first()[0] == chats.first()["attachment_tokens"] == 20_000
    said = "user\n" + "<image/>" * 20_000 + "done\n"
    assert chat.chat_digests(chats).first()["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()


def test_vector_links_equal_brute_force(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(60, 16))
    rows = np.concatenate([centres[i % 60] + random.normal(size=16) * 0.22 for i in range(900)]).reshape(900, 16).astype(np.float32)
    rows[10] = rows[70]
    labels = [int(k) for k in random.integers(0, 2, 900)]
    labels[10] = labels[70]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    table = [(i, r.tolist(), k) for i, (r, k) in enumerate(zip(rows, labels))] + [(900 + i, v, 0) for i, v in enumerate(odd)] + [(950, rows[3].tolist(), None)]
    got = {r["id"]: r for r in vector_links.vector_links(spark.createDataFrame(table, "vec_id long, embedding array<float>, label int")).collect()}
    unit = rows.astype(np.float64) / np.linalg.norm(rows.astype(np.float64), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == labels)
    np.fill_diagonal(linked, False)
    found = sum(got[i]["n_links"] for i in range(900))
    assert 0.98 * linked.sum() <= found <= linked.sum() and linked.sum() > 1_000
    assert all(got[i]["n_links"] <= linked[i].sum() for i in range(900)) and got[10]["component_id"] == got[70]["component_id"]
    assert all((got[i]["n_links"], got[i]["component_id"]) == (0, i) for i in [*range(900, 905), 950])


def test_vectors_of_other_lengths_and_repeated_ids(spark):
    rows = [(1, [1.0, 0.0], 0, 9), (2, [1.0, 0.0, 0.0], 0, 9), (3, [2.0, 0.01, 0.0], 0, 9), (4, [0.5], 0, 9), (5, [2.0], 0, 9), (6, [1.0, 0.1], 0, 9),
            (6, [1.0, 0.1], 0, 8), (7, [1.0, 0.0], 1, 9), (8, [0.0, 1.0], 0, 9), (8, [1.0, 0.05], 0, 9), (None, [1.0, 0.0], 0, 9), (10, [], 0, 9)]
    got = vector_links.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, id int")).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, 1), (2, 1, 2), (3, 1, 2), (4, 1, 4), (5, 1, 4), (6, 1, 1), (7, 0, 7), (8, 0, 8), (10, 0, 10)]


def test_no_vector_link_is_lost_among_many_lists(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "PER_LIST", 40)
    random = np.random.default_rng(5)
    rows = random.normal(size=(2_400, 16))
    rows[:800] = rows[0] + random.normal(size=(800, 16)) * 0.2
    rows[800:1_600] = rows[1_600:] + random.normal(size=(800, 16)) * 0.2
    got = vector_links.vector_links(spark.createDataFrame([(i, r.tolist(), 0) for i, r in enumerate(rows)], "vec_id long, embedding array<double>, label int"))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.93
    assert [r["n_links"] for r in got.orderBy("id").collect()] == (linked.sum(1) - 1).tolist()


PAGE = """<html><head><title>t</title><style>p{}</style></head><body><header class=masthead><a href=/>Site</a></header>
<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav><div class="cookie-notice">We use cookies</div>
<main><h1>A &amp; B</h1><p>First  line<br>goes <b>on</b>.<p>Second one.<script>var x = "</p>";</script></main>
<aside class="sidebar"><p>Popular now</p></aside><form><label>Search</label></form>
<section class="comments"><p>Nice article, thank you for writing all of this.</p></section><footer>&copy; Site</footer></body></html>"""


@pytest.fixture(scope="module")
def model():
    return page_text.train()


def test_main_text_of_a_page(spark, model):
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, None), (3, "", "x"), (4, "<!-- <p>no</p>", None), (5, "a < b", "x")], "page_id long, html string, id string")
    got = {r["id"]: r["text"] for r in page_text.main_texts(pages, model).collect()}
    assert got[1] == "A & B\nFirst line goes on.\nSecond one."
    assert got[2] == got[3] == got[4] == ""
    assert page_text.main_texts(pages.limit(0), model).count() == 0


def test_text_after_an_empty_drawing_is_kept():
    page = '<p>one</p><svg class="i"/><p>two</p><math /><p>three</p><svg a="/>"><text>no</text></svg><p>four</p>'
    assert [b.text for b in blocks(page)] == ["one", "two", "three", "four"]


def test_unseen_elements_end_at_their_own_tags():
    page = """<p>one</p><svg><title>Logo</title><text>DRAWN</text></svg><p>two</p><script>x = "</style>"; code()</script>three
        <object><object>no</object>no</object><SELECT><option>no</SELECT ><p title="a > b">four</p><title>no</head><p>five</p><style>no"""
    assert [b.text for b in blocks(page)] == ["one", "two", "three", "four", "five"]


@pytest.mark.parametrize("piece", ["<a ", "<a b=' ", "<a b=\"<' ", "<script>", "<svg>", "</svg ", "<!-- ", "<! ", "<title></head>", "<p>x", "<svg/><object>", "a<"])
def test_broken_pages_take_time_in_proportion(piece):
    started = time.monotonic()
    blocks(piece * 40_000)
    blocks(piece * 40_000 + ">")
    assert time.monotonic() - started < 5


class Plain(HTMLParser):
    """The texts between the tags of a well-formed page."""

    def __init__(self, page):
        super().__init__()
        self.texts = [""]
        self.feed(page)

    def handle_data(self, data):
        self.texts[-1] += data

    def handle_starttag(self, tag, attrs):
        if tag not in ("a", "span"):
            self.texts.append("")

    def handle_endtag(self, tag):
        self.handle_starttag(tag, None)


def test_blocks_equal_those_of_a_plain_parser():
    random = np.random.default_rng(8)
    for _ in range(100):
        page, truth = made_up_page(random)
        expected = [" ".join(t.split()) for t in Plain(page).texts if t.strip()]
        assert [b.text for b in blocks(page)] == expected and len(truth) == len(expected)


def test_articles_of_given_pages(spark, data_dir, model):
    pages = [r["html"] for r in spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").select("html").collect()]
    found = [blocks(p) for p in pages]
    right = [list(chosen) == ["article" in b.path for b in page] for page, chosen in zip(found, page_text.main_blocks(model, found))]
    assert np.mean(right) >= 0.98
