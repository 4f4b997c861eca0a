import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from rowvet.llm import page_text
from rowvet.llm.byte_bpe import decode, encode
from rowvet.llm.page_text import main_text
from rowvet.llm.pretokens import piece_starts
from rowvet.llm.token_counts import SPLIT_PATTERN, token_counts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SPEC = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def random_texts(n):
    rng = random.Random(3)
    parts = ["'", "s", "re", "'ll", " ", "  ", "\n", "　", "1", "²", "é", "B", "!", "#", "中", "\x1c", "😀", "the", "<|endoftext|>"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(n)]


def test_encode_and_decode(make_docs, odd_texts):
    texts = [*odd_texts, *random_texts(500)]
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = decode(encode(make_docs(texts), RANKS), RANKS).collect()
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == library.encode_ordinary(text)
        assert bytes(r["decoded"]).decode() == text
        assert len(r["offsets"]) == len(r["ids"]) and r["offsets"] == sorted(r["offsets"])
    assert len(rows) == len(texts)


def test_piece_starts_across_texts():
    points = np.frombuffer("a b's  c".encode("utf-32-le"), np.uint32)
    assert piece_starts(points, np.array([0])).tolist() == [0, 1, 3, 5, 6]
    assert piece_starts(points, np.array([0, 2, 4])).tolist() == [0, 1, 2, 3, 4, 5, 6]


def test_token_counts(make_docs, odd_texts):
    texts = [*odd_texts, *random_texts(500)]
    library = Tokenizer.from_file(SPEC)
    for r in token_counts(make_docs(texts), SPEC).collect():
        text = texts[r["doc_id"]] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), n, n > 512)


def test_main_text(spark):
    article = "<article><h1>On &amp; off</h1><p>One <b>two\n three</b>.<p>Four<div class='ad'>Buy</div><section id=comments>Me</section></article>"
    around = "<html><head><title>T</title></head><body><nav>N</nav>{}<aside>S</aside><footer>F &copy;</footer></body></html>"
    plain = "<body><div>Welcome to the site</div><div><p>Story {0} a<p>Story {0} b</div><script>x='<p>'</script>"
    rows = [(0, "http://a.example/1", around.format(article)), (1, None, None), (2, "x", ""), (3, "x", "a < b &lt; c <br>d")]
    rows += [(10 + i, "https://b.example/p", plain.format(i)) for i in range(8)]
    got = {r["page_id"]: r for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0]["text"] == "On & off\n\nOne two three.\n\nFour"
    assert (got[1]["text"], got[2]["text"], got[3]["text"]) == ("", "", "a < b < c d")
    assert got[12]["text"] == "Story 2 a\n\nStory 2 b"
    assert got[12]["n_chars"] == len(got[12]["text"]) and len(got) == len(rows)


def test_copies_of_a_page_keep_their_text(spark):
    # Made-up pages: ten copies of each kind on its host, and on one host a template around other stories.
    article = "<body><div><p>Menu</p><article><p>Long story</p></article></div></body>"
    plain = "<body><div><p>Short story</p></div></body>"
    rows = [(i, "https://a.example/p", article) for i in range(10)] + [(10 + i, "https://b.example/p", plain) for i in range(10)]
    rows += [(20 + i, "https://c.example/p", f"<body><div>Welcome</div><p>Story {max(i, 9)}</p></body>") for i in range(20)]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(40)] == ["Long story"] * 10 + ["Short story"] * 10 + [f"Story {max(i, 9)}" for i in range(20)]


def test_names_inside_an_article_are_settled_by_the_host(spark):
    # Made-up pages of one host: a sign-up box with an ambiguous name stands on all of them.
    page = (
        "<body><article><div class='article-header'><h1>Title {0}</h1></div><p class='social science'>Text {0}</p>"
        "<div class='newsletter-box'>Sign up</div><div class='share'>Share {0}</div></article></body>"
    )
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(8)]
    got = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {i: f"Title {i}\n\nText {i}" for i in range(8)}


@pytest.mark.parametrize("broadcast", [True, False])
def test_page_texts_are_shuffled_only_for_very_many_templates(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(page_text, "BROADCAST_SUBTREES", 0)
    # Made-up pages of one site: a text of their own below a line that all of them have.
    rows = [(i, "http://a.example/", f"<div>All our offers</div><div>Story number {i}</div>") for i in range(10)]
    got = main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in got.collect()} == {i: f"Story number {i}" for i in range(10)}
    if broadcast:
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
