import random
import re
from collections import Counter

from rowvet.llm.spelling import near_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_near_words_are_all_pairs_one_edit_apart(spark):
    draw = random.Random(5)
    words = {"".join(draw.choices("abé", k=draw.randint(6, 9))) for _ in range(400)}
    words |= {"a" * n for n in range(6, 30)} | {"x" * 3000 + "y" * 3000, "x" * 3001 + "y" * 3000, "x" * 3000 + "z" + "y" * 2999}
    got = [tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_variants_follow_to_the_most_frequent_form(spark):
    # The misspellings are made up for the test.
    counts = {"straßen": 500, "straßn": 60, "strßn": 60, "colour": 40, "colours": 8, "Colour": 10, "colouur": 5, "colur": 99, "rarely": 4}
    texts = [(" ".join([w] * n), i) for i, (w, n) in enumerate(counts.items())] + [(None, 1), ("", 2), ("12 x×y÷z", 3)]
    rows = {r.word: r for r in spelling_variants(spark.createDataFrame(texts, "text string, word int")).collect()}
    total = Counter()
    for text, _ in texts:
        total.update(re.findall("[a-zß-ÿÀ-Þ]+", (text or "").lower()))
    words = {w: n for w, n in total.items() if len(w) >= 6 and n >= 5}
    assert {w: r.n for w, r in rows.items()} == words
    for word, row in rows.items():
        near = [w for w in words if one_edit(w, word)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        form = best if best and words[best] >= 5 * words[word] else None
        assert (row.n_near, row.form, row.form_n) == (len(near), form, words.get(form))
    assert rows["straßn"].root == "straßen" and rows["colouur"].root == "colour"


def test_chains_end_at_the_last_form(spark):
    words = ["abcdef", "abcdefg", "abcdefgh", "abcdefghi", "abcdefghij"]
    text = [(" ".join([w] * 5 ** (i + 1)),) for i, w in enumerate(words)]
    assert {r.root for r in spelling_variants(spark.createDataFrame(text, "text string")).collect()} == {words[-1]}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
    assert spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).collect() == []
