"""Operators on documents against plain Python versions of what they compute."""

import hashlib
import math
import re
from collections import Counter
from functools import cache
from pathlib import Path
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowvet.llm import katz
from rowvet.llm.components import components
from rowvet.llm.exact_dedup import exact_duplicates
from rowvet.llm.mixing import mix_sources
from rowvet.llm.near_dedup import _further_links, near_duplicates
from rowvet.llm.quality_rules import quality_rules
from rowvet.llm.repeats import repeated_passages
from rowvet.llm.toxicity import toxicity_scores

WORD = re.compile("[^\x20\x09-\x0d]+")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def held_out(folds, which):
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == which


def test_exact_duplicates(make_docs, odd_texts):
    got = by_id(exact_duplicates(make_docs(odd_texts)))
    bare = ["".join(WORD.findall(t or "")) for t in odd_texts]
    for i, b in enumerate(bare):
        group = [j for j, other in enumerate(bare) if other == b]
        keep = min(group, key=lambda j: (-len(odd_texts[j] or ""), j))
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (keep, len(group), i == keep)


def test_rows_that_share_an_id_but_no_text_stay_apart(make_docs):
    docs = make_docs(["one text", "another text"]).withColumn("doc_id", F.lit(4).cast("long"))
    assert [tuple(r) for r in exact_duplicates(docs).collect()] == [(4, 4, 1, True)] * 2


def test_quality_counts(make_docs, odd_texts):
    texts = [*odd_texts, "a b c d e f a b c d e x a b c d e", "#a|\n x\n#a|\nx \n x"]
    got = by_id(quality_rules(make_docs(texts)))
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        seen = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_site_lines_deplete_documents_but_copies_do_not(make_docs):
    notice = "this notice stands on every page of the site and says nothing at all here"
    own = [" ".join(f"own{i}x{k}" for k in range(12)) for i in range(30)]
    more = [" ".join(f"tail{i}x{k}" for k in range(12)) for i in range(30)]
    texts = [f"{notice}\n{a}\n{b}" for a, b in zip(own, more)] + [f"{notice} \nshort"] + [f"{own[0]} copy\n{more[0]} copy"] * 40
    got = by_id(quality_rules(make_docs(texts)))
    assert [i for i, r in got.items() if not r["kept"]] == [30]


def test_documents_with_several_site_lines_are_counted_apart(make_docs):
    site = [" ".join(f"site{i}x{k}" for k in range(12)) for i in range(6)]
    texts = ["\n".join([*site, " ".join(f"own{i}x{k}" for k in range(12))]) for i in range(12)]
    got = by_id(quality_rules(make_docs(texts)))
    assert {r["site_chars"] for r in got.values()} == {sum(len(x.replace(" ", "")) for x in site)}
    assert not any(r["kept"] for r in got.values())


def test_copies_of_another_text_change_no_verdict(make_docs):
    notice = " ".join(f"notice{k}" for k in range(12))
    texts = [f"{notice}\nown{i}" for i in range(11)]
    copied = " ".join(f"copied{k}" for k in range(12))
    got = by_id(quality_rules(make_docs(texts + [copied] * 3000)))
    assert [got[i]["kept"] for i in range(12)] == [False] * 11 + [True]


def test_near_duplicates(make_docs, odd_texts):
    base = [f"w{i}" for i in range(200)]
    edits = [" ".join([*base[:k], "new", *base[k + 1 :]]) for k in range(0, 200, 9)]
    texts = [*odd_texts, " ".join(base), *edits, " ".join(base[:160]), " ".join(base[40:])]
    got = by_id(near_duplicates(make_docs(texts), words=3, percent=85))
    sets = []
    for t in texts:
        w = WORD.findall((t or "").encode().lower().decode())
        sets.append({tuple(w[k : k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    assert [(got[i]["n_shingles"], got[i]["component_id"]) for i in range(len(texts))] == [(len(s), r) for s, r in zip(sets, root)]


def test_links_between_groups_shuffle_their_rows_once(spark):
    # Texts 1 to 3 differ from hub 0 in few shingles; 1 and 2 share two buckets, 3 is too different.
    members = spark.createDataFrame([(k, i, i, 0) for k in (7, 8) for i in (1, 2)] + [(7, 3, 3, 0)], "key long, id long, group long, hub long")
    lacks = {1: [1, 2], 2: [2, 3], 3: list(range(40))}
    differences = spark.createDataFrame([(i, 0, x, [], 100) for i, x in lacks.items()], "id long, hub long, lacks array<long>, extra array<long>, n_hub int")
    sizes = spark.createDataFrame([(i, 100 - len(x), 100 - len(x)) for i, x in lacks.items()], "id long, n long, n_shared long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        links = _further_links(members.checkpoint(), differences.checkpoint(), sizes.checkpoint(), 80)
        assert [tuple(r) for r in links.collect()] == [(1, 2)]
        plan = links._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "ReusedExchange" in plan


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 60) if i != 30] + [(100, 101), (5, 5)]
    df = spark.createDataFrame(links, "a long, b long").repartition(7)
    got = {r["node"]: r["root"] for r in components(df).collect()}
    assert got == {**{i: 0 for i in range(1, 31)}, **{i: 31 for i in range(32, 61)}, 101: 100}


def test_mix_follows_targets(make_docs):
    texts = [" ".join(["w"] * (1 + i % 17)) for i in range(900)] + [None, ""]
    sources = ["big"] * 600 + ["mid"] * 250 + [None] * 52
    docs = make_docs(texts, sources)
    rows = mix_sources(docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_sources(docs.repartition(5)).collect()))
    total = sum(r["size"] for r in rows)
    targets = {r["source_size"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for size, target in targets.items():
        assert target <= 2 * size
        assert abs(sum(r["taken"] for r in rows if r["source_size"] == size) - target) <= 40
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in rows)


def plain_katz(train, texts, order):
    """log10 probabilities of token lists by direct recursion over dictionaries."""
    counts = Counter()
    followers = {}
    for words in train:
        row = ["<"] * (order - 1) + words
        for i in range(order - 1, len(row)):
            for k in range(order):
                history = tuple(row[i - k : i])
                counts[history, row[i]] += 1
                followers.setdefault(history, set()).add(row[i])
    seen = {h: sum(counts[h, w] for w in ws) for h, ws in followers.items()}
    discount = {}
    for k in range(1, order):
        n = Counter(c for (h, _), c in counts.items() if len(h) == k)
        for r in range(1, 6):
            beyond = 6 * n[6] / n[1] if n[1] else math.nan
            d = ((r + 1) * n[r + 1] / (r * n[r]) - beyond) / (1 - beyond) if n[r] and beyond != 1 else math.nan
            discount[k, r] = d if 0 < d < 1 else (r - 0.5) / r

    def chance(history, word):
        if not history:
            return max(counts[(), word], 1) / (seen.get((), 0) + 1)
        c = counts[history, word]
        if c:
            return discount.get((len(history), c), 1) * c / (seen[history] + 1)
        if history not in seen:
            return chance(history[1:], word)
        return backoff(history) * chance(history[1:], word)

    @cache
    def backoff(history):
        higher = sum(chance(history, w) for w in followers[history])
        return (1 - higher) / (1 - sum(chance(history[1:], w) for w in followers[history]))

    def score(words):
        row = ["<"] * (order - 1) + words
        return sum(math.log10(chance(tuple(row[i - order + 1 : i]), row[i])) for i in range(order - 1, len(row)))

    return [score(words) for words in texts]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_language_model(make_docs, odd_texts, monkeypatch, order):
    # Small groups and ranges, so that texts and counts are spread over many.
    monkeypatch.setattr(katz, "RANGE_BYTES", 20_000)
    texts = [*odd_texts, *(f"the cat number {i % 5} sat on the {'mat' if i % 3 else 'old mat'} {i * i % 11}" for i in range(60))]
    got = by_id(katz.language_model_scores(make_docs(texts), held_out(7, 2), order=order))
    words = [[*(t or "").encode().lower().split(), b""] for t in texts]
    learnt = [ws for i, ws in enumerate(words) if crc32(str(i).encode()) % 7 != 2]
    train = Counter(w for ws in learnt for w in ws)
    n, v = sum(train.values()), len(train)
    assert len(got) == len(texts)
    for i, (ws, score) in enumerate(zip(words, plain_katz(learnt, words, order))):
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(ws), sum(w in train for w in ws), n)
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((train[w] + 1) / (n + v + 1)) for w in ws))
        assert got[i]["score"] == pytest.approx(score)


def test_groups_of_texts_are_read_a_few_at_a_time(spark, scratch):
    groups = spark.range(0, 40, 1, 1).select(F.repeat(F.col("id").cast("string"), F.lit(100_000)).alias("texts"))
    katz.write_groups(groups, scratch + "/texts")
    file = pq.ParquetFile(next(Path(scratch, "texts").glob("*.parquet"))).metadata
    assert [file.row_group(i).num_rows for i in range(file.num_row_groups)] == [katz.GROUPS_READ_AT_ONCE] * 10


def test_groups_hold_their_texts_compressed(spark):
    texts = [None, "", *(f"the cat number {i} sat on the mat" for i in range(1000))]
    texts = [None if t is None else t.encode() for t in texts]
    docs = spark.createDataFrame([(i, False, t) for i, t in enumerate(texts)], "id long, held_out boolean, text binary")
    groups = [r["texts"] for r in katz.group_texts(docs.coalesce(1)).collect()]
    assert sum(map(len, groups)) < sum(len(t or b"") for t in texts) / 2
    assert [t for g in groups for t in katz.unpack_texts(pa.scalar(bytes(g)))] == texts


def test_language_model_scores_rows_without_an_id_of_their_own(make_docs):
    docs = make_docs(["a b", "a b", "c"]).withColumn("doc_id", F.when(F.col("text") == "c", 7).cast("long"))
    rows = katz.language_model_scores(docs, held_out(7, 2)).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in rows) == [(0, 3), (0, 3), (7, 2)]


def test_repeated_passages(make_docs, odd_texts):
    def text(name, n):
        return " ".join(hashlib.md5(f"{name}{i}".encode()).hexdigest()[:5] for i in range(n))

    passage = text("shared", 60)
    texts = [f"{text('a', 100)} {passage} {text('b', 50)}", f"x {passage}", text("c", 300), text("d", 9), None, ""]
    rows = repeated_passages(make_docs(texts)).collect()
    assert {r["doc_id"] for r in rows} == {0, 1}
    for r in rows:
        assert texts[r["doc_id"]][r["start"] : r["end"]] in f" {passage} "
        assert r["kept"] == (r["doc_id"] == 0)
    assert {r["doc_id"] for r in repeated_passages(make_docs(odd_texts)).collect()} == {6, 7, 8}


def test_cutting_repeats_leaves_one_copy_of_each(make_docs):
    def text(name, n):
        return " ".join(hashlib.md5(f"{name}{i}".encode()).hexdigest()[:5] for i in range(n))

    line = text("line", 40)
    copy = f"{text('before', 80)} {line} {text('after', 80)}"
    texts = [f"{text('a', 50)} {line} {text('b', 50)}", copy, copy]
    left = list(texts)
    for r in sorted(repeated_passages(make_docs(texts)).collect(), key=lambda r: -r["start"]):
        if not r["kept"]:
            left[r["doc_id"]] = left[r["doc_id"]][: r["start"]] + left[r["doc_id"]][r["end"] :]
    assert left[0] == texts[0] and left[2] == ""
    assert left[1].startswith(text("before", 80)) and left[1].endswith(text("after", 80))
    assert len(left[1]) < len(copy) - 100


def test_toxicity_of_held_out_spellings(spark, make_docs):
    # Made-up texts; "grumblesnark" and its variants stand for an insult.
    plain = [" ".join(f"calm{(i * k) % 89}word" for k in range(1, 40)) for i in range(300)]
    texts = [f"{t} grumblesnark{'sedxy'[i % 5]} so" if i % 3 == 0 else t for i, t in enumerate(plain)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(301, None)], "doc_id long, toxic int")
    got = by_id(toxicity_scores(make_docs(texts), labels, held_out(3, 1)))
    checked = [i for i in range(300) if got[i]["held_out"]]
    assert sum(got[i]["predicted"] == (i % 3 == 0) for i in checked) >= 0.95 * len(checked)
    assert len(got) == len(texts) and all(0 <= r["score"] <= 1 for r in got.values())


@pytest.mark.parametrize("operator", [exact_duplicates, quality_rules, near_duplicates, mix_sources, repeated_passages])
def test_empty_tables(make_docs, operator):
    assert operator(make_docs(["x"]).where("false")).collect() == []


def test_models_of_empty_tables(spark, make_docs):
    none = make_docs(["x"]).where("false")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity_scores(none, labels, held_out(3, 1)).collect() == []
    assert katz.language_model_scores(none, held_out(7, 2)).collect() == []


def test_passages_of_51_words_are_found_wherever_they_stand(make_docs):
    def text(name, n):
        return " ".join(hashlib.md5(f"{name} {i}".encode()).hexdigest()[: 3 + i % 5] for i in range(n))

    passages = [text(f"passage {i}", 51) for i in range(150)]
    texts = [f"{text(f'{side} {i}', i % 40 + 5)} {p} {text(f'{side} end {i}', 30)}" for side in "ab" for i, p in enumerate(passages)]
    texts += [text(f"alone {i}", 200) for i in range(50)]
    rows = repeated_passages(make_docs(texts)).collect()
    assert {r["doc_id"] for r in rows} == set(range(300))
    for r in rows:
        i = r["doc_id"] % 150
        assert r["first_id"] == i and r["kept"] == (r["doc_id"] == i)
        assert texts[r["doc_id"]].encode()[r["start"] : r["end"]].decode() in passages[i] + " "


def test_rows_without_an_id_are_one_document(make_docs):
    passage = " ".join(hashlib.md5(str(i).encode()).hexdigest()[:6] for i in range(80))
    docs = make_docs([passage, passage, passage]).withColumn("doc_id", F.expr("nullif(doc_id, 0)"))
    rows = repeated_passages(docs).collect()
    assert {(r["doc_id"], r["first_id"], r["kept"]) for r in rows} == {(None, None, True), (1, None, False), (2, None, False)}
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert repeated_passages(unnamed).count() == 0
    assert repeated_passages(docs.limit(0)).count() == 0
