import random
import re
from collections import Counter

import pytest

from starblend.llm.line_rules import apply_rules
from starblend.llm.quality_classifier import fit_rules, score_texts, tree_paths

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = SPACE.findall(text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    repeated = {j for i, run in enumerate(runs) if often[run] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if SPACE.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(text.count(c) for c in "#*$%&|<>"),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_equal_brute_force(spark):
    rng = random.Random(4)
    pieces = ["a", "b", "é", "中", "#", "|x", " ", " ", "\n", "\t", "\r", "　", "\x1c", "0"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(120))) for _ in range(400)]
    texts += [None, "", "\n\n", "a b c d e f g h " * 2, " a\n a\na", "x " * 300000]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    docs = docs.selectExpr("*", "1 id", "2 n_words", "'h' host").repartition(6)
    for r in apply_rules(docs).collect():
        want = expected(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, texts[r.doc_id]
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])


def test_lines_repeated_by_a_host_are_taken_out(spark):
    def prose(i, n):
        return " ".join(f"w{i}x{k}" for k in range(n)).translate(str.maketrans("0123456789", "abcdefghij"))

    menu = "Home  About us Contact 2024 " + prose(1000, 30)
    rows = [(i, f"{prose(i, 40)}\n{menu.upper() if i % 2 else menu}", "a") for i in range(12)]
    rows += [(20 + i, f"{prose(20 + i, 5)}\n{menu}", "a") for i in range(3)]  # little else
    rows += [(30 + i, f"{prose(30 + i, 5)}\n{menu}", "b") for i in range(3)]  # seldom on this host
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.n_left_words, r.kept) for r in apply_rules(docs, max_documents=10).collect()}
    assert all(got[i] == (40, True) for i in range(12))
    assert all(got[20 + i] == (5, False) and got[30 + i] == (40, True) for i in range(3))
    assert apply_rules(docs.limit(0)).count() == 0


def test_line_limit_follows_the_size_of_the_host(spark):
    def words(i, n):
        return " ".join(f"w{i}x{k}" for k in range(n)).translate(str.maketrans("0123456789", "abcdefghij"))

    menu = words(9999, 30)
    # The menu is in all 8 documents of a small host, in 30 of 1,000 and in 15 of 1,000.
    hosts = {"small": (8, 8), "often": (1000, 30), "seldom": (1000, 15), None: (8, 8)}
    rows = [(f"{words(i, 25)}\n{menu}" if i < k else words(i, 25), h) for h, (n, k) in hosts.items() for i in range(n)]
    docs = spark.createDataFrame([(i, t, h) for i, (t, h) in enumerate(rows)], "doc_id long, text string, source string")
    cut = Counter(rows[r.doc_id][1] for r in apply_rules(docs).collect() if "\n" in rows[r.doc_id][0] and r.n_left_words == 25)
    assert cut == {"small": 8, "often": 30, None: 8}


def test_texts_come_back_without_frequent_lines(spark):
    rng = random.Random(3)
    often = ["Home | About 2024", "Ünï cödé © 1", "all rights  reserved"]
    texts = []
    for i in range(400):
        own = [f"é{chr(97 + i % 26)}{chr(97 + i // 26)} {chr(97 + k)}" for k in range(3)]
        texts.append("\n".join(rng.choice([*own, *often, "", " "]) for _ in range(rng.randrange(9))))
    # Ids are missing or repeated, and some texts are too.
    docs = [(None if i % 5 == 0 else i // 2, t) for i, t in enumerate([*texts, None, *texts[:9]])]
    frame = spark.createDataFrame([(*d, "a") for d in docs], "doc_id long, text string, source string").repartition(3)
    want = Counter((i, t if t is None else "\n".join(x for x in t.split("\n") if x not in often)) for i, t in docs)
    got = apply_rules(frame, max_documents=30).collect()
    assert Counter((r.doc_id, r.text) for r in got) == want
    assert all(r.n_left_words == len(SPACE.findall(r.text or "")) for r in got)


@pytest.fixture(scope="module")
def corpus(spark):
    # made-up prose against made-up junk (repeated words, symbols)
    rng, rows = random.Random(9), []
    for i in range(600):
        words = ["".join(rng.choice("etaoinshr") for _ in range(rng.randrange(1, 9))) for _ in range(rng.randrange(20, 150))]
        good = i % 4 != 0
        if not good:
            words = [w + "###" for w in words] if i % 8 else words[:5] * 20
        rows.append((i, " ".join(words), int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_rules_rank_held_out_texts(corpus):
    labels = corpus.select("doc_id", "quality")
    model = fit_rules(corpus, labels.where("doc_id % 3 <> 0"))
    assert 0 < len(model.weights) < 80 and str(model)
    rows = score_texts(corpus.where("doc_id % 3 = 0"), model).join(labels, "doc_id").collect()
    pairs = [(g.score, b.score) for g in rows if g.quality for b in rows if not b.quality]
    assert sum((g > b) + 0.5 * (g == b) for g, b in pairs) / len(pairs) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_classifier_without_usable_labels(spark, corpus):
    labels = corpus.select("doc_id", "quality")
    odd = spark.createDataFrame([(1, None), (None, "x"), (1, "")], "doc_id long, text string")
    good = fit_rules(corpus, labels.where("quality = 1"))
    none = fit_rules(corpus, labels.limit(0))
    assert [r.score > 0.99 for r in score_texts(odd, good).collect()] == [True] * 3
    assert [r.score > 0.99 for r in score_texts(odd, none).collect()] == [True] * 3
    assert score_texts(odd.limit(0), none).count() == 0


def test_paths_keep_the_tightest_threshold():
    text = "Tree 0\n If (feature 0 <= 9.0)\n  If (feature 0 <= 4.0)\n   Predict: 0.0\n  Else (feature 0 > 4.0)\n   Predict: 1.0\n Else (feature 0 > 9.0)\n  Predict: 1.0"
    assert tree_paths(text) == {
        (("words", "<=", 9.0),),
        (("words", "<=", 4.0),),
        (("words", "<=", 9.0), ("words", ">", 4.0)),
        (("words", ">", 9.0),),
    }
