import random

import numpy as np
import pytest

from starblend.llm.components import smallest_reachable
from starblend.llm.near_duplicates import near_duplicate_groups
from starblend.llm.superminhash import signatures
from starblend.llm.text import mix


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                joint = len(sets[a] | sets[b])
                if common and 100 * common >= 75 * joint and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


def test_groups_equal_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for base in range(12):
        words = [f"t{rng.randrange(400)}" for _ in range(rng.choice([4, 30, 90, 140]))]
        for _ in range(8):
            rows.append((len(rows) * 3, edited(words, rng.choice([0, 0, 1, 2, 3, 5]), rng)))
    rows += [(1, None), (2, ""), (4, " \n\t"), (5, "One two"), (7, "one\vTWO"), (8, "one two three"), (10, "É a b c d"), (11, "é a b c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' digest", "1 n_shingles").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}
    assert got == brute_force(rows)


def test_large_group_is_compared_in_blocks(spark, monkeypatch):
    from starblend.llm import near_duplicates

    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 7)
    rng = random.Random(3)
    words = [f"t{i}" for i in range(120)]
    rows = [(i, edited(words, rng.choice([1, 2, 3, 4, 5]), rng)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}
    assert got == brute_force(rows)


def test_repeated_rows_and_missing_ids_and_empty_table(spark):
    text = "a b c d e f g"
    rows = [(5, text), (5, text), (3, text), (None, text), (None, None), (9, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or -1, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()), key=str)
    assert got == sorted([(5, 3, False), (5, 3, False), (3, 3, True), (-1, None, True), (-1, None, True), (9, 9, True)], key=str)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("common,own", [(300, 100), (60, 20), (5, 5)])
def test_share_of_equal_slots_estimates_similarity(common, own):
    shared = np.arange(common, dtype=np.uint64)
    errors = []
    for trial in range(40):
        a = np.concatenate([shared, np.arange(1000, 1000 + own, dtype=np.uint64)]) + np.uint64(trial * 10000)
        b = np.concatenate([shared, np.arange(3000, 3000 + own, dtype=np.uint64)]) + np.uint64(trial * 10000)
        both = mix(np.concatenate([a, b]))
        s = signatures(both, np.repeat([0, 1], [len(a), len(b)]), 2, 128)
        assert np.isfinite(s).all()
        errors.append((s[0] == s[1]).mean() - common / (common + 2 * own))
    assert abs(np.mean(errors)) < 0.02
    # an ordinary MinHash signature of 128 slots has this standard deviation at most
    assert np.std(errors) < 1.25 * np.sqrt(0.25 / 128)


def test_long_chain_of_links_has_one_root(spark):
    links = spark.range(60).selectExpr("id + 1 a", "id b").union(spark.range(100, 105).selectExpr("id a", "id + 1 b"))
    got = {r.id: r.root for r in smallest_reachable(links).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 106)}}


def test_repeated_rows_lose_no_links(spark):
    # Two bands only, so that many links are found in one of them alone.
    rng, rows = random.Random(2), []
    for group in range(300):
        for member in range(4):
            words = [f"g{group}w{k}" for k in range(120)]
            words[rng.randrange(5, 115)] = f"m{member}"
            rows.append((10 * group + member, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once, twice = (
        {(r.doc_id, r.component_id) for r in near_duplicate_groups(d, bands=2, rows=2).collect()} for d in (docs, docs.union(docs))
    )
    assert once == twice
