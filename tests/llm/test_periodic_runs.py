import random
import re

import numpy as np
import pytest

from starblend.llm.jobs import collapse_periodic_runs
from starblend.llm.periodic_runs import collapse_runs, find_runs
from starblend.llm.text import mix


def brute(words, least=24, repeats=3):
    n, found = len(words), []
    for period in range(1, n // repeats + 1):
        at = period
        while at < n:
            end = at
            while end < n and words[end] == words[end - period]:
                end += 1
            start = at - period
            if end - start >= max(least, repeats * period):
                if not any(all(words[i] == words[i - p] for i in range(start + p, end)) for p in range(1, period)):
                    found.append((start, end - start, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    words = []
    for _ in range(rng.randrange(6)):
        unit = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randrange(1, rng.choice([3, 10, 40])))]
        words += (unit * rng.randrange(1, 9))[: rng.randrange(1, 200)]
        words += [rng.randrange(4) for _ in range(rng.randrange(20))]
        if rng.random() < 0.2:
            words *= 3
    return words[:600]


@pytest.mark.parametrize("least, repeats", [(24, 3), (6, 3), (3, 3), (10, 4)])
def test_runs_equal_brute_force(least, repeats):
    rng, total = random.Random(least), 0
    for _ in range(60):
        texts = [repetitive(rng) for _ in range(3)]
        words = mix(np.array(sum(texts, []), dtype=np.uint64) + np.uint64(5))
        first, want = 0, []
        for text in texts:
            want += [(start + first, length, period) for start, length, period in brute(text, least, repeats)]
            first += len(text)
        owner = np.repeat(np.arange(3), [len(t) for t in texts])
        assert [tuple(r) for r in find_runs(words, owner, least, repeats).tolist()] == want
        total += len(want)
    assert total > 100


def test_documents_keep_one_period_of_each_run(spark):
    rng = random.Random(4)
    texts = [rng.choice([" ", "\n", " \t "]).join(f"w{x}é" for x in repetitive(rng)) + rng.choice(["", " ", "\n\n"]) for _ in range(150)]
    texts += [None, "", "  \n", "a", " a  b ", "x " * 30_000, "one two " * 40 + "two " * 40]
    rows = [(i // 2, t) for i, t in enumerate(texts)] + [(None, "a b " * 20), (2**62 + 1, "z " * 24), (5, texts[0])]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 runs", "'i' id").repartition(3)
    want = []
    for own, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute(words) if len(words) < 2000 else [(0, len(words), 1)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        want.append((own, runs, None if text is None else " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.text) for r in collapse_runs(frame).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert collapse_runs(frame.limit(0)).count() == 0


def test_run_with_most_periods_is_named(spark):
    # The second stretch has 40 periods; of equal ones the first counts.
    rows = [(1, "a b c " * 9 + "x " + "d e " * 40), (2, "a b " * 12 + "x " + "c d " * 12), (3, "no run")]
    got = {r.doc_id: tuple(r)[1:6] for r in collapse_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (2, 28, 80, 2, 40_000), 2: (2, 0, 24, 2, 12_000), 3: (0, None, None, None, None)}
