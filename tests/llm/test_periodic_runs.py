import random

import numpy as np
from pyspark.sql import functions as F

from streamgauge.llm.periodic_runs import collapse_runs, repetitive_stretches, run_digests, runs_of


def plain_runs(words, times=4, shortest=6):
    """Every period tried at every place."""
    found = {}
    for p in range(1, len(words) // times + 1):
        same = [i + p < len(words) and words[i] == words[i + p] for i in range(len(words))]
        i = 0
        while i < len(words):
            j = i
            while same[j]:
                j += 1
            if j > i and j - i + p >= max(shortest, times * p):
                found.setdefault((i, j - i + p), p)
            i = j + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_words(rng):
    """Made-up words: short phrases, each repeated a few times."""
    words, letters = [], rng.choice("1238")
    for _ in range(rng.randint(0, 12)):
        words += [rng.randrange(int(letters)) for _ in range(rng.randint(1, 5))] * rng.randint(1, 7)
    return words


def test_runs_equal_brute_force():
    rng = random.Random(5)
    for _ in range(3000):
        words, times = repetitive_words(rng), rng.choice((2, 3, 4))
        assert runs_of(words, times, 6) == plain_runs(words, times, 6)
        inside = [(first + s, n, p) for first, stop in repetitive_stretches(np.array(words, np.int64)) for s, n, p in runs_of(words[first:stop])]
        assert inside == plain_runs(words)


def test_long_repetitions_take_linear_time():
    assert runs_of([1] * 50_000) == [(0, 50_000, 1)]
    phrase = random.Random(1).choices(range(1000), k=9000)
    assert runs_of([7, *phrase * 5, 7]) == [(1, 45_000, 9000)] or phrase[-1] == 7


def test_documents(spark):
    rng = random.Random(8)
    texts = [None, "", " \n", "a", "a " * 6, "a " * 5, "la\x0bla\x0cla\r\nla la\tla end", "\x1ca\x1c " * 6, "é 日本 " * 4 + "é", "x y " * 4 + "x y z " * 4]
    texts += [" ".join(map(str, repetitive_words(rng))) for _ in range(300)] + ["b c d " * 40_000]
    docs = spark.createDataFrame([(None if i % 50 == 3 else i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumn("runs", F.lit("x"))
    want = []
    for r in docs.collect():
        words = [w.decode() for w in (r.text or "").encode().split()]
        runs = plain_runs(words) if len(words) < 1000 else [(0, 120_000, 3)]
        repeated = {i for s, n, p in runs for i in range(s + p, s + n)}
        want.append((r.doc_id, runs, " ".join(w for i, w in enumerate(words) if i not in repeated)))
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert collapse_runs(docs.limit(0)).collect() == []


def test_the_strongest_run(spark):
    # Periods 1, 2 and 1 repeated 6, 6 and 6 times, then one repeated 6.5 times.
    texts = ["a a a a a a x b c b c b c b c b c b c y d d d d d d", "a a a a a a x b c b c b c b c b c b c b", "one two"]
    rows = run_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in rows] == [(3, 0, 6, 1, 6000), (2, 7, 13, 2, 6500), (0, None, None, None, None)]
