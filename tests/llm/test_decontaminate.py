import pickle
import random

import numpy as np

from streamgauge.llm import decontaminate


def edits_between(a, b):
    """Levenshtein distance of two word lists by its recurrence."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_distance_is_exact():
    rng = random.Random(3)
    index = decontaminate.ItemIndex.build([(i, " ".join(rng.choice("abcd") for _ in range(12))) for i in range(20)], 0.8, 0.5)
    for k in range(20):
        window = np.array([rng.randint(0, 4) for _ in range(14)])
        edits, n = index.distance(k, window)
        best = [edits_between(index.texts[k].tolist(), window[:m].tolist()) for m in range(15)]
        assert edits == min(best) == best[n]


def test_planted_items_are_found(spark):
    """Made-up items in made-up texts: every plain copy, and edited copies at the promised rate."""
    rng = random.Random(11)
    lexicon = ["the", "of", "and", "to"] * 30 + [f"w{i}" for i in range(3000)]
    items = {i: rng.choices(lexicon, k=rng.choice((5, 9, 20, 40, 70))) for i in range(60)}
    rows, planted = [], {}
    for d in range(600):
        text, i, item = rng.choices(lexicon, k=rng.randint(0, 400)), d % 60, list(items[d % 60])
        kind = ("copy", "edited", "clean")[d % 3]
        for _ in range(decontaminate.allowed(len(item), 0.8) if kind == "edited" else 0):
            at = rng.randint(0, len(item) - 1)
            item[at:at + rng.randint(0, 1)] = ["changed"] * rng.randint(0, 1)
        if kind != "clean":
            at = rng.randint(0, len(text))
            text[at:at] = item
            planted[d] = (i, at, kind)
        rows.append((d, " ".join(text).upper() + "!", "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    known = spark.createDataFrame([(i, ", ".join(w)) for i, w in items.items()], "item_id int, text string")
    for block in (5_000, 25):
        found = {(r.doc_id, r.item_id): r for r in decontaminate.find_leaks(docs, known, block_items=block).collect()}
        hits = {kind: [(d, i) in found for d, (i, _, k) in planted.items() if k == kind] for kind in ("copy", "edited")}
        assert all(hits["copy"]) and sum(hits["edited"]) >= 0.9 * len(hits["edited"])
        assert {d for d, _ in found} <= set(planted)
        for d, (i, at, kind) in planted.items():
            if kind == "copy":
                assert (found[d, i].first_word, found[d, i].n_words, found[d, i].edits) == (at, len(items[i]), 0)


def test_long_items_are_found_at_the_promised_rate():
    """Made-up items of up to 2,000 words, a fifth of them edited, inside made-up documents."""
    rng = random.Random(5)
    lexicon = [f"w{i}" for i in range(3000)]
    weights = [1 / (i + 1) for i in range(3000)]
    items = [(n * 100 + i, rng.choices(lexicon, weights, k=n)) for n in (600, 1500, 2000) for i in range(2)]
    index = decontaminate.ItemIndex.build([(i, " ".join(w)) for i, w in items], 0.8, 0.95)
    docs = []
    for _, words in items:
        copy = list(words)
        for _ in range(decontaminate.allowed(len(words), 0.8)):
            at, kind = rng.randrange(1, len(copy)), rng.randrange(3)
            copy[at:at + (kind != 0)] = ["changed"] * (kind != 1)
        docs += [["before"] * 30 + copy + ["after"] * 30, ["before"] * 30 + words + ["after"] * 30]
    found = {(d, k): place for d, k, *place in index.search(docs)}
    assert sum((2 * k, k) in found for k in range(len(items))) >= 0.95 * len(items)
    assert all(found[2 * k + 1, k] == [30, len(w), 0] for k, (_, w) in enumerate(items))
    assert all(d // 2 == k for d, k in found)


def test_odd_rows(spark):
    item = "one two three four five six"
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, f"x {item}"), (3, item), (3, item), (4, "y " * 90_000 + item + " z " + item)],
                                 "doc_id long, text string")
    known = spark.createDataFrame([(1, item), (2, None), (None, item), (3, "one two"), (4, "")], "item_id int, text string")
    found = sorted(((r.doc_id, r.item_id, r.first_word) for r in decontaminate.find_leaks(docs, known).collect()), key=str)
    places = [(None, 1), (3, 0), (3, 0), (4, 90_000), (4, 90_007)]
    short = [(None, 3, 1), (3, 3, 0), (3, 3, 0), (4, 3, 90_000), (4, 3, 90_007)]
    assert found == sorted([*((d, i, at) for d, at in places for i in (1, None)), *short], key=str)
    assert decontaminate.find_leaks(docs, known.limit(0)).collect() == []
    assert decontaminate.find_leaks(docs.limit(0), known).collect() == []


def test_scripts_without_spaces(spark):
    """Made-up sentences in Japanese, Chinese and Thai, copied whole, and one of them with two letters changed."""
    items = ["東京の天気は明日から雨になるでしょう。", "北京的天气明天会下雨吗？", "วันนี้อากาศดีมาก", "はい"]
    texts = [f"前書き。{items[0]}後書き", f"x {items[1]} y", items[2], items[0].replace("天気", "空模"), "関係のない文章です", "答えは、はい。"]
    docs, known = (spark.createDataFrame(list(enumerate(t)), f"{name} int, text string") for t, name in ((texts, "doc_id"), (items, "item_id")))
    found = {(r.doc_id, r.item_id, r.edits) for r in decontaminate.find_leaks(docs, known).collect()}
    assert found == {(0, 0, 0), (1, 1, 0), (2, 2, 0), (3, 0, 2), (5, 3, 0)}


def test_leaks_equal_a_search_of_every_window():
    """Made-up documents of few words, so that many windows are nearly items, against the distance of every window."""
    rng = random.Random(2)
    items = [(i, rng.choices("abcdefgh", k=rng.choice((2, 4, 6, 12)))) for i in range(12)]
    index = decontaminate.ItemIndex.build([(i, " ".join(w)) for i, w in items], 0.8, 0.99)
    docs = [rng.choices("abcdefgh", k=60) + items[d % 12][1] + rng.choices("abcdefgh", k=5) for d in range(150)]
    found = {(d, k) for d, k, *_ in index.search(docs)}
    want = {(d, k) for d, text in enumerate(docs) for k, (_, item) in enumerate(items) for at in range(len(text))
            if min(edits_between(item, text[at:at + n]) for n in range(len(item) + 3)) <= decontaminate.allowed(len(item), 0.8)}
    assert found <= want and len(found) >= 0.95 * len(want)


def test_index_of_many_items_stays_small():
    rng = random.Random(6)
    items = [(i, " ".join(f"w{rng.randrange(50_000)}" for _ in range(rng.randint(15, 200)))) for i in range(1500)]
    assert len(pickle.dumps(decontaminate.ItemIndex.build(items, 0.8, 0.95))) < 30e6
