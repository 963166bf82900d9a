import random

import pytest
import xxhash
from pyspark.sql import functions as F

from streamgauge.llm import components, simhash


def plain_fingerprint(text, width=4):
    """The definition, bit by bit."""
    words, word = [], ""
    for c in (text or "") + " ":
        if c in " \t\n\v\f\r":
            words += [word] if word else []
            word = ""
        else:
            word += c.lower() if c.isascii() else c
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(nodes, close):
    """The smallest reachable node of each node, by repeated search over all pairs."""
    least = {}
    for start in sorted(nodes):
        todo = [start] if start not in least else []
        while todo:
            x = todo.pop()
            if x not in least:
                least[x] = start
                todo += [y for y in nodes if y not in least and close(x, y)]
    return least


@pytest.mark.parametrize("text", [None, "", " \n\t", "One", "a b c", "A b C d", "É é x y\x0bz w", "to be or not " * 50])
def test_fingerprint_follows_the_definition(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("limit", [100, 4096])
def test_links_connect_what_all_close_pairs_connect(spark, limit):
    rng = random.Random(5)
    base = rng.getrandbits(64)
    dense = {base ^ sum(1 << b for b in rng.sample(range(0, 40, 3), rng.randint(0, 7))) for _ in range(300)}
    spread = {rng.getrandbits(64) for _ in range(200)}
    nodes = {simhash._signed(x) for x in dense | spread | {0, 1, (1 << 64) - 1}}
    fps = spark.createDataFrame([(x,) for x in nodes], "fp long")
    roots = components.connected_components(simhash.fingerprint_links(fps, 4, limit))
    found = {x: x for x in nodes} | {r.node: r.root for r in roots.collect()}
    mask = simhash.ALL_BITS
    assert found == plain_groups(nodes, lambda a, b: ((a ^ b) & mask).bit_count() <= 4)


def test_long_chains_and_hubs_become_one_component(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    hub = spark.range(1001, 1500).select(F.col("id").alias("a"), F.lit(1500).cast("long").alias("b"))
    odd = spark.createDataFrame([(7, 7), (None, 3), (5000, 5000), (1, 0)], "a long, b long")
    rows = components.connected_components(chain.unionByName(hub).unionByName(odd)).collect()
    assert {(r.node, r.root) for r in rows} == {(i, 0) for i in range(1, 201)} | {(i, 1001) for i in range(1002, 1501)}


def test_groups_of_documents_with_odd_rows(spark):
    rng = random.Random(1)
    text = " ".join(rng.choice("abcdefgh") * rng.randint(1, 6) for _ in range(400))
    rows = [(9, text, "x"), (4, text.upper(), None), (4, text.upper(), None), (30, None, "x"), (12, "  \n", "x"),
            (None, text, "x"), (7, "another short text of its own", "x"), (2, "one", "x"), (8, "x " * 100_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = sorted(((r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()), key=str)
    ids = {9: 4, 4: 4, 30: 12, 12: 12, None: 4, 7: 7, 2: 2, 8: 8}
    assert got == sorted(((i, f"{plain_fingerprint(t):016x}", ids[i]) for i, t, _ in rows), key=str)
    assert simhash.near_duplicate_groups(docs.limit(0)).collect() == []
