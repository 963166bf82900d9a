import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from streamgauge.llm import jobs, rules


def plain_statistics(text):
    """The counts by definition."""
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines, seen, dups = text.split("\n"), set(), 0
    for line in lines:
        if re.search("[^\x20\x09-\x0d]", line):
            dups += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dups, len(repeated))


def test_statistics_follow_their_definition(spark, data_dir):
    # Made-up rows after the given ones.
    odd = [None, "", " \n\t ", "one", "a b", "a b c", "a b c a b c", "x x x x x", "l\nl\n \n \nl \nl", "# é\x0bñ <b> 😀|", "a b c d",
           "to be or not to be " * 5000]
    docs = (spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
            .unionByName(spark.createDataFrame([(None if i == 3 else -i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
            .withColumn("n_words", F.lit("x")))
    want = sorted(((r.doc_id, *plain_statistics(r.text)) for r in docs.collect()), key=str)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert sorted(map(tuple, rules.text_statistics(docs).select(columns).collect()), key=str) == want
    assert rules.text_statistics(docs.limit(0)).collect() == []


def test_good_documents_stay_and_bad_ones_go(spark, data_dir):
    found = jobs.document_quality_rules(spark, f"{data_dir}/sf0.01")
    rows = found.join(spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"), "doc_id").where("not base_failed").collect()
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.05 * len(bad)
    assert found.where("base_failed and kept").isEmpty()


def test_learned_list_on_made_up_measures():
    rng = np.random.default_rng(3)
    x = rng.random((3000, len(rules.MEASURES)))
    bad = (x[:, 0] > 0.8) | ((x[:, 2] > 0.7) & (x[:, 4] <= 0.3))
    learned = rules.learn_list(x, bad)
    rejected = np.any([rules._covers(r, x) for r in learned.rules], axis=0)
    assert (rejected == bad).mean() > 0.98
    assert {c.measure for r in learned.rules for c in r} >= {"symbols_per_word", "repeat_share"}


def test_nothing_to_learn_keeps_all(spark):
    docs = spark.createDataFrame([(1, "word and other " * 40 + " ".join(map(str, range(300)))), (1, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 0), (1, 1)], "doc_id long, quality int")
    learned = rules.train(docs, labels)
    assert str(learned) == "keep all"
    assert sorted(r.kept for r in rules.apply_rules(docs, learned).collect()) == [False, True]
