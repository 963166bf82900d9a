from pyspark.sql import functions as F

from streamgauge.llm import jobs, languages


def test_held_out_documents_get_their_language(spark, data_dir):
    found = jobs.document_languages(spark, f"{data_dir}/sf0.01")
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = found.join(docs, "doc_id").where("held_out").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    assert found.count() == docs.count()


def test_odd_texts(spark):
    # Made-up rows: nothing to tell a language by, one letter, another script, a very long text.
    rows = [(1, None, "en"), (2, "", "en"), (3, "42 !? --", "en"), (4, "the then there", "en"), (4, "the then there", "en"),
            (5, "das dass der", "de"), (None, "the other", None), (6, "x", "en"), (7, "日本語", "de"), (8, "the then " * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    model = languages.train(docs)
    assert model.languages == ["de", "en"]
    found = [(r.doc_id, r.lang_pred, round(r.score, 2)) for r in languages.identify(docs, model).collect()]
    assert found[:3] == [(1, "und", 0), (2, "und", 0), (3, "und", 0)]
    assert [f[1] for f in found[3:]] == ["en", "en", "de", "en", "en", "de", "en"]
    assert all(0 <= f[2] <= 1 for f in found)
    nothing = languages.train(docs.limit(0))
    assert {r.lang_pred for r in languages.identify(docs, nothing).collect()} == {"und"}
    assert languages.identify(docs.limit(0), model).collect() == []


def test_vectors_add_up_bound_letters():
    import numpy as np

    vectors = languages.TextVectors(256)
    a = vectors("aB")  # one blank on each side: " ab" and "ab "
    blank, x, y = (vectors.letters[0, vectors.rows[c]].astype(int) for c in (0, ord("a"), ord("b")))
    def bind(*ls):
        return np.prod([np.roll(v, 2 - i) for i, v in enumerate(ls)], axis=0)
    assert (a == bind(blank, x, y) + bind(x, y, blank)).all()


def test_rare_languages_are_learned_from_large_tables(spark):
    # Made-up rows: 2,000 in one language, one in another.
    rows = [(i, f"the then there {'abcdefghij'[i % 10]}", "en") for i in range(2000)] + [(5000, "日本語", "ja")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.train(docs, at_most=50)
    assert model.languages == ["en", "ja"]
    assert [r.lang_pred for r in languages.identify(docs.where("doc_id >= 1999"), model).orderBy("doc_id").collect()] == ["en", "ja"]
