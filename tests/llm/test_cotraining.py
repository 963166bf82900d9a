import numpy as np

from streamgauge.llm import cotraining, jobs


def test_documents_held_out_from_the_labels_are_told_apart(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    model = cotraining.train(docs, labels.where("doc_id % 3 = 0"), at_most=1500)
    rows = (cotraining.score_documents(docs, model).withColumn("kept", cotraining.is_good())
            .join(labels.where("doc_id % 3 != 0"), "doc_id").collect())
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.1 * len(bad)


def test_each_view_teaches_the_other():
    """Made-up rows with few labels: unlabelled rows put good and bad ones in a better order."""
    rng = np.random.default_rng(2)
    good = rng.integers(0, 2, 3000)
    tables = tuple(rng.normal(size=(3000, 30)) + 3 * good[:, None] * (np.arange(30) < 2) for _ in range(2))
    known, misplaced = np.where(np.arange(3000) < 40, good, -1), []
    for rounds in (0, 4):
        ordered = good[np.argsort(cotraining.co_train(tables, known, rounds=rounds).score(tables)[0])]
        misplaced.append(int((np.cumsum(ordered) * (1 - ordered)).sum()))
    assert misplaced[1] < misplaced[0] / 2


def test_lessons_of_a_table_equal_those_of_its_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang", "source")
    rows = docs.collect()
    tables = np.stack([cotraining.content_view(r.text or "") for r in rows]), np.stack([cotraining.page_view(r.text or "", r.lang, r.source) for r in rows])
    rng = np.random.default_rng(5)
    views = [cotraining.Logistic(rng.normal(size=x.shape[1] + 1)) for x in tables]
    got = cotraining.table_lessons(docs.repartition(5), views)
    for k, x in enumerate(tables):
        other = 1 / (1 + np.exp(-views[1 - k](tables[1 - k])))
        for label in (0, 1):
            count, curvature, gradient = 0, 0, 0
            for row, p in zip(x, other):  # one row at a time
                if (p if label else 1 - p) >= 0.95:
                    row = np.array([1, *row])
                    own = 1 / (1 + np.exp(-row @ views[k].weights))
                    count, curvature, gradient = count + 1, curvature + own * (1 - own) * np.outer(row, row), gradient + (label - own) * row
            n, slopes = got[k, label]
            assert n == count
            assert np.allclose(slopes[:, :-1], curvature) and np.allclose(slopes[:, -1], gradient)


def test_odd_rows(spark, data_dir):
    rows = [(1, None, None, None, "x"), (1, None, None, None, "x"), (None, "", "en", "s", "x"), (3, "word " * 100_000, "en", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string")
    labels = spark.createDataFrame([(1, None), (None, 0), (3, 1), (3, 0)], "doc_id long, quality int")
    nothing = cotraining.train(docs, labels)
    assert [r.score for r in cotraining.score_documents(docs, nothing).collect()] == [1.0] * 4
    assert cotraining.train(docs.limit(0), labels.limit(0)).views == ()
    scored = jobs.document_quality_scores(spark, f"{data_dir}/odd")
    assert scored.count() == spark.read.parquet(f"{data_dir}/odd/documents.parquet").count()
    assert scored.where("score is null or score < 0 or score > 1").isEmpty()
