import corpus_pipeline
from streamgauge.llm import decontaminate, simhash


def test_every_stage_takes_effect(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, tables).checkpoint()
        assert after.columns == docs.columns
        kept[name] = {r.doc_id for r in after.select("doc_id").collect()}
        docs = after
    good = kept["quality classifier"]
    assert sum(i in good for i, q in labels.items() if q == 1) >= 0.98 * sum(labels.values())
    assert sum(i in good for i, q in labels.items() if q == 0) <= 0.15 * sum(q == 0 for q in labels.values())
    assert len(kept["language identification"]) >= 0.99 * len(good)
    assert kept["benchmark decontamination"] < kept["near-duplicate removal"] < kept["language identification"]
    groups = simhash.near_duplicate_groups(docs).collect()
    assert {r.component_id for r in groups} == {r.doc_id for r in groups} and len(groups) == docs.count()


def test_odd_rows(spark, data_dir):
    encoded = corpus_pipeline.run(spark, f"{data_dir}/odd")
    assert encoded.columns == ["doc_id", "ids", "decoded"] and encoded.count() > 300


def test_no_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_dir}/odd").checkpoint()
    assert docs.collect() == []


def test_null_and_shared_ids_cost_no_other_document(spark, data_dir):
    # Made-up documents without an id or with a shared one: copies, a benchmark leak and clean texts.
    tables = f"{data_dir}/sf0.001"
    item = spark.read.parquet(f"{tables}/benchmark.parquet").first().text
    clean = [" ".join(f"{w}{i}" for i in range(40)) for w in ("apple", "river", "stone", "cloud", "paper")]
    rows = [(None, clean[0]), (None, clean[0]), (None, clean[1]), (7, clean[1]), (None, clean[2]), (7, clean[3]), (7, clean[4]),
            (None, item), (7, f"{clean[0][:30]} {item}"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as row_key", "1 as key")
    rows = [(*r, "x", 1) for r in rows]
    once = corpus_pipeline.keep_one_of_near_duplicates(spark, docs.limit(7), tables)
    assert once.columns == docs.columns
    assert sorted(map(tuple, once.collect()), key=str) == sorted([rows[0], *rows[3:7]], key=str)
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, tables)
    assert sorted(map(tuple, left.collect()), key=str) == sorted([*rows[:7], rows[9]], key=str)


def test_short_documents_are_not_taken_for_an_unknown_language(spark, data_dir):
    # Made-up texts: a rare name alone, a long text in a script that no labelled document has, no letter.
    given = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text", "lang")
    unknown = "".join(chr(0x3B1 + i * i % 23) + " " * (i % 7 == 0) for i in range(400))
    rows = [(-1, "Qwyxzk.", None), (-2, unknown, None), (-3, "42", None)]
    docs = given.unionByName(spark.createDataFrame(rows, given.schema))
    kept = corpus_pipeline.keep_known_languages(spark, docs, f"{data_dir}/sf0.001")
    assert [r.doc_id for r in kept.where("doc_id < 0").collect()] == [-1]


def test_texts_are_not_shuffled_to_drop_leaks(spark, scratch, monkeypatch):
    # Made-up items and documents: a leaked item, one that is too short to count inside a text, a clean text.
    spark.createDataFrame([(1, "seven green boats cross the wide river at noon"), (2, "yes")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = ["then seven green boats cross the wide river at noon again", "yes", "yes it is", "nothing of the kind", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert "Exchange" not in left._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 4]
    monkeypatch.setattr(decontaminate, "BLOCK_ITEMS", 1)
    assert sorted(r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch).collect()) == [2, 3, 4]
