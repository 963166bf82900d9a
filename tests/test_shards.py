"""Shard folders: committed reads, line checks, request packing and the generator."""
import json
import os

from pyspark.sql import functions as F

from streamgauge.operators import generate, shards
from streamgauge.sources.shards import is_committed, read_committed_shards


def test_pack_requests_sizes(spark):
    rows = [("a", p, f'{{"i":{p}}}') for p in range(1201)] + [("b", p, "{}") for p in range(500)]
    df = spark.createDataFrame(rows, "path string, pos long, record string")
    got = sorted((r.path, r.request_no, r.n, r.first_pos, r.last_pos) for r in shards.pack_requests(df, 500).collect())
    assert [(p, n) for p, _, n, _, _ in got] == [("a", 500), ("a", 500), ("a", 201), ("b", 500)]
    first = shards.pack_requests(df, 500).where("path = 'a' and request_no = 2").first()
    assert [r["i"] for r in json.loads(first.body)] == list(range(1000, 1201))


def test_stamp_replaces_sent_at_and_keeps_fields(spark):
    from datetime import datetime
    lines = ['{"name":"b","sent_at":"old","x":1}', '{"a":1,"a":2}', "{}"]
    df = spark.createDataFrame([(t,) for t in lines], "line string")
    c = shards.classify_lines(df)
    clock = F.lit(datetime(2026, 3, 2, 1, 2, 3, 4)).cast("timestamp")
    out = [json.loads(r.rec) for r in c.select(shards.stamp_sent_at(F.col("_parsed"), clock).alias("rec")).collect()]
    assert out == [{"name": "b", "sent_at": "2026-03-02 01:02:03.000004", "x": 1},
                   {"a": 2, "sent_at": "2026-03-02 01:02:03.000004"},
                   {"sent_at": "2026-03-02 01:02:03.000004"}]


def test_classify_files(spark):
    files = [("/r/gen-0/part-00000-x.json", 10), ("/r/gen-0/.part-00000-x.json.crc", 1), ("/r/gen-0/_SUCCESS", 0),
             ("/r/gen-1/_temporary/0/part-00001-y.json", 5), ("/r/gen-2/part-00000-z.json", 0)]
    df = spark.createDataFrame(files, "path string, length long")
    got = {r.path: r.committed for r in shards.classify_files(df).collect()}
    assert got == {"/r/gen-0/part-00000-x.json": True, "/r/gen-1/_temporary/0/part-00001-y.json": False,
                   "/r/gen-2/part-00000-z.json": False}


def test_generator_is_seeded_and_committed_read(spark, scratch):
    a = generate.generate_users(generate.range_source(spark, 200, 3), seed=5)
    b = generate.generate_users(generate.range_source(spark, 200, 7), seed=5)
    assert sorted(a.collect()) == sorted(b.collect())
    stats = a.agg(F.min("age"), F.max("age"), F.count_distinct("city")).first()
    assert 18 <= stats[0] and stats[1] <= 99 and stats[2] <= 4
    out = os.path.join(scratch, "gen-0")
    generate.write_json_shards(a, out)
    assert is_committed(spark, out)
    lines = read_committed_shards(spark, out).collect()
    assert len(lines) == 200
    for path in {r.path for r in lines}:
        with open(path.replace("file://", "").replace("file:", "")) as fh:
            expected = fh.read().splitlines()
        got = sorted((r.pos, r.line) for r in lines if r.path == path)
        assert got == list(enumerate(expected))
    os.makedirs(os.path.join(scratch, "gen-1"))
    assert read_committed_shards(spark, os.path.join(scratch, "gen-1")).count() == 0


def test_dispatch_then_explode_is_identity(spark, data_dir, scratch):
    from datetime import datetime

    from streamgauge.operators import gateway
    from streamgauge.plans import shards as shard_jobs

    d = os.path.join(data_dir, "odd")
    clock = datetime(2026, 3, 2, 6, 0, 0, 123456)
    reqs = shard_jobs.dispatch_committed_shards(spark, d, size=500, clock=clock,
                                                rejects_path=os.path.join(scratch, "rejects"))
    rows = reqs.collect()
    assert all(0 < r.n <= 500 for r in rows)
    by_path = {}
    for r in rows:
        by_path.setdefault(r.path, []).append(r)
    for path, rs in by_path.items():
        rs.sort(key=lambda r: r.request_no)
        assert [r.request_no for r in rs] == list(range(len(rs)))
        assert all(r.n == 500 for r in rs[:-1])
    # the requests pass the gateway and split back into the committed objects, in order
    as_requests = reqs.select(F.concat_ws(":", "path", F.col("request_no").cast("string")).alias("request_id"),
                              F.lit(clock).cast("timestamp").alias("received_at"),
                              F.lit("application/json").alias("content_type"), "body")
    exploded = gateway.explode_accepted(as_requests).collect()
    got = {}
    for e in exploded:
        path, no = e.request_id.rsplit(":", 1)
        got[(path, int(no), e.pos)] = json.loads(e.element)
    kept = shards.kept_objects(shards.committed_lines(
        spark.read.parquet(f"{d}/shard_files.parquet"), spark.read.parquet(f"{d}/shard_lines.parquet"))).collect()
    exp = {}
    for path in {k.path for k in kept}:
        objs = sorted((k for k in kept if k.path == path), key=lambda k: k.pos)
        for i, k in enumerate(objs):
            rec = json.loads(k.line)
            rec["sent_at"] = "2026-03-02 06:00:00.123456"
            exp[(path, i // 500, i % 500)] = rec
    assert got == exp
    rejected = spark.read.parquet(os.path.join(scratch, "rejects")).count()
    committed = shards.committed_lines(spark.read.parquet(f"{d}/shard_files.parquet"),
                                       spark.read.parquet(f"{d}/shard_lines.parquet")).count()
    assert rejected + len(kept) == committed


def test_line_numbers_across_file_blocks(spark, scratch):
    users = generate.generate_users(generate.range_source(spark, 6000, 1), seed=9)
    out = os.path.join(scratch, "gen-big")
    generate.write_json_shards(users, out)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")  # split the file into many blocks
    try:
        lines = read_committed_shards(spark, out)
        assert spark.read.text(out).rdd.getNumPartitions() > 3
        got = sorted((r.pos, r.line) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    (part,) = [f for f in os.listdir(out) if f.startswith("part-")]
    with open(os.path.join(out, part)) as fh:
        assert got == list(enumerate(fh.read().splitlines()))


def test_committed_runs_are_read_once_across_reruns(spark, scratch):
    from streamgauge.sources.shards import ingest_committed_runs
    root, ck, out = (os.path.join(scratch, n) for n in ("runs", "ck", "lines"))
    generate.write_json_shards(generate.generate_users(generate.range_source(spark, 50, 2), seed=1), f"{root}/gen-0")
    os.makedirs(f"{root}/gen-1/_temporary/0")  # a run still being written: no marker
    with open(f"{root}/gen-1/_temporary/0/part-00000-x.json", "w") as fh:
        fh.write('{"name":"not yet"}\n')
    ingest_committed_runs(spark, root, ck, out)
    assert spark.read.parquet(out).count() == 50
    ingest_committed_runs(spark, root, ck, out)
    assert spark.read.parquet(out).count() == 50
    generate.write_json_shards(generate.generate_users(generate.range_source(spark, 30, 1), seed=2), f"{root}/gen-2")
    ingest_committed_runs(spark, root, ck, out)
    assert spark.read.parquet(out).count() == 80
    os.rename(f"{root}/gen-1/_temporary/0/part-00000-x.json", f"{root}/gen-1/part-00000-x.json")
    open(f"{root}/gen-1/_SUCCESS", "w").close()  # finishes after a run of a later name
    ingest_committed_runs(spark, root, ck, out)
    lines = spark.read.parquet(out)
    assert {r.run: r["count"] for r in lines.groupBy("run").count().collect()} == {"gen-0": 50, "gen-1": 1, "gen-2": 30}
    assert lines.where("run = 'gen-1'").first().line == '{"name":"not yet"}'
    assert os.listdir(ck) and not [n for n in os.listdir(ck) if n.startswith("gen-")]  # one checkpoint for all runs


def test_each_shard_file_is_read_once_with_a_state(spark, data_dir, scratch):
    from streamgauge.plans.shards import dispatch_committed_shards, read_committed_shard_lines

    tables = f"{data_dir}/odd"
    everything = read_committed_shard_lines(spark, tables).count()
    for job, name in ((read_committed_shard_lines, "lines"), (dispatch_committed_shards, "requests")):
        whole = job(spark, tables).count()
        state = os.path.join(scratch, name)
        assert [job(spark, tables, state_dir=state).count() for _ in range(2)] == [whole, 0]
        files = spark.read.parquet(state)
        some = files.limit(1).collect()[0].path
        files.where(f"path != '{some}'").write.parquet(state + "-less")
        again = job(spark, tables, state_dir=state + "-less")
        assert {r.path for r in again.collect()} <= {some}
    assert everything > 0
