"""Counts per user over three sources, against plain Python over the same tables."""
import json
import os
from collections import Counter

import pytest

import python_rules as rules
from streamgauge.plans import audits


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_users_that_got_lost_or_doubled(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    counts = {name: Counter() for name in ("accepted", "messages", "documents")}
    requests = {r.request_id: r for r in spark.read.parquet(f"{folder}/gateway_requests.parquet").collect()}
    for r in requests.values():
        media = (r.content_type or "").split(";")[0].strip(" \t").lower()
        valid, body = rules.strict(r.body)
        if media == "application/json" and valid and isinstance(body, list):
            counts["accepted"].update(rules.decode(json.dumps(e).encode())[2] for e in body)
    for r in spark.read.parquet(f"{folder}/user_messages.parquet").select("value").collect():
        counts["messages"][rules.decode(None if r.value is None else bytes(r.value))[2]] += 1
    for r in spark.read.parquet(f"{folder}/stored_users.parquet").select("email").collect():
        counts["documents"][r.email] += 1
    want = {(e, *(c[e] for c in counts.values())) for e in set().union(*counts.values())
            if e is not None and len({c[e] for c in counts.values()}) > 1}
    assert {tuple(r) for r in audits.user_delivery_reconciliation(spark, folder).collect()} == want
