import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamgauge.llm import jobs
from streamgauge.llm.token_alignment import align, align_tokenizations, gallop

# Made-up texts with white space, marks, scripts and characters that one side spells otherwise.
TEXTS = [None, "", " ", "  a  b ", "\n\t x \n\n  y", "▁", "a ▁▁c d", "日本語 テキスト", "😀 x 😀", "<s> </s> <unk>", "a<|endoftext|>b <|endoftext|>",
         "<0x41>", "a\x00b", "é ​ x", "x" * 3000, " " * 100, "ab " * 5000, "a\r\n b", "﻿x", "don't I'll", "12 345  6", "\x85a b\x1c c", "ñandú Ωmega"]


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    given = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    odd = [(None if i % 9 == 5 else -i, t) for i, t in enumerate(TEXTS + TEXTS[7:12])]
    return given.unionByName(spark.createDataFrame(odd, "doc_id long, text string")).withColumn("block", F.lit("x")).withColumn("used", F.lit(1))


def tokens(text, a, b):
    """Tokens of both sides with their byte ranges, straight from the libraries."""
    sides = []
    if not text:
        return [], []
    for ids, spell in ((a.encode(f" {text}", add_special_tokens=False).ids, a_bytes(a)), (b.encode(text), b_bytes(b))):
        ends = np.cumsum([len(spell(i)) for i in ids]).tolist()
        if b"".join(map(spell, ids)) != f" {text}".encode():
            return [], []
        sides.append(list(zip(ids, [0, *ends], ends)))
    return sides


def a_bytes(library):
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelling = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(visible)))}
    return lambda i: bytes(spelling[c] for c in library.id_to_token(i))


def b_bytes(library):
    return lambda i: bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i) else library.id_to_piece(i).replace("▁", " ").encode()


@pytest.mark.parametrize("block_pieces", [500, 200_000])
def test_counts_equal_brute_force(docs, block_pieces):
    files = jobs.tokenizer_path("byte_bpe_50k.json"), jobs.tokenizer_path("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    rows, count = [], Counter()
    for r in docs.collect():
        side_a, side_b = tokens(r.text, a, b)
        ends = sorted({t[2] for t in side_a} & {t[2] for t in side_b})
        groups = [[[str(i) for i, s, e in side if start <= s and e <= end] for side in (side_a, side_b)] for start, end in zip([0, *ends], ends)] \
            if len(ends) < 1500 else None
        links, first = [], 0
        for i, s, e in side_a:
            while side_b[first][2] <= s:
                first += 1
            k = first
            while k < len(side_b) and side_b[k][1] < e:
                links.append((i, side_b[k][0]))
                k += 1
        count.update(links)
        rows.append((r.doc_id, len(side_a), len(side_b), len(ends), links, groups))
    highest = {}
    for (_, j), n in count.items():
        highest[j] = max(n, highest.get(j, 0))
    want = [(i, n_a, n_b, n, len(links), sum(count[p] == highest[p[1]] for p in links), sum(count[p] for p in links),
             groups and ";".join("|".join(map(",".join, g)) for g in groups)) for i, n_a, n_b, n, links, groups in rows]
    got = [tuple(r) for r in align_tokenizations(docs, *files, block_pieces=block_pieces).collect()]
    assert sorted((r[:7] for r in got), key=str) == sorted((r[:7] for r in want), key=str)
    texts = {(r[0], r[1], r[2]): r[7] for r in got}
    assert all(texts[r[0], r[1], r[2]] == (r[7] or "") for r in want if r[7] is not None)


def test_query_digests_groups(spark, data_dir):
    rows = jobs.document_token_alignment(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").count()
    assert all(r.groups_sha256 != hashlib.sha256(b"").hexdigest() and (len(r.groups_sha256) == 64) == (r.n_a > 0) for r in rows)


def test_no_documents(docs):
    files = jobs.tokenizer_path("byte_bpe_50k.json"), jobs.tokenizer_path("piece_bpe_32k.model")
    assert align_tokenizations(docs.limit(0), *files).collect() == []
    assert [tuple(r) for r in align_tokenizations(docs.where("text = ''"), *files).collect()] == [(-1, 0, 0, 0, 0, 0, 0, "")]


def test_ranks_groups_and_links():
    rng = random.Random(4)
    for _ in range(2000):
        end = rng.randint(1, 60)
        a, b = (np.array(sorted({end, *rng.choices(range(1, end + 1), k=rng.randint(0, 40))})) for _ in range(2))
        assert gallop(a.tolist(), b.tolist() + [end + 1]) == [int((b < x).sum()) for x in a]
        groups, links = align(a, b)
        assert groups.tolist() == [[int((a <= x).sum()), int((b <= x).sum())] for x in sorted(set(a.tolist()) & set(b.tolist()))]
        starts_a, starts_b = [0, *a[:-1]], [0, *b[:-1]]
        assert sorted(links.tolist()) == [[i, j] for i in range(len(a)) for j in range(len(b)) if starts_a[i] < b[j] and starts_b[j] < a[i]]
