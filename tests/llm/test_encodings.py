import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from streamgauge.llm import jobs, pieces, token_files

# Made-up texts with the white space, marks and scripts that encoders treat specially.
TEXTS = [None, "", " ", "  a  b ", "\n\t x \n\n  y", "▁", "a▁b ▁▁c", "日本語 テキスト", "😀 x", "<s> </s> <unk>", "<|endoftext|>",
         "a<|endoftext|>b", "the end <|endoftext|> <|endoftext|><|endoftext|>\n next  one",
         "<0x41>", "a\x00b", "é ​ x", "x" * 3000, " " * 100, "ab " * 5000, "a\r\n b", "﻿x", "don't I'll", "12 345  6"]


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    given = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").selectExpr("doc_id", "text", "'x' as ids")
    odd = [(None if i == 5 else 10_000 - i % 15, t, "x") for i, t in enumerate(TEXTS)]
    return given.unionByName(spark.createDataFrame(odd, "doc_id long, text string, ids string"))


def test_pieces_equal_the_library(spark, docs):
    model = jobs.tokenizer_path("piece_bpe_32k.model")
    assert pieces.library_differences(docs, model).collect() == []
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    want = []
    for r in docs.collect():
        ids = library.encode(r.text or "", add_bos=True, add_eos=True)
        want.append((r.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256(library.decode(ids).encode()).hexdigest()))
    assert sorted(map(tuple, pieces.encoding_digests(docs, model).collect()), key=str) == sorted(want, key=str)
    assert pieces.encoding_digests(docs.limit(0), model).collect() == []


@pytest.mark.parametrize("file_ids", [1000, token_files.FILE_IDS])
def test_token_files_hold_every_document_in_order(docs, file_ids):
    name = jobs.tokenizer_path("byte_bpe_50k.json")
    folder, index = token_files.write_token_files(docs, name, file_ids=file_ids)
    library, want, start = Tokenizer.from_file(name), [], 0
    for r in sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id, r.text is not None, (r.text or "").encode())):
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = sorted(map(tuple, token_files.stored_checksums(folder, index).collect()), key=lambda r: r[1])
    assert got == want


def test_no_documents(docs):
    assert token_files.stored_checksums(*token_files.write_token_files(docs.limit(0), jobs.tokenizer_path("byte_bpe_50k.json"))).collect() == []


@pytest.mark.parametrize("highest", [0, 255, 256, 50_256, 2**32 - 1])
def test_any_token_is_read_directly(scratch, highest):
    rng = random.Random(highest)
    ids = np.array([rng.choice((0, 255, rng.randint(0, highest), highest)) & highest for _ in range(3000)], "<u4")
    token_files.put(scratch, "x.dac", token_files.pack(ids))
    file = token_files.TokenFile(os.path.join(scratch, "x.dac"))
    assert len(file) == len(ids) and file.read(0, len(ids)).tolist() == ids.tolist()
    assert [file[i] for i in range(0, 3000, 7)] == ids[::7].tolist()
    for _ in range(50):
        a, b = sorted(rng.choices(range(3001), k=2))
        assert file.read(a, b).tolist() == ids[a:b].tolist()
    with pytest.raises(IndexError):
        file[len(ids)]
