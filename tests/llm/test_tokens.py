"""Token ids against the libraries, and exact round trips. All texts are made up."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tradelens.llm import packing, pieces


@pytest.fixture(scope="module")
def texts():
    random.seed(1)
    drawn = ["".join(random.choice("ab  \n,.ÉétheİoÑn1日'sS<|▁🎉") for _ in range(random.randint(0, 60))) for _ in range(300)]
    return [None, "", " ", "  a", "▁▁ x▁y", "a" * 3000, " " * 300 + "b", "x<|endoftext|>y <|ENDOFTEXT|>", "Don't É É 12345", "tab\tline\r\n\n end ", *drawn]


def test_pieces_equal_the_library(frame, texts, tokenizers):
    path = os.path.join(tokenizers, pieces.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    want = {i: library.encode(t or "") for i, t in enumerate(texts)}
    docs = frame(list(enumerate(texts)))
    assert {r["doc_id"]: r["ids"] for r in pieces.encode_documents(docs, path).collect()} == want
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in pieces.encoding_digests(docs, path).collect():
        ids = want[row["doc_id"]]
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))


def test_packed_pieces_give_all_ids_once(frame, texts, tokenizers):
    path = os.path.join(tokenizers, packing.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    texts = [*texts, "many words here " * 4000]
    rows = packing.pack(frame(list(enumerate(texts))), path).collect()
    found = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        own = found.setdefault(row["doc_id"], [])
        assert row["start"] == len(own) and row["length"] == len(row["ids"]) and row["offset"] == 0
        assert row["length"] <= 4096 and row["length"] & (row["length"] - 1) == 0
        own += row["ids"]
    assert found == {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    assert len({r["sequence_id"] for r in rows}) == len(rows)


def test_checksums(frame, tokenizers):
    docs = frame([(1, "some words"), (None, "")])
    path = os.path.join(tokenizers, packing.TOKENIZER_FILE)
    ids = {(r["doc_id"], r["start"]): r["ids"] for r in packing.pack(docs, path).collect()}
    sums = {(r["doc_id"], r["start"]): r["ids_crc32"] for r in packing.with_checksums(packing.pack(docs, path)).collect()}
    assert sums == {k: zlib.crc32(np.array(v, "<u4").tobytes()) for k, v in ids.items()}


def test_empty_table(frame, tokenizers):
    assert packing.pack(frame([]), os.path.join(tokenizers, packing.TOKENIZER_FILE)).count() == 0
    assert pieces.encode_documents(frame([]), os.path.join(tokenizers, pieces.MODEL_FILE)).count() == 0


@pytest.mark.parametrize("n", [1, 2, 4095, 4096, 4097, 10_000])
def test_piece_lengths(n):
    lengths = packing.piece_lengths(n)
    assert sum(lengths) == n and len({x for x in lengths if x < 4096}) == sum(x < 4096 for x in lengths)
