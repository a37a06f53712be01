import hashlib
import os
import random

import pytest
import tiktoken

from encore.llm import bpe, jobs


@pytest.fixture(scope="module")
def codec():
    with open(jobs.rank_path(), "rb") as f:
        return bpe.ByteBPE(bpe.parse_ranks(f.read()))


@pytest.fixture(scope="module")
def reference(codec):
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


def test_every_token_is_its_own_encoding(codec):
    assert all(codec._merge(token) == [token] for token in codec.ranks)


def test_joins_at_any_boundary_equal_direct_encoding(codec, reference, monkeypatch):
    monkeypatch.setattr(bpe, "LEAF_CHARS", 8)
    monkeypatch.setattr(bpe, "LEAF_BYTES", 4)
    pieces = ["'", "l", "s", "re", "'ve", " ", "   ", "\n", "a", "é", "12", "!", "中", "\t", "the", "👍", "don't", "　", "\0"]
    rng = random.Random(1)
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 60)))
        assert codec.encode(text) == reference.encode_ordinary(text)


def test_very_long_words(codec, reference):
    rng = random.Random(2)
    for text in ["a" * 20_000, " " * 5000 + "x", "".join(rng.choice("etaoin") for _ in range(20_000))]:
        ids = codec.encode(text)
        assert ids == reference.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_documents_keep_rows_and_columns(documents, codec):
    docs = documents([(1, "hello world"), (1, "hello world"), (2, None), (None, ""), (3, "<|endoftext|> é")])
    out = bpe.encode_documents(docs, jobs.rank_path())
    assert out.columns == [*docs.columns, "token_ids"]
    got = sorted(((r["doc_id"] or 0, r["token_ids"]) for r in out.collect()))
    assert got == [(0, []), (1, codec.encode("hello world")), (1, codec.encode("hello world")), (2, []), (3, codec.encode("<|endoftext|> é"))]
    assert bpe.encode_documents(docs.limit(0), jobs.rank_path()).count() == 0


def test_digests(documents, codec):
    row = bpe.round_trip_digests(documents([(5, "Üben, üben!")]), jobs.rank_path()).first()
    ids = codec.encode("Üben, üben!")
    assert row["n_tokens"] == len(ids)
    assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert row["decoded_sha256"] == hashlib.sha256("Üben, üben!".encode()).hexdigest()
    assert os.path.basename(jobs.rank_path("x")) == jobs.RANK_FILE
