"""All credentials in these tests are made up."""

import random

import numpy as np

from encore.llm import secrets

WORDS = ["river", "stone", "quiet", "lamp", "walks", "under"]


def _hex(rng, n):
    return "".join(rng.choice("0123456789abcdef") for _ in range(n))


def test_patterns():
    key = "AKIA" + "Q" * 12
    text = f"é PassWord = 'abcdefgh' token=short secret:\"{'f' * 32}\" {key} AKIA123 {'0' * 31} {'a1' * 20}"
    found = secrets.pattern_spans(text)
    assert [(k, text[a:b]) for k, a, b in found] == [
        ("assign", "PassWord = 'abcdefgh"), ("assign", f"secret:\"{'f' * 32}"), ("hex", "f" * 32), ("access", key), ("hex", "a1" * 20),
    ]
    assert secrets.pattern_spans("token=secret=abcdefghij") == [("assign", 0, 23)]
    assert secrets.pattern_spans("paſsword=abcdefghij") == []


def test_network_gradient():
    rng = np.random.default_rng(1)
    net = secrets.CharacterNetwork.untrained(rng)
    x, y, w = rng.integers(0, secrets.SYMBOLS, (6, secrets.BEFORE + secrets.WITHIN)), np.array([0, 1, 0, 1, 1, 0.0]), np.ones(6)
    loss = lambda: float(np.mean(np.log1p(np.exp(net.logits(x))) - y * net.logits(x)))
    for value, gradient in zip([net.kernel, net.bias, net.output, net.offset], net.gradients(x, y, w), strict=True):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before, value[at] = value[at], value[at] + 1e-5
        up = loss()
        value[at] = before - 1e-5
        down = loss()
        value[at] = before
        assert abs((up - down) / 2e-5 - gradient[at]) < 1e-5


def test_network_finds_secrets_that_no_pattern_names(documents):
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    rows = [(i, f"{prose(12)} token={_hex(rng, 24)} {prose(9)} {'_'.join(rng.choice(WORDS) for _ in range(5))} {prose(4)}") for i in range(400)]
    net = secrets.learn_network(documents(rows))
    fresh = documents([(i, f"{prose(8)} {_hex(rng, 24)} {prose(3)} {'_'.join(rng.choice(WORDS) for _ in range(5))}") for i in range(100)])
    spans = [[s for s in r["spans"] if s["kind"] == secrets.LEARNED] for r in secrets.scan_secrets(fresh, net).collect()]
    assert sum(len(s) >= 1 and s[0]["end"] - s[0]["start"] == 24 for s in spans) >= 80
    assert sum(map(len, spans)) <= 110


def test_candidates_and_what_touches_them():
    text = "plainwords pwd=correcthorse AbCdefGhij under_scored 12345678 1234567 token: 'abcdefgh1' " + "Z9" * 60
    spans = secrets.pattern_spans(text)
    found = secrets.candidates(text, spans)
    assert [text[a:b] for a, b, _ in found] == ["correcthorse", "AbCdefGhij", "under_scored", "12345678", "abcdefgh1", "Z9" * 60]
    assert [known for *_, known in found] == [False, False, False, False, True, False]
    assert "".join(w[secrets.BEFORE :] for w in secrets.windows(text, *found[-1][:2])).rstrip("\0") == "Z9" * 60
    many = "token=abcdefgh1 x9x9x9x9 " * 3000
    found = secrets.candidates(many, secrets.pattern_spans(many))
    assert len(found) == 6000 and [known for *_, known in found] == [True, False] * 3000


def test_secrets_that_few_documents_hold_still_train_the_network(spark):
    docs = spark.range(60_000).selectExpr("id AS doc_id", "concat('some words item_number_', id % 500, if(id % 4000 = 0, concat(' token=', md5(string(id))), ''), ' end') AS text")
    assert secrets.learn_network(docs) is not None  # 15 secrets


def test_odd_rows(documents):
    docs = documents([(1, None), (2, ""), (None, "token=abcdefghij"), (3, "x" * 200_000), (3, "x" * 200_000)])
    assert secrets.learn_network(docs) is None and secrets.learn_network(docs.limit(0)) is None
    rows = secrets.scan_secrets(docs, None).collect()
    assert sorted(len(r["spans"]) for r in rows) == [0, 0, 0, 0, 1]


def test_all_findings_train_the_network(spark, monkeypatch):
    """Each pass learns from every string that isn't held out, share by share."""
    monkeypatch.setattr(secrets, "SHARE_STRINGS", 4000)
    learned, once = [], secrets._pass
    monkeypatch.setattr(secrets, "_pass", lambda *args: learned.append(once(*args)) or learned[-1])
    docs = spark.range(8000).selectExpr("concat('a token=', md5(string(id)), ' item_number_', id, ' end') AS text")
    assert secrets.learn_network(docs) is not None
    assert all(len(shares) > 1 and 11_500 < sum(r["strings"] for r in shares) < 12_500 for shares in learned)
