import math
import random

import pytest

from encore.llm import langid

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "en"], "bb": ["sch", "ung", "ver", "ein", "ö"], "cc": ["tion", "eau", "é", "que", "ou"]}


def _text(rng, language, words):
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def trees(documents):
    rng = random.Random(1)
    rows = [(i, _text(rng, x, 60), x) for i in range(40) for x in SYLLABLES]
    return langid.fit_context_trees(documents([*rows, (1, None, "aa"), (2, "text", None)]))


def test_held_out_accuracy(documents, trees):
    rng = random.Random(2)
    rows = [(3 * i + j, _text(rng, x, 8), x) for i in range(30) for j, x in enumerate(SYLLABLES)]
    out = langid.predict_language(documents(rows), trees).collect()
    truth = {r[0]: r[2] for r in rows}
    assert sum(truth[r["doc_id"]] == r["lang_pred"] for r in out) >= 0.98 * len(rows)


def test_code_length_equals_walking_the_contexts(trees):
    """Byte by byte: find the longest context that knows the byte, paying each escape."""
    text = "ka schung! tion7 kalo".encode()
    data, lengths = b"   " + text, trees.code_lengths([b"other text", text])[1]

    def node(gram):
        at = 1
        for x in gram:
            at = int(trees.children[at * trees.columns + trees.symbols[x]]) if at * trees.columns < len(trees.children) else 0
            if not at:
                return 0
        return at

    for i in range(len(trees.languages)):
        total = 0.0
        for end in range(3, len(data)):
            for order in (3, 2, 1, 0):
                if found := node(data[end - order : end + 1]):
                    total += trees.bits[i][found]
                    break
                total += trees.escapes[i][node(data[end - order : end])]
            else:
                total += 8
        assert math.isclose(total, lengths[i], rel_tol=1e-5)


def test_odd_rows(documents, trees):
    docs = documents([(1, None), (2, ""), (3, "123 !?"), (None, "kalo mitu"), (5, "kalo " * 50_000)])
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in langid.predict_language(docs, trees).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0)
    assert got[None][0] == got[5][0] == "aa" and 0 < got[5][1] <= 1
    assert langid.predict_language(docs.limit(0), trees).count() == 0
    assert langid.fit_context_trees(docs.limit(0)) is None
    assert {(r["lang_pred"], r["score"]) for r in langid.predict_language(docs, None).collect()} == {("und", 0.0)}
    signs = documents([(i, x) for i, x in enumerate("²½Ⅷ①_")])
    assert {r["lang_pred"] for r in langid.predict_language(signs, trees).collect()} == {"und"}
