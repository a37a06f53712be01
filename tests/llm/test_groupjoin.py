import random
from itertools import combinations

import pytest

from encore.llm import groupjoin, overlap


def _shingles(text, words):
    found = (text or "").lower().split()
    return frozenset(tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))) if found else frozenset()


def _brute_force(rows, words, percent):
    sets = {k: _shingles(t, words) for k, t in rows}
    group = {k: k for k in sets}

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            a, b = top(a), top(b)
            group[max(a, b)] = min(a, b)
    return {k: (len(sets[k]), top(k)) for k in sets}


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return words


def _documents(rng):
    """Copies at all distances, short texts, and texts that consist of shared passages to various parts."""
    passages = [[f"p{i}_{n}" for n in range(60)] for i in range(3)]
    texts = []
    for size in (70, 25, 10, 3, 2, 2, 1, 1):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.randint(40, 300))]
        texts += [_edited(rng, base, rng.randint(0, 8)) for _ in range(size)]
    for own in (0, 3, 6, 8, 12, 40, 200):
        for _ in range(6):
            texts.append(rng.choice(passages) + rng.choice(passages) + [f"o{rng.randrange(10**6)}" for _ in range(own)])
    texts += [[rng.choice("ab") for _ in range(rng.randint(1, 12))] for _ in range(60)]
    return [(rng.randrange(10**9), " ".join(t)) for t in texts]


@pytest.mark.parametrize("part", [512, 8])
def test_groups_equal_brute_force(documents, monkeypatch, part):
    monkeypatch.setattr(overlap, "PART", part)  # small parts cut families
    rows = _documents(random.Random(part))
    rows += [(1, "One two"), (2, "one  TWO\n"), (3, "two one"), (4, ""), (5, ""), (6, None), (7, "a b c d"), (8, "A b c d a b c d")]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in groupjoin.similar_documents(documents(rows)).collect()}
    assert got == _brute_force(rows, 4, 85)


def test_other_limits(documents):
    rows = _documents(random.Random(3))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in groupjoin.similar_documents(documents(rows), words=2, percent=60).collect()}
    assert got == _brute_force(rows, 2, 60)


def test_odd_rows(documents):
    text = " ".join(map(str, range(50)))
    out = groupjoin.similar_documents(documents([(None, text), (9, text), (9, text), (10, text), (11, "x " * 200_000), (12, "other words"), (12, text + " 50")])).collect()
    assert sorted(((r["doc_id"] or 0, r["component_id"]) for r in out), key=str) == [(0, None), (10, 9), (11, 11), (12, 9), (12, 9), (9, 9), (9, 9)]
    assert groupjoin.similar_documents(documents([(1, "a")]).limit(0)).count() == 0
