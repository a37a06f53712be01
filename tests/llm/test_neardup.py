import random
from itertools import combinations

from pyspark.sql import functions as F

import corpus_pipeline
from encore.llm import components, neardup, overlap
from encore.llm.components import connected_components


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _brute_force(rows):
    sets = {k: _shingles(t) for k, t in rows}
    group = {k: k for k in sets}

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            a, b = top(a), top(b)
            group[max(a, b)] = min(a, b)
    return {k: (len(sets[k]), top(k)) for k in sets}


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_brute_force(documents, monkeypatch):
    monkeypatch.setattr(neardup, "PART", 8)  # so that buckets are cut
    rng = random.Random(1)
    rows = []
    for size in (60, 25, 10, 3, 2, 2, 1, 1):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.randint(80, 400))]
        for _ in range(size):
            rows.append((rng.randrange(10**9), _edited(rng, base, rng.randint(0, 6))))
    rows += [(1, "One two"), (2, "one  TWO\n"), (3, "two one"), (4, ""), (5, ""), (6, None), (7, "a b c d e"), (8, "A b c d e a b c d e")]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in neardup.near_duplicates(documents(rows)).collect()}
    assert got == _brute_force(rows)


def test_pipeline_drops_copies_from_80_percent_on(spark, documents):
    rows = []
    for i in range(20):
        words = [f"w{i}_{n}" for n in range(200)]
        edited = [f"e{n}" if n % 40 == 20 and n < 160 else w for n, w in enumerate(words)]  # 176 of 216 shingles are shared
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(edited))]
    docs = documents(rows)
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == set(range(0, 40, 2))
    assert neardup.near_duplicates(docs).where("kept").count() == 40


def test_bands_miss_few_documents_at_the_limit():
    for percent in (70, 80, 85, 95):
        assert (1 - (percent / 100) ** neardup.ROWS) ** neardup.band_count(percent) < 1e-6


def test_odd_rows(documents):
    text = " ".join(map(str, range(50)))
    out = neardup.near_duplicates(documents([(None, text), (9, text), (9, text), (10, text), (11, "x " * 200_000)])).collect()
    got = sorted(((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in out), key=str)
    assert got == [(0, None, True), (10, 9, False), (11, 11, True), (9, 9, True), (9, 9, True)]
    assert neardup.near_duplicates(documents([(1, "a")]).limit(0)).count() == 0


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(3)
    names = rng.sample(range(10**6), 400)
    links = [*zip(names[:200], names[1:200], strict=False), *((names[200], x) for x in names[201:]), (5 * 10**6, 5 * 10**6), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    low, high = min(names[:200]), min(names[200:])
    assert got == {x: low for x in names[:200] if x != low} | {x: high for x in names[200:] if x != high}


def test_links_are_not_sent_to_all_tasks(spark, capsys):
    links = spark.createDataFrame([(2, 1), (3, 2)], "a long, b long")
    for larger_only in (True, False):
        components._towards_smallest(links, larger_only).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_places_stay_small_however_many_documents_are_outside(spark, monkeypatch):
    monkeypatch.setattr(overlap, "PART", 16)
    rows = [(key, 1, 20, 100, max(0, key - 40)) for key in range(320)]  # one component of 41 documents, the others alone
    dealt = overlap._outsiders_with_parts(spark.createDataFrame(rows, "key long, family long, parts int, size int, component long"))
    places = {r["place"]: set(r["keys"]) for r in dealt.groupBy("place").agg(F.collect_list("key").alias("keys")).collect()}
    assert max(map(len, places.values())) < 4 * 16
    met = {(a, b) for keys in places.values() for a in keys for b in keys}
    assert all((a, b) in met for a in range(41, 320) for b in range(320))
