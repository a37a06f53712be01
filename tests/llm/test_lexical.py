import math
import os
import random
import re
from collections import Counter

import duckdb

from encore.llm import corpus_sql, jobs, lexical
from tests.conftest import assert_same_rows

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _brute_force(rows, items, k):
    words = [(key, TERM.findall((t or "").translate(LOWER))) for key, t in rows]
    held = Counter(w for _, ws in words for w in set(ws))
    docs, length = sum(1 for _, ws in words if ws), sum(len(ws) for _, ws in words)
    out = []
    for item, text in items:
        scored = []
        for key, ws in words:
            tf, m = Counter(ws), 25 + 75 * len(ws) * docs // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * docs + 2) / (2 * held[w] + 1))) * (10**9 * tf[w] // (1000 * tf[w] + 8 * m)) for w in TERM.findall((text or "").translate(LOWER)) if tf[w])
            scored.append((-score, key if key is not None else -1, key))
        out += [(item, i + 1, key, -s) for i, (s, _, key) in enumerate(sorted(x for x in scored if x[0])[:k])]
    return sorted(out, key=repr)


def _found(docs, items, **kw):
    return sorted((tuple(r) for r in lexical.search_items(docs, items, **kw).collect()), key=repr)


def test_ranks_equal_brute_force(spark, documents, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_CHARS", 400)  # so that items are searched in several blocks
    monkeypatch.setattr(lexical, "MATRIX_ITEMS", 3)
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice("Alpha beta, gamma-delta É é 東京 x1 42 zeta's the the the a".split(" ")) for _ in range(n))
    rows = [(i, text(rng.choice([1, 3, 10, 60]))) for i in range(150)]
    rows += [(1000 + i, "copy of beta gamma") for i in range(40)]  # a class larger than the list
    rows += [(2000, None), (2001, ""), (2002, "... --"), (None, "beta 42 42"), (2003, "the " * 100_000 + "beta")]
    items = [(i, text(8)) for i in range(20)] + [(90, "beta beta copy"), (91, "unknownword"), (92, None), (93, "")]
    table = spark.createDataFrame(items + items[:2], "item_id long, text string")  # repeated items count once
    assert _found(documents(rows), table, k=7) == _brute_force(rows, items, 7)


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert _found(documents([(1, "a")]).limit(0), items) == []
    assert _found(documents([(1, "a")]), items.limit(0)) == []
    assert [x[:3] for x in _found(documents([(3, "a"), (2, "A"), (4, "b b")]), items)] == [(1, 1, 4), (1, 2, 2), (1, 3, 3)]


def test_long_items_are_scored_in_whole_numbers(spark, documents, monkeypatch):
    monkeypatch.setattr(lexical, "_EXACT_WORDS", 1)
    rows, items = [(i, "a b " * i + "c") for i in range(1, 9)], [(1, "a b c c"), (2, "c")]
    assert _found(documents(rows), spark.createDataFrame(items, "item_id long, text string"), k=3) == _brute_force(rows, items, 3)


def test_job_equals_sql(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    assert_same_rows(jobs.ranked_search(spark, folder), con, corpus_sql.RANKED_SEARCH_SQL)
