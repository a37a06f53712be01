import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from encore.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _brute_force(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            covered.update(range(i, i + 8))
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(c in quality.SYMBOLS for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_brute_force(documents):
    rng = random.Random(1)
    alphabet = ["a", "b", "é", "中 ", "#", "|", " ", "\n", "\t", "\r", "\x0b", " ", " ", "x y\n", "👍", "\x1f"]
    texts = ["".join(rng.choice(alphabet[: rng.randint(3, 16)]) for _ in range(rng.randint(0, 120))) for _ in range(300)]
    texts += [None, "", " ", "\n\n", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "a " * 30_000, "w " * 8 + "x"]
    got = {r["doc_id"]: tuple(r)[1:] for r in documents(list(enumerate(texts))).select("doc_id", quality.measure_text(F.col("text")).alias("m")).select("doc_id", "m.*").collect()}
    for i, text in enumerate(texts):
        assert got[i] == _brute_force(text), repr(text)[:200]


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (3, 10), (10, 10), (12, 2000), (0, 0)]
    rows = spark.createDataFrame(cases, "k long, n long").select("k", "n", quality.binomial_tail(F.col("k"), F.col("n"), 0.02).alias("p")).collect()
    for r in rows:
        want = sum(math.comb(r["n"], j) * 0.02**j * 0.98 ** (r["n"] - j) for j in range(r["k"] + 1))
        assert math.isclose(r["p"], want, rel_tol=1e-9)


def _documents(rng, count):
    """Good documents of words, and bad ones strewn with symbols; made up for the test."""
    for i in range(count):
        words = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(40)]
        yield i, " ".join(w + "###" if i % 5 == 0 else w for w in words)


def test_learned_cutoffs_separate_and_limit_false_rejection(spark, documents):
    docs = documents(list(_documents(random.Random(3), 3000)))
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(0, 3000, 2)], "doc_id long, quality int")
    out = quality.judge_documents(docs, labels).select("row.doc_id", "kept").collect()
    assert all(r["kept"] == (r["doc_id"] % 5 != 0) for r in out)


def test_a_rare_language_gets_cutoffs_from_all_its_labels(spark):
    """1,080 good labels among 60,000 suffice; the bad documents are strewn with symbols, made up for the test."""
    words = "array_join(transform(sequence(1, 25), n -> substr(md5(concat(id, ':', n)), 1, 6)), ' ')"
    docs = spark.range(60_000).selectExpr("id as doc_id", "if(id % 50 = 0, 'rare', 'common') as lang", "id div 50 % 10 = 0 as bad", f"{words} as text")
    docs = docs.withColumn("text", F.expr("if(bad, replace(text, ' ', '### '), text)"))
    labels = docs.selectExpr("doc_id", "int(not bad) as quality")
    judged = quality.judge_documents(docs, labels).where("row.lang = 'rare'")
    assert judged.where("kept = row.bad").count() == 0 and judged.count() == 1200


def test_without_enough_labels_only_fixed_rules_apply(spark, documents):
    docs = documents([*_documents(random.Random(4), 50), (90, None), (91, "too short"), (None, "a b c d e f g h " * 10)])
    labels = spark.createDataFrame([(0, 0), (1, 1), (1, 1), (None, 1), (2, None)], "doc_id long, quality int")
    judged = quality.judge_documents(docs, labels)
    assert judged.select("row.*").columns == docs.columns
    rows = judged.select("row.doc_id", "base_failed", "kept").collect()
    assert all(r["kept"] == (r["doc_id"] is not None and r["doc_id"] < 90) and r["kept"] != r["base_failed"] for r in rows)
    assert quality.judge_documents(docs.limit(0), labels.limit(0)).count() == 0
