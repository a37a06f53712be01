import hashlib
import os
import re

import duckdb
from pyspark.sql import functions as F

from encore.llm import corpus_sql, infill, jobs
from tests.conftest import assert_same_rows


def _arranged(doc_id, text):
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 50:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_odd_texts_equal_a_plain_version(documents):
    texts = ["a\nb\nc", "one line", "\n\n\n", "a\r\nb\u2028c\n\n", "ends\n", "", None, "has <S> inside\nb", "<<P\nS>>\n<", "costs $1 \\1\n\U0001f600 é\n", "x\n" * 50_000, "y" * 500_000]
    rows = [(i * 10 + j, t) for i in range(8) for j, t in enumerate(texts)] + [(None, "a\nb"), (5, "b\nc\n"), (5, "b\nc\n")]
    made = infill.fill_in_middle(documents(rows)).withColumn("restored", infill.restored_text("output", "form")).collect()
    got = sorted(((r["doc_id"], r["n"], r["form"], r["output"], r["restored"]) for r in made), key=repr)
    assert got == sorted(((k, *_arranged(k, t or ""), t or "") for k, t in rows), key=repr)
    assert {r["form"] for r in made} == {"plain", "psm", "spm"}
    for r in made:
        if r["form"] == "plain":
            assert r["prefix_chars"] is None and r["middle_chars"] is None
        else:
            assert len(r["output"].split("<M>")[1]) == r["middle_chars"]


def test_shares_of_forms(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc\n").alias("text"))
    forms = {r["form"]: r["count"] for r in infill.fill_in_middle(docs, percent=50, spm_percent=20).groupBy("form").count().collect()}
    assert abs(forms["plain"] - 2000) < 150 and abs(forms["spm"] - 400) < 100
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_job_equals_sql(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    assert_same_rows(jobs.infilling_examples(spark, folder), con, corpus_sql.FILL_IN_MIDDLE_SQL)
