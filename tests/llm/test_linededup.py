import random

from pyspark.sql import functions as F

from encore.llm import linededup


def _lines(rng, n, words=8):
    return ["".join(rng.choice("abcdefgh") for _ in range(6)) + " " + " ".join(rng.choice(["red", "blue", "sky", "sea"]) for _ in range(words)) for _ in range(n)]


def test_lines_join_to_the_text_and_shifted_passages_go_whole(documents):
    rng = random.Random(1)
    passage = _lines(rng, 30)
    own = {k: (_lines(rng, k), _lines(rng, 3)) for k in range(6)}
    docs = documents([(k, "\n".join([*before, *passage, *after])) for k, (before, after) in own.items()])
    rows = docs.select("text", linededup.text_lines(F.col("text")).alias("lines")).collect()
    assert all("\n".join(r["lines"]) == r["text"] for r in rows)
    got = {r["doc_id"]: r["text"].split("\n") for r in linededup.remove_repeated_passages(docs).collect()}
    assert got == {k: [*before, *(passage if k == 0 else []), *after] for k, (before, after) in own.items()}


def _expected(texts, least=50):
    """Lines left when every run of enough words that occurs earlier goes, by comparing all runs."""
    lines = [t.split("\n") for t in texts]
    runs, left = {}, [set(range(len(x))) for x in lines]
    for d, own in enumerate(lines):
        for i in range(len(own)):
            for j in range(i + 1, len(own) + 1):
                if sum(len(x.split()) for x in own[i:j]) >= least:
                    first = runs.setdefault(tuple(own[i:j]), (d, i))
                    if first[0] < d or first[1] + j - i <= i:
                        left[d] -= set(range(i, j))
    return ["\n".join(own[i] for i in sorted(keep)) for own, keep in zip(lines, left, strict=True)]


def test_runs_of_short_lines_equal_a_comparison_of_all_runs(documents):
    rng = random.Random(4)
    pool = [" ".join(rng.choice("abcdefgh") + str(n) for _ in range(rng.choice([1, 3, 10, 26, 49, 55]))) for n in range(40)]
    texts = []
    for _ in range(60):
        parts = [pool[(s := rng.randrange(36)) : s + rng.randint(1, 8)] if rng.random() < 0.6 else _lines(rng, 2) for _ in range(rng.randint(1, 4))]
        texts.append("\n".join(sum(parts, [])))
    texts.append("\n".join(["z"] * 130))
    got = {r["doc_id"]: r["text"] for r in linededup.remove_repeated_passages(documents(list(enumerate(texts)))).collect()}
    assert [got[i] for i in range(len(texts))] == _expected(texts)


def test_repeats_go_but_the_first(documents):
    rng = random.Random(2)
    passage = _lines(rng, 20)
    own = {i: _lines(rng, 6) for i in range(50)}
    docs = documents([(i, "\n".join([*own[i][:3], *(passage if i % 2 else []), *own[i][3:]])) for i in own])
    out = {r["doc_id"]: r for r in linededup.remove_repeated_passages(docs).collect()}
    for i, lines in own.items():
        left = out[i]["text"].split("\n")
        assert [x for x in left if x in lines] == lines  # nothing unique is lost
        assert len(set(left) & set(passage)) == (20 if i == 1 else 0 if i % 2 == 0 else len(set(left) & set(passage)))
        if i % 2 and i > 1:
            assert len(set(left) & set(passage)) <= 12


def test_boundaries_depend_on_the_run_alone(documents):
    """A run has the same chunks and boundaries wherever it stands."""
    rng = random.Random(3)
    passage = _lines(rng, 15)
    docs = documents([(k, "\n".join([*_lines(rng, k), *passage, *_lines(rng, 4)])) for k in range(5)])
    found = []
    for r in docs.select("doc_id", linededup.line_windows(F.col("text")).alias("windows")).collect():
        k = r["doc_id"]
        inside = [w for w in r["windows"] if k <= w["start"] and w["end"] < k + len(passage)]
        found.append({(w["start"] - k, w["end"] - k, w["boundary"]["hash"], w["boundary"]["line"] - k) for w in inside})
    assert found[0] and all(x == found[0] for x in found)
    assert all(start <= line <= end for start, end, _, line in found[0])


def test_long_single_lines_count_as_passages(documents):
    long = " ".join(f"w{i}" for i in range(60))
    docs = documents([(1, f"first\n{long}\nend"), (2, f"{long}"), (3, f"a\nb\n{long}"), (4, "short line"), (5, "short line")])
    got = {r["doc_id"]: r["text"] for r in linededup.remove_repeated_passages(docs).collect()}
    assert got == {1: f"first\n{long}\nend", 2: "", 3: "a\nb", 4: "short line", 5: "short line"}


def test_odd_rows(documents):
    text = "a b\nc d\ne f\ng h"
    docs = documents([(1, None), (2, ""), (3, "\n\n\n"), (None, text), (4, text), (4, text), (6, "z\n" * 5000)])
    out = linededup.remove_repeated_passages(docs)
    assert out.columns == [*docs.columns, "removed_chunks"]
    got = [(r["doc_id"], r["text"]) for r in out.collect()]
    assert len(got) == 7 and got.count((4, text)) == 2
    assert {(1, None), (2, ""), (3, "\n\n\n")} <= set(got)
    assert linededup.remove_repeated_passages(docs.limit(0)).count() == 0
