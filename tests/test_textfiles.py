"""Listening logs from text: what loads, what is quarantined and why."""

from encore.plans import textfiles


def test_lines_are_loaded_or_quarantined_unchanged(spark, tmp_path):
    # Made-up lines, with the reason that quarantines each.
    bad = {"": "fields", "a\tb": "fields", "a\tb\t1\t": "fields", "\tb\t1": "empty_id", "a\t\tx": "empty_id", "a\tb\t": "bad_plays", "a\tb\t1\r": "bad_plays", "a\tb\t 1": "bad_plays", "a\tb\t+1": "bad_plays", "a\tb\t2147483648": "bad_plays", "a\tb\t1.0": "bad_plays", "a\tb\t١": "bad_plays", "ERROR: é": "fields"}
    good = {"a\tb\t1": ("a", "b", 1), " a \tb\r\t-2147483648": (" a ", "b\r", -2147483648), "a\tb\t0": ("a", "b", 0), "a\tb\t007": ("a", "b", 7)}
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.txt").write_bytes("\n".join([*bad, *good]).encode())
    (tmp_path / "in" / "two.txt").write_bytes(b"\n\n")
    out = str(tmp_path / "out")
    quarantined = textfiles.load_text_triplets(spark, str(tmp_path / "in"), out)
    assert sorted(map(tuple, quarantined.collect())) == sorted([*bad.items(), ("", "fields"), ("", "fields")])
    loaded = spark.read.parquet(out).where("part = 'triplets'").select("user_id", "song_id", "plays").collect()
    assert sorted(map(tuple, loaded)) == sorted(good.values())
    (tmp_path / "none").mkdir()
    (tmp_path / "none" / "empty.txt").touch()
    assert textfiles.load_text_triplets(spark, str(tmp_path / "none")).count() == 0
