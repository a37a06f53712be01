"""Quality rules with risk-controlled thresholds.

Fixed rules reject texts that are too short or repeat themselves.  Beyond them, learned
rules reject a document when a measure passes a cutoff.  Cutoffs come from labelled
holdout documents: for each stratum (such as a language) and measure, a candidate cutoff
is allowed only if the exact binomial upper bound of its false-rejection rate, at the
chosen confidence, stays below ``risk``.  The confidence is divided by the number of
candidates tested over all strata (Bonferroni), so with the stated probability no chosen
cutoff exceeds the risk.  Of the allowed cutoffs the strictest is used; a stratum with too few
good holdout documents gets none, and its documents face the fixed rules alone.

Measuring a text takes one pass of built-in functions within its row.  Each document is
measured once and written with its counts.  All labelled documents take part in calibration;
only keys, labels and counts are shuffled for it, never texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import bind
from encore.runtime import write_table

SPACES = " \t\n\u000b\u000c\r"
SYMBOLS = "#*$%&|<>"
#: Words of a window, and fixed rules: fewest words, most words in repeated windows (percent).
WINDOW, LEAST_WORDS, MOST_REPEATED = 8, 20, 30
#: Highest share of a stratum's good documents that its learned cutoffs together may reject, and the chance of exceeding it.
RISK, FAILURE = 0.04, 0.05

#: Measures, all in [0, about 1], that grow as a text gets worse, with their candidate cutoffs.
MEASURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_words, 1)",
    "long_words": "word_chars / greatest(n_words, 1) / 40",
}
CUTOFFS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.7)


def _covered(starts: Column) -> Column:
    """Words covered by windows that start at these ascending positions."""
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda acc, at: F.struct((acc["words"] + F.least(at - acc["last"], F.lit(WINDOW))).alias("words"), at.alias("last")),
        lambda acc: acc["words"],
    )


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of words found twice or more in the text."""
    pair = lambda a, step: F.transform(F.sequence(F.lit(0), F.size(a) - 1 - step), lambda i: F.xxhash64(F.get(a, i), F.get(a, i + step)))
    windows = lambda w: bind(pair(w, 1), lambda two: bind(pair(two, 2), lambda four: pair(four, 4)))

    def starts(hashes: Column) -> Column:
        """Positions whose window has an equal elsewhere: equal hashes are neighbours once sorted."""
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda p, a, b: F.coalesce(F.get(p, a)["h"] == F.get(p, b)["h"], F.lit(False))
        repeated = lambda p: F.filter(F.transform(p, lambda x, i: F.when(same(p, i, i - 1) | same(p, i, i + 1), x["i"])), lambda i: i.isNotNull())
        return F.sort_array(bind(placed, repeated))

    count = lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_covered(starts(hashes)))
    return F.when(F.size(words) < WINDOW + 1, 0).otherwise(bind(windows(words), count))


def measure_text(text: Column) -> Column:
    """A struct of counts over the whole text; a null text counts as empty.

    Words are runs of characters other than ASCII white space.  ``word_chars`` counts
    their code points, ``n_symbols`` the characters of ``SYMBOLS``, ``n_dup_lines`` the
    lines with a word that equal an earlier line, and ``n_repeat_words`` the words in
    windows of 8 words that occur again in the text, the first occurrence included.
    """

    def counts(whole: Column) -> Column:
        trimmed = F.btrim(whole, F.lit(SPACES))
        words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACES}]+"))
        lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
        return bind(
            words,
            lambda w: F.struct(
                F.size(w).cast("bigint").alias("n_words"),
                F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
                F.regexp_count(whole, F.lit(f"[{SYMBOLS}]")).cast("bigint").alias("n_symbols"),
                bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
                _repeated_words(w).cast("bigint").alias("n_repeat_words"),
            ),
        )

    return bind(F.coalesce(text, F.lit("")), counts)


def fails_fixed_rules(counts: str = "counts") -> Column:
    return F.expr(f"{counts}.n_words < {LEAST_WORDS} or 100 * {counts}.n_repeat_words > {MOST_REPEATED} * {counts}.n_words")


def binomial_tail(failures: Column, trials: Column, rate: float) -> Column:
    """Probability of at most ``failures`` in ``trials`` at the given rate, exactly.

    The upper confidence bound of the true rate is below ``rate`` just when this is below
    one minus the confidence.
    """
    start = F.struct((trials * F.log(F.lit(1 - rate))).alias("log"), F.exp(trials * F.log(F.lit(1 - rate))).alias("sum"))
    following = lambda acc, k: acc["log"] + F.log((trials - k + 1) / k) + F.log(F.lit(rate / (1 - rate)))
    step = lambda acc, k: bind(following(acc, k), lambda log: F.struct(log.alias("log"), (acc["sum"] + F.exp(log)).alias("sum")))
    return F.when(failures >= trials, 1.0).otherwise(F.aggregate(F.when(failures > 0, F.sequence(F.lit(1).cast("bigint"), failures)).otherwise(F.array().cast("array<bigint>")), start, step, lambda acc: acc["sum"]))


def calibrate(measured: DataFrame, risk: float = RISK, failure: float = FAILURE) -> DataFrame:
    """Cutoffs per ``stratum`` from holdout rows with ``stratum``, ``good`` and ``counts``.

    Returns ``stratum``, ``measure``, ``cutoff`` and what supports them: good documents,
    those rejected, and the probability of so few if the rate were the measure's part of ``risk``.  Without good
    holdout documents the table is empty.  ``risk`` is divided among the measures, since a document is
    rejected if any of them exceeds its cutoff.
    """
    candidates = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(c).alias("cutoff")) for m in MEASURES for c in CUTOFFS])
    values = F.map_from_arrays(F.array(*map(F.lit, MEASURES)), F.array(*[F.expr(e).cast("double") for e in MEASURES.values()]))
    good = measured.where("good").select("stratum", "counts.*").select("stratum", values.alias("values"), F.explode(candidates).alias("c"))
    tested = good.groupBy("stratum", "c.measure", "c.cutoff").agg(
        F.count("*").alias("documents"), F.count_if(F.try_element_at("values", F.col("c.measure")) > F.col("c.cutoff")).alias("rejected")
    )
    number = tested.agg(F.count("*").alias("tests"))  # one row
    allowed = tested.join(F.broadcast(number)).withColumn("tail", binomial_tail(F.col("rejected"), F.col("documents"), risk / len(MEASURES))).where(F.col("tail") <= failure / F.col("tests"))
    return allowed.groupBy("stratum", "measure").agg(F.min("cutoff").alias("cutoff"), F.max_by("documents", -F.col("cutoff")).alias("documents"), F.max_by("rejected", -F.col("cutoff")).alias("rejected"), F.max_by("tail", -F.col("cutoff")).alias("tail"))


def learn_cutoffs(measured: DataFrame, labels: DataFrame, key: str = "doc_id", stratum: str = "lang") -> DataFrame:
    """Calibrate on all labelled rows of ``measured`` (``row`` and ``counts``); one row per stratum with its cutoffs as a map.

    Labels have ``quality`` (1: good); rows with a null key or label don't count.
    """
    usable = labels.select(F.col(key).alias("key"), (F.col("quality") == 1).alias("good")).dropna().dropDuplicates(["key"])
    rows = measured.select(F.col(f"row.`{key}`").alias("key"), F.col(f"row.`{stratum}`").alias("stratum"), "counts")
    cutoffs = calibrate(rows.join(usable, "key").where(~fails_fixed_rules())).groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("measure", "cutoff"))).alias("cutoffs"))
    return write_table(cutoffs, "quality_cutoffs")


def judge_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """Every row as a struct ``row``, with its ``counts``, ``base_failed`` and ``kept``.

    A null text counts as empty and fails the fixed rules.  A null stratum is a stratum of
    its own.  Repeated rows get equal verdicts.
    """
    measured = write_table(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), measure_text(F.col(text)).alias("counts")), "measured_documents")
    cutoffs = learn_cutoffs(measured, labels, key, stratum)
    judged = measured.join(cutoffs, F.col(f"row.`{stratum}`").eqNullSafe(F.col("stratum")), "left").select("row", "cutoffs", "counts")
    value = lambda expression: reduce(lambda e, name: e.replace(name, f"counts.{name}"), ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), expression)
    over = [F.coalesce(F.expr(value(e)) > F.try_element_at("cutoffs", F.lit(m)), F.lit(False)) for m, e in MEASURES.items()]
    return judged.select("row", "counts", fails_fixed_rules().alias("base_failed"), (~fails_fixed_rules() & ~reduce(Column.__or__, over)).alias("kept"))
