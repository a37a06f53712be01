"""Fill-in-the-middle examples: texts cut at lines and put in an order that a model can learn to fill.

The number of lines comes from a count of matches.  Two hashes of the document's key choose the
cuts, and a pattern made for the row counts the lines before and between them with possessive
quantifiers, ``unit{a}+`` and ``unit{b-a}+``.  One match then captures prefix, middle and suffix
and puts them in order.  Possessive groups are matched in a loop, so texts of any number of lines
need no deeper stack and are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line with its line feed; the last one may lack it.
LINE = r"(?:[^\n]*+\n|[^\n]++)"
#: Marks before prefix, suffix and middle.  A text that holds one of them stays plain.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARK = "<[PSM]>"


def key_hashes(key: Column, seed: int, count: int = 4) -> list[Column]:
    """Independent 32-bit numbers from the key's decimal text; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(count)]


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 100, spm_percent: int = 50, seed: int = 7) -> DataFrame:
    """Per row: ``key``, ``n`` (lines), ``form``, ``output`` and the code points ``prefix_chars`` and ``middle_chars``.

    Of the texts that can be cut, ``percent`` of a hundred are; of these, ``spm_percent`` start with
    their suffix (``spm``) and the others with their prefix (``psm``).  An empty or null text and one
    that holds a mark are ``plain``: the output is the text, and both lengths are null.  Rows with
    equal keys get equal hashes.
    """
    h1, h2, h3, h4 = key_hashes(F.col("key"), seed)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    counted = rows.withColumn("n", F.regexp_count("text", F.lit(LINE)).cast("bigint"))
    cuts = counted.withColumn("cut", F.struct((h1 % (F.col("n") + 1)).alias("a"), (h2 % (F.col("n") + 1)).alias("b"), (h3 % 100).alias("third"), (h4 % 100).alias("fourth")))
    before, until = F.least("cut.a", "cut.b"), F.greatest("cut.a", "cut.b")
    plain = (F.col("text") == "") | F.col("text").rlike(_MARK) | (F.col("cut.third") >= percent)
    formed = cuts.withColumn("form", F.when(plain, "plain").when(F.col("cut.fourth") < spm_percent, "spm").otherwise("psm"))
    pattern = F.concat(F.lit(rf"\A({LINE}{{"), before, F.lit(rf"}}+)({LINE}{{"), until - before, F.lit(r"}+)([\s\S]*)\z"))
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    arranged = formed.withColumn("output", F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order)))
    length = lambda name: F.length(F.col("pieces")[name]).cast("bigint").alias(f"{name}_chars")
    return arranged.withColumn("pieces", pieces("output", "form")).select(F.col("key").alias(key), "n", "form", "output", length("prefix"), length("middle"))


def pieces(output: str, form: str) -> Column:
    """``prefix``, ``middle`` and ``suffix`` of an output; null if its form is ``plain``.

    The marks occur nowhere else in it, since no text that holds one is cut.
    """
    parts = F.split(output, _MARK, -1)
    first, second = parts[1], parts[2]
    spm = F.col(form) == "spm"
    return F.when(F.col(form) != "plain", F.struct(F.when(spm, second).otherwise(first).alias("prefix"), parts[3].alias("middle"), F.when(spm, first).otherwise(second).alias("suffix")))


def restored_text(output: str, form: str) -> Column:
    """The exact text from which an output was made."""
    found = pieces(output, form)
    return F.coalesce(F.concat(found["prefix"], found["middle"], found["suffix"]), F.col(output))
