"""Fill-in-the-middle training texts: a text is cut in three and the middle goes last.

A text is a row of units, lines by default.  ``regexp_count`` tells how many there
are, and two hashes of the row's identifier choose the two cuts.  One match of a
pattern made for the row then takes the three parts: it repeats the unit exactly as
often as the prefix and the middle ask for, possessively, so that the search never
goes back and needs no stack, however many units a text has.  The replacement
writes the parts in their new order.

Everything is a column expression; rows stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A line with its line feed, or the last one without.
LINE = r"[^\n]*+\n|[^\n]++"
#: What marks the prefix, the suffix and the middle in the new text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = "<[PSM]>"


def _draw(digest: Column, place: int) -> Column:
    """The 8-digit group at ``place`` (from 0) of a hexadecimal digest as a number."""
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long")


def _parts(form: Column, output: Column) -> tuple[Column, Column, Column]:
    """Prefix, middle and suffix of a rearranged text; its parts hold no marks."""
    parts, psm = F.split(output, MARKS), form == "psm"
    return F.when(psm, parts[1]).otherwise(parts[2]), parts[3], F.when(psm, parts[2]).otherwise(parts[1])


def restored(form: Column, output: Column) -> Column:
    """The text that ``output`` was made from."""
    return F.when(form == "plain", output).otherwise(F.concat(*_parts(form, output)))


def fill_in_middle(documents: DataFrame, seed: int = 7, percent: int = 100, percent_spm: int = 50,
                   unit: str = LINE) -> DataFrame:
    """One row per document: ``doc_id, n, form, output, prefix_chars, middle_chars``.

    ``n`` counts the units.  ``percent`` of the texts are rearranged, of these
    ``percent_spm`` with the suffix first (form ``spm``) and the others with the
    prefix first (``psm``); the rest, and texts that are empty or hold a mark
    themselves, stay as they are (``plain``, without lengths).  ``unit`` is a
    regular expression without groups whose matches cover every text.

    A null text counts as empty, a null identifier as the empty text when cuts
    are drawn.  Repeated identifiers are cut by the same draws.  Other columns are
    not read; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = documents.select("doc_id", text.alias("text"), digest.alias("digest"),
                            F.regexp_count(text, F.lit(unit)).cast("long").alias("n"))
    draws = [_draw(F.col("digest"), i) for i in range(4)]
    cuts = [draw % (F.col("n") + 1) for draw in draws[:2]]
    plain = (F.col("text") == "") | F.col("text").rlike(MARKS) | (draws[2] % 100 >= percent)
    form = F.when(plain, "plain").when(draws[3] % 100 < percent_spm, "spm").otherwise("psm")
    rows = rows.select("doc_id", "text", "n", form.alias("form"), F.least(*cuts).alias("a"), F.greatest(*cuts).alias("b"))
    exactly = lambda times: F.concat(F.lit(f"((?:{unit}){{"), times.cast("string"), F.lit("}+)"))
    pattern = F.concat(F.lit(r"\A"), exactly(F.col("a")), exactly(F.col("b") - F.col("a")), F.lit(r"((?s:.*+))\z"))
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    rows = rows.select("doc_id", "n", "form", output.alias("output"))
    prefix, middle, _ = _parts(F.col("form"), F.col("output"))
    length = lambda part: F.when(F.col("form") != "plain", F.char_length(part)).cast("long")
    return rows.select("*", length(prefix).alias("prefix_chars"), length(middle).alias("middle_chars"))


def document_middles(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's rearranged text and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{root}/documents.parquet"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"))
