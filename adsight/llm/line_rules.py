"""Line-first cleaning: judge every line, drop the failing ones, and reject texts that lose too much.

Only DataFrame expressions are used. Words are runs of anything but ASCII white space.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
#: Phrases of notices that pages repeat, in English, German, French and Spanish; a short line that holds one is dropped.
BOILERPLATE = [
    "all rights reserved", "licensed under", "released under the", "general public license", "terms of service", "terms of use",
    "privacy policy", "cookie policy", "accept cookies", "uses cookies", "enable javascript", "subscribe to our", "sign up for",
    "click here", "read more", "share this", "powered by", "lorem ipsum",
    "alle rechte vorbehalten", "allgemeine geschäftsbedingungen", "datenschutzerklärung", "cookies akzeptieren", "newsletter abonnieren", "hier klicken",
    "tous droits réservés", "conditions générales", "politique de confidentialité", "accepter les cookies", "inscrivez-vous", "cliquez ici",
    "todos los derechos reservados", "términos y condiciones", "política de privacidad", "aceptar las cookies", "suscríbete", "haga clic aquí",
]


def _failing(line: Column, words: Column, boilerplate_words: int, notices: Sequence[str]) -> Column:
    """Whether a line with so many ``words``, one at least, breaks a rule.

    Punctuation: more than one mark other than comma, stop, quote or hyphen for every three words,
    in lines of two words or more. Navigation: link separators between most words. Boilerplate: a
    phrase of ``notices`` in a line of at most ``boilerplate_words`` words.
    """
    marks = F.regexp_count(line, F.lit(r"[#*$%&<>!?{}\[\]\\=~^@+_]+"))
    links = F.regexp_count(line, F.lit("[|»›·•]"))
    # Long lines are told apart by their words first, which costs less than looking for phrases.
    notice = (words <= boilerplate_words) & F.lower(line).rlike("|".join(map(re.escape, notices)))
    return ((words >= 2) & (3 * marks > words)) | ((links >= 1) & (4 * links > words)) | notice


def clean(
    docs: DataFrame, text: str = "text", min_words: int = 50, max_repeated: float = 0.5, max_lost: float = 0.3, boilerplate_words: int = 30,
    notices: Sequence[str] = tuple(BOILERPLATE),
) -> DataFrame:
    """Add the counts, the cleaned text and the verdict to every row, keeping its columns.

    New columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an
    earlier one), ``n_repeat_words`` (words in three-word runs that occur again), ``base_failed``
    (under ``min_words`` words, or a repeated share over ``max_repeated``), ``cleaned_text``,
    ``lost_share`` of the characters in words, and ``kept``: not ``base_failed``, and at most
    ``max_lost`` lost. Columns of the same names are replaced. A null text counts as empty, so it
    fails; its cleaned text is null. Repeated rows get equal answers.
    """
    whole = F.coalesce(F.col("row")[text], F.lit(""))
    # Each line's words are counted once for all rules.
    counted = F.transform(F.split(whole, "\n"), lambda x: F.struct(x.alias("line"), F.regexp_count(x, F.lit(f"[^{BLANKS}]+")).alias("words")))
    rows = docs.select(F.struct("*").alias("row")).select(
        "row",
        F.filter(F.split(whole, f"[{BLANKS}]+"), lambda w: w != "").alias("words"),
        F.filter(F.split(whole, "\n"), lambda x: x.rlike(f"[^{BLANKS}]")).alias("lines"),
        F.length(F.regexp_replace(whole, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.transform(F.filter(counted, lambda x: (x["words"] == 0) | ~_failing(x["line"], x["words"], boilerplate_words, notices)), lambda x: x["line"]).alias("good"),
    )
    # Three-word runs as hashes at their positions; one place for each word but the last two.
    runs = F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)),
    )
    rows = rows.withColumn("runs", runs)
    at = F.array_sort(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    rows = rows.withColumn("sorted", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), at))
    same = lambda x, i: F.coalesce(F.get("sorted", i)["run"] == x["run"], F.lit(False))
    again = F.filter("sorted", lambda x, i: same(x, i + 1) | ((i > 0) & same(x, F.greatest(i - 1, F.lit(0)))))
    rows = rows.withColumn("again", F.array_sort(F.transform(again, lambda x: x["at"])))
    # A repeated run covers three words, or as many as lie before the next repeated run.
    covered = F.transform("again", lambda x, i: F.least(F.coalesce(F.get("again", i + 1) - x, F.lit(3)), F.lit(3)))
    letters = lambda x: F.length(F.regexp_replace(x, f"[{BLANKS}]+", "")).cast("long")
    rows = rows.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.when(F.col("row")[text].isNotNull(), F.array_join("good", "\n")).alias("cleaned_text"),
    )
    rows = rows.withColumn("base_failed", (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words")))
    rows = rows.withColumn("lost_share", F.coalesce(1 - letters(F.col("cleaned_text")) / F.nullif(F.col("word_chars"), F.lit(0)), F.lit(0.0)))
    rows = rows.withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= max_lost))
    added = [c for c in rows.columns if c != "row"]
    # Read from an array, the columns are computed once; a filter on them would else repeat their expressions.
    rows = rows.select("row", F.inline(F.array(F.struct(*added))))
    return rows.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in added), *added)
