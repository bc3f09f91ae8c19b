"""Rule-based quality filter: a threshold table compiled into one projection of text ratios.

Everything is built-in column expressions, so a scan measures and judges each document where it is
read, without a shuffle. Null text counts as empty; a document without words has zeros everywhere
and fails. Rows are judged one by one, so repeated rows get equal verdicts.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.corpus import WHITE_SPACE, read_documents, texts
from tickline.operators.staging import pin

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au dans de des du en est et la le les par pas pour que qui sur un une "
    "al con del el en es las los no por que se su un una y"
).split()

#: Measure, lowest and highest value that a document may have; null: no limit on that side.
THRESHOLDS: tuple[tuple[str, float | None, float | None], ...] = (
    ("mean_word_chars", 2.0, 20.0),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.02, None),
    ("duplicate_line_share", None, 0.5),
)


def quality_rules(documents: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """One row per document: doc_id, counts, ratios, base_failed and kept.

    n_repeat_words counts the words that lie in a five-word window found at least twice in the text.
    base_failed: fewer than ten words, or more than a fifth of them repeated. kept: not base_failed
    and every ratio within its thresholds. stop_word_share counts one stop word more than there are, so
    that a short text may lack them and a long one may not.
    """
    text = F.col("text")
    df = pin(
        texts(documents).select(
            "doc_id",
            F.array_remove(F.split(text, WHITE_SPACE), "").alias("words"),
            F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]")).alias("lines"),
            (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        ),
        ["words", "lines", "n_symbols"],
    )
    df = pin(
        df.select(
            "doc_id",
            "n_symbols",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.size("lines").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
            F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        ),
        ["n_words", "word_chars", "n_lines", "n_dup_lines", "n_stop_words", "hashes"],
    )
    df = _repeated_words(df)
    words = F.greatest(F.col("n_words"), F.lit(1))
    df = df.withColumns(
        {
            "mean_word_chars": F.col("word_chars") / words,
            "symbols_per_word": F.col("n_symbols") / words,
            "stop_word_share": (F.col("n_stop_words") + 1) / words,
            "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
            "base_failed": (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT),
        }
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return df.select("doc_id", *counts, "base_failed", (~F.col("base_failed") & _within(thresholds)).alias("kept"), *dict.fromkeys(t[0] for t in thresholds))


def _within(thresholds) -> Column:
    limits = [F.col(name) >= low for name, low, _ in thresholds if low is not None]
    limits += [F.col(name) <= high for name, _, high in thresholds if high is not None]
    return reduce(and_, limits, F.lit(True))


def _repeated_words(df: DataFrame) -> DataFrame:
    """Replace hashes by n_repeat_words. Windows are sorted only where some window repeats."""
    start = F.sequence(F.lit(0), F.col("n_words").cast("int") - REPEAT_WORDS)
    window = F.transform(start, lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(REPEAT_WORDS))))
    rest = [c for c in df.columns if c != "hashes"]
    df = pin(df.select(*rest, F.when(F.col("n_words") >= REPEAT_WORDS, window).alias("windows")), ["windows"])
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    df = pin(df.select(*rest, F.when(repeats, F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("ordered")), ["ordered"])
    same = lambda w, k: (w["h"] == F.get("ordered", k - 1)["h"]) | (w["h"] == F.get("ordered", k + 1)["h"])
    found = F.array_sort(F.transform(F.filter("ordered", lambda w, k: F.coalesce(same(w, k), F.coalesce(w["h"] == F.get("ordered", k + 1)["h"], w["h"] == F.get("ordered", k - 1)["h"], F.lit(False)))), lambda w: w["i"]))
    df = pin(df.select(*rest, found.alias("found")), ["found"])
    covered = F.transform("found", lambda p, k: F.least(F.lit(REPEAT_WORDS), F.coalesce(F.get("found", k + 1) - p, F.lit(REPEAT_WORDS))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)
    return df.select(*rest, F.coalesce(total, F.lit(0)).cast("long").alias("n_repeat_words"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the quality rules on every document of a corpus folder."""
    return quality_rules(read_documents(spark, folder))
