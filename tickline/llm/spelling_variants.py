"""Group spelling variants: words that one inserted, deleted or replaced letter turns into another.

All rotations of each terminator-marked word are sorted. A word whose letter at some place is skipped, rotated
to start behind that letter, is a prefix of its own rotation; words that differ only there share the prefix,
and so does the rotation of the shorter word that lacks the letter. One scan over the sorted rotations finds
each such group, which holds at most one word for each letter of the alphabet and the shorter word. So no
two words are ever compared that aren't neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.corpus import kept, staged, texts
from tickline.llm.text_units import spans

MIN_LETTERS, MIN_COUNT = 6, 5
#: A word's form must be this many times as frequent as the word.
FORM_RATIO = 5
TERMINATOR = " "
WHOLE, SHORTENS, REPEATS = 0, 1, 2

RESULT = ["word", "n", "n_near", "form", "form_n", "root"]


def frequent_words(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Words (runs of A-Z, a-z and U+00C0 to U+00FF, A-Z read as a-z) and how often all texts have them."""
    # A shorter run can't match in part, so every match is a whole run.
    run = re.compile(f"[a-zÀ-ÿ]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept("words", dict)  # frees what other operators left in this worker
        for batch in batches:
            found: Counter = Counter()
            for text in batch["text"]:
                found.update(run.findall(text.as_py().encode().lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counts = texts(documents).select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= min_count)


def rotations(words: DataFrame) -> DataFrame:
    """All rotations of the words (word, n), with a kind: WHOLE for the terminator-marked word's own, and for each
    letter the rotation that starts behind it, without it: SHORTENS, or REPEATS if the letter before is the same,
    as leaving out either gives one shorter word."""
    word, size, i = F.col("word"), F.length("word"), F.col("i")
    at = words.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("i"))
    start, letter = F.substring(word, F.lit(1), i), F.substring(word, i + 1, F.lit(1))
    whole = F.struct(F.concat(F.substring(word, i + 1, size), F.lit(TERMINATOR), start).alias("rotation"), F.lit(WHOLE).alias("kind"))
    kind = F.when((i > 0) & (letter == F.substring(word, i, F.lit(1))), REPEATS).otherwise(SHORTENS)
    skipping = F.struct(F.concat(F.substring(word, i + 2, size), F.lit(TERMINATOR), start).alias("rotation"), F.when(i < size, kind).alias("kind"))
    return at.select("word", "n", F.inline(F.array(whole, skipping))).where(F.col("kind").isNotNull())


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbours (word, near, near_n) from sorted rotations, group by group of equal ones."""
    waiting = None
    for batch in chain(batches, [None]):
        # A batch may end within a group, so its last group waits for the next batch.
        rows = pa.concat_batches([b for b in (waiting, batch) if b is not None]) if waiting or batch else None
        if rows is None or not rows.num_rows:
            continue
        new = np.append(True, np.asarray(pc.not_equal(rows["rotation"][1:], rows["rotation"][:-1]).cast(pa.int8())).astype(bool))
        starts = np.append(np.flatnonzero(new), rows.num_rows)
        if batch is not None:
            waiting, starts = rows.slice(starts[-2]), starts[:-1]
        sizes = np.diff(starts)
        starts, sizes = starts[:-1][sizes > 1], sizes[sizes > 1]
        one, each = spans(starts, sizes), np.repeat(sizes, sizes)
        other, one = spans(np.repeat(starts, sizes), each), np.repeat(one, each)
        kind = np.asarray(rows["kind"])
        replaced = (kind[one] != WHOLE) & (kind[other] != WHOLE) & (one != other)
        resized = np.minimum(kind[one], kind[other]) + np.maximum(kind[one], kind[other]) * 4 == WHOLE + SHORTENS * 4
        one, other = one[replaced | resized], other[replaced | resized]
        yield pa.RecordBatch.from_arrays([rows["word"].take(pa.array(one)), rows["word"].take(pa.array(other)), rows["n"].take(pa.array(other))], ["word", "near", "near_n"])


def neighbours(words: DataFrame) -> DataFrame:
    """For each of the distinct words (word, n) that has any: n_near, how many neighbours it has, and
    best, the most frequent of them (ties: the first by code points) with its count."""
    ordered = rotations(words).repartition("rotation").sortWithinPartitions("rotation")
    found = ordered.mapInArrow(_scan, "word string, near string, near_n long")
    return found.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("word"))).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for rows (word, form): where following forms ends. Each pass doubles the steps taken;
    as counts grow with every step, a chain is at most some dozen words long."""
    reached = staged(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = staged(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        reached = step.select("word", "root")
        if step.where("moved").limit(1).count() == 0:
            return reached


def spelling_variants(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """One row per frequent word: its count n, its number of neighbours, its form and its root.

    A word's form is its most frequent neighbour, if that is ratio times as frequent as the word, else null. Its
    root is where following forms ends, the word itself if it has none. Null and empty texts have no words;
    repeated rows count as often as they occur.
    """
    words = staged(frequent_words(documents, min_letters, min_count), "words")
    known = words.join(neighbours(words), "word", "left")
    usual = -F.col("best.minus_n") >= ratio * F.col("n")
    known = known.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.minus_n")).alias("form_n"))
    known = staged(known, "variants")
    roots = _roots(known.where(F.col("form").isNotNull()))
    return known.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word")).select(*RESULT)
