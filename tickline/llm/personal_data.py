"""Find and mask personal data: format rules, plus spans that boosted trees take from loose candidates.

Four exact rules give the base spans. Two high-recall generators also propose every number-like and
every address-like span, overlapping the base ones. Boosted trees score each proposal from its format
and its context. The trees never see the marks that the base rules test last (a leading plus, the Luhn
digit), so they learn how confirmed data looks and carry that over to spans written without the mark.
They are fitted on a count of all proposals by feature values, a table whose size is bounded by the
number of value combinations, and are compiled into column expressions. A kind's threshold is the
lowest score at which enough of the proposals are confirmed.

Texts are scanned where they are read; only the counts are shuffled. Null text counts as empty and has
no spans. Positions are code points, the end exclusive.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.corpus import read_documents, texts
from tickline.operators.staging import pin

KINDS = ("email", "ip", "card", "phone")

#: Where a match may start is pinned to the start of its run (or the end of the match before), which
#: leaves the leftmost matches as they are and keeps a scan linear on long runs.
BASE_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A quick search that every match of a pattern contains; most texts are passed over by it.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"\+[0-9]", "number": "[0-9]", "address": r"@|\(at\)|\[at\]"}

_GAP = "[ ().-]{0,4}"
#: Another number of 7 characters or more stands beside this one.
_NEXT = rf"(?=[ .-]{{1,3}}[(]?[0-9](?=[0-9 ().-]{{5,21}}[0-9])(?:{_GAP}[0-9]){{3}})"
#: What a number can be, the clearest form first: unspaced, or spaced like a card, before a gap and another
#: number; the first 10 digits or more of a run too long for one number; or all of a run of up to 23 digits.
_NUMBERS = (
    rf"(?=[0-9().-]{{6,22}}[0-9])[0-9](?:[().-]{{0,3}}[0-9]){{3,18}}+{_NEXT}",
    rf"[0-9]{{4}} (?:[0-9]{{4}} [0-9]{{4}} [0-9]{{4}}|[0-9]{{6}} [0-9]{{5}}){_NEXT}",
    rf"(?=(?:[0-9]{_GAP}){{20}})[0-9](?:{_GAP}[0-9]){{9,18}}?{_NEXT}",
    rf"(?=[0-9 ().-]{{6,22}}[0-9])[0-9](?:{_GAP}[0-9]){{3,22}}",
)
#: Loose candidates: a number of 7 characters or more that ends in a digit, and anything around an at sign.
#: A number starts its run or follows the number before.
CANDIDATE_PATTERNS = {
    "number": rf"(?<![\p{{L}}0-9.(+-])(?:(?<![0-9] )|(?<=\G ))\+?[(]?(?:{'|'.join(_NUMBERS)})(?![0-9\p{{L}}])",
    "address": r"(?<![^\s,;:<>(|])(?:[^\s@,;:<>(|\[]++|\[(?!at\]))++ ?(?:@|\(at\)|\[at\]) ?[^\s@,;:<>)|]++",
}
PROPOSED_AS = {"number": ("phone", "card", "ip"), "address": ("email",)}

FEATURES = ("digits", "groups", "brackets", "dots", "dashes", "before", "after")
_MARK, _OTHER = "\u0001", "\u0002"


def _located(text: Column, pattern: str) -> Column:
    """Array of parts of the text in which the elements at odd places are the pattern's matches."""
    return F.split(F.regexp_replace(F.translate(text, _MARK, _OTHER), f"(?:{pattern})", f"{_MARK}$0{_MARK}"), _MARK)


def _spans(parts: Column) -> Column:
    """Matches of _located with their places and the characters beside them."""
    empty = F.array().cast("array<struct<start:int,end:int,text:string,before:string,after:string>>")
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("k"), F.lit("").alias("last"), empty.alias("found"))

    def add(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        span = F.struct(
            state["at"].alias("start"), end.alias("end"), part.alias("text"),
            F.right(state["last"], F.lit(1)).alias("before"), F.left(F.get(parts, state["k"] + 1), F.lit(1)).alias("after"),
        )
        found = F.when(state["k"] % 2 == 1, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), (state["k"] + 1).alias("k"), part.alias("last"), found.alias("found"))

    return F.when(F.size(parts) > 1, F.aggregate(parts, start, add, lambda state: state["found"])).otherwise(empty)


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _luhn(x: Column) -> Column:
    """Whether the digits pass the Luhn check: from the right, every second digit counts doubled."""
    digits = F.split(F.reverse(_digits(x)), "")
    value = lambda d, k: d.cast("int") * (1 + k % 2) - F.when((k % 2 == 1) & (d.cast("int") > 4), 9).otherwise(0)
    return F.aggregate(F.transform(F.filter(digits, lambda d: d != ""), value), F.lit(0), lambda a, b: a + b) % 10 == 0


def _confirmed(kind: str, x: Column) -> Column:
    count = F.length(_digits(x))
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
        return x.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return count.between(14, 19) & _luhn(x)
    if kind == "phone":
        return count.between(10, 15)
    return F.lit(True)


def _format(x: Column, group: Column) -> dict[str, Column]:
    """Small whole numbers that describe a candidate's format and its context."""
    count = lambda chars: F.length(x) - F.length(F.translate(x, chars, ""))
    side = lambda c: F.when(c.isNull() | (c == ""), 0).when(c.rlike(r"\s"), 1).when(c.rlike(r"[\p{L}0-9]"), 2).otherwise(3)
    return {
        "digits": F.least(F.length(_digits(x)), F.lit(20)),
        "groups": F.least(F.size(F.split(x, "[^0-9]+")), F.lit(6)),
        "brackets": F.least(count("()"), F.lit(2)),
        "dots": F.least(count("."), F.lit(4)),
        "dashes": F.least(count("-"), F.lit(4)),
        "before": side(group["before"]),
        "after": side(group["after"]),
    }


@dataclass(frozen=True)
class SpanScorer:
    """Boosted trees of depth two for each kind, and the score from which a span is taken."""

    trees: dict[str, list[tuple]]
    thresholds: dict[str, float]

    def takes(self, kind: str, features: Column) -> Column:
        if kind not in self.thresholds:
            return F.lit(False)
        score = F.lit(0.0)
        for feature, cut, low, high in self.trees[kind]:
            leaf = lambda side: F.when(features[side[0]] <= side[1], side[2]).otherwise(side[3])
            score = score + F.when(features[feature] <= cut, leaf(low)).otherwise(leaf(high))
        return score >= self.thresholds[kind]


def _candidates(documents: DataFrame) -> DataFrame:
    """Documents with their base spans by kind and their loose candidates, each pattern scanned once."""
    text = F.col("text")
    patterns = BASE_PATTERNS | CANDIDATE_PATTERNS
    scans = {f"{name}_parts": F.when(text.rlike(HINTS[name]), _located(text, p)) for name, p in patterns.items()}
    df = pin(texts(documents).select("doc_id", *(c.alias(n) for n, c in scans.items())), list(scans))
    spans = {}
    for kind in KINDS:
        found = F.filter(_spans(F.col(f"{kind}_parts")), lambda s: _confirmed(kind, s["text"]))
        spans[kind] = F.transform(found, lambda s: F.struct(s["start"], s["end"]))
    for name in CANDIDATE_PATTERNS:
        described = lambda s: F.struct(s["start"], s["end"], F.struct(*(v.alias(k) for k, v in _format(s["text"], s).items())).alias("features"))
        spans[name] = F.transform(_spans(F.col(f"{name}_parts")), described)
    none = F.array().cast("array<struct<start:int,end:int>>")
    return pin(df.select("doc_id", *(F.coalesce(c, none).alias(n) if n in KINDS else c.alias(n) for n, c in spans.items())), list(spans))


def fit_scorer(documents: DataFrame, precision: float = 0.9, rounds: int = 12, rate: float = 0.5) -> SpanScorer:
    """Fit the trees on all candidates; a candidate of a kind is confirmed where it overlaps a base span.

    Only counts by feature values reach the driver. A kind gets no threshold, and so adds nothing, when
    no score reaches the precision.
    """
    spans = _candidates(documents)
    trees, thresholds = {}, {}
    rows = []
    for name, kinds in PROPOSED_AS.items():
        hit = lambda kind: F.exists(kind, lambda b: (b["start"] < F.col("c.end")) & (F.col("c.start") < b["end"]))
        each = spans.select(*kinds, F.explode(name).alias("c")).select("c.features.*", *(hit(k).cast("int").alias(k) for k in kinds))
        rows.append((kinds, each.groupBy(*FEATURES).agg(F.count("*").alias("n"), *(F.sum(k).alias(k) for k in kinds))))
    for kinds, counts in rows:
        table = [r.asDict() for r in counts.collect()]
        for kind in kinds:
            fitted = _boost(table, kind, rounds, rate)
            scored = sorted(((_score(fitted, r), r["n"], r[kind]) for r in table), reverse=True)
            total = good = 0
            for i, (score, n, confirmed) in enumerate(scored):
                total, good = total + n, good + confirmed
                last = i + 1 == len(scored) or scored[i + 1][0] < score - 1e-9
                if last and good >= precision * total:
                    thresholds[kind] = score - 1e-9
            trees[kind] = fitted
    return SpanScorer(trees, thresholds)


def _leaf(side: tuple, row: dict) -> float:
    return side[2] if row[side[0]] <= side[1] else side[3]


def _score(trees: list[tuple], row: dict) -> float:
    return sum(_leaf(low if row[f] <= cut else high, row) for f, cut, low, high in trees)


def _boost(table: list[dict], kind: str, rounds: int, rate: float) -> list[tuple]:
    """Gradient boosting with logistic loss over counted feature values: each split takes the largest gain."""
    margins, trees = [0.0] * len(table), []

    def split(rows: list[int], gradient: list[float], weight: list[float]) -> tuple:
        value = lambda g, h: g * g / (h + 1.0)
        best = (-1.0, FEATURES[0], 0, 0.0, 0.0)
        whole_g, whole_h = sum(gradient[i] for i in rows), sum(weight[i] for i in rows)
        for f in FEATURES:
            sums: dict[int, list[float]] = {}
            for i in rows:
                s = sums.setdefault(table[i][f], [0.0, 0.0])
                s[0] += gradient[i]
                s[1] += weight[i]
            g = h = 0.0
            for cut in sorted(sums):
                g, h = g + sums[cut][0], h + sums[cut][1]
                gain = value(g, h) + value(whole_g - g, whole_h - h)
                if gain > best[0]:
                    best = (gain, f, cut, rate * g / (h + 1.0), rate * (whole_g - g) / (whole_h - h + 1.0))
        return best

    for _ in range(rounds if table else 0):
        p = [1 / (1 + math.exp(-m)) for m in margins]
        gradient = [r[kind] - q * r["n"] for r, q in zip(table, p)]
        weight = [q * (1 - q) * r["n"] for r, q in zip(table, p)]
        _, f, cut, _, _ = split(range(len(table)), gradient, weight)
        sides = [split([i for i, r in enumerate(table) if (r[f] <= cut) == low], gradient, weight)[1:] for low in (True, False)]
        tree = (f, cut, *sides)
        trees.append(tree)
        margins = [m + _leaf(tree[2] if r[f] <= cut else tree[3], r) for m, r in zip(margins, table)]
    return trees


def find_personal_data(documents: DataFrame, scorer: SpanScorer | None = None) -> DataFrame:
    """One row per document: doc_id, base and spans, arrays of (start, rank of the kind, end) in order.

    base holds the confirmed spans alone; spans adds the candidates that the trees take and that touch
    no confirmed span.
    """
    scorer = scorer or fit_scorer(documents)
    ranked = lambda spans, kind: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))
    df = _candidates(documents)
    df = pin(df.select("doc_id", *CANDIDATE_PATTERNS, F.array_sort(F.concat(*(ranked(F.col(k), k) for k in KINDS))).alias("base")), ["base"])
    more = []
    for name, kinds in PROPOSED_AS.items():
        for i, kind in enumerate(kinds):
            taken = lambda c: scorer.takes(kind, c["features"]) & ~_any(scorer.takes(b, c["features"]) for b in kinds[:i])
            free = lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
            more.append(ranked(F.filter(F.col(name), lambda c: free(c) & taken(c)), kind))
    return df.select("doc_id", "base", F.array_sort(F.concat("base", *more)).alias("spans"))


def _any(conditions) -> Column:
    result = F.lit(False)
    for c in conditions:
        result = result | c
    return result


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask_personal_data(documents: DataFrame, scorer: SpanScorer | None = None) -> DataFrame:
    """The documents with every span in text replaced by its kind in angle brackets; nothing else changes.

    Overlapping spans become one mask, named after the first. Rows that share a doc_id must share a text.
    """
    found = find_personal_data(documents, scorer).where(F.size("spans") > 0).dropDuplicates(["doc_id"])
    found = found.select(F.col("doc_id").alias("_masked_id"), F.col("spans").alias("_spans"))
    joined = documents.hint("merge").join(found, documents["doc_id"] == found["_masked_id"], "left")
    names = F.array(*(F.lit(f"<{k}>") for k in KINDS))
    text = documents["text"]

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        out = F.when(fresh, F.concat(state["out"], F.array(gap, F.get(names, s["kind"])))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    masked = F.aggregate("_spans", start, step, lambda s: F.concat(F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    columns = [F.when(F.col("_spans").isNull(), text).otherwise(masked).alias("text") if c == "text" else documents[c] for c in documents.columns]
    return joined.select(*columns)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of a corpus folder: counts by kind, a digest of the confirmed
    spans, and all spans as text."""
    found = find_personal_data(read_documents(spark, folder))
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long")
    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
