"""Toxicity by a weighted finite-state pattern grammar over clauses.

A lexicon transducer turns a clause's words into symbols: insult, threat, target, negation, speech verb
or other. Small machines for negation, reported speech and targeting read the symbols; their product is
one machine, and each attack word that it passes comes out marked with what holds there: an insult that
is aimed at somebody, a denied one, a quoted threat. A document is scored by its clauses' patterns, not
by isolated words. Clauses without an attack word have no output, so only those around a hit of the
lexicon's automaton are read.

The attack words are a few general ones and those stems that labelled texts show to be toxic; the
patterns' weights are fitted to the labels as well. Both use a bounded sample of labelled texts.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from itertools import product

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.corpus import read_documents
from tickline.llm.labelled import is_held_out, training_texts

TRAINING_TEXTS = 12_000
STEM_LENGTHS = (4, 5, 6)
#: How clearly a stem must favour toxic texts: log-likelihood gain over the texts' usual toxic share.
CLEAR_GAIN = 11.0

INSULT, THREAT, TARGET, NEGATION, SPEECH, OTHER = "insult", "threat", "target", "negation", "speech", "other"
WORDS = {
    INSULT: "idiot moron stupid dumb loser scum trash worthless pathetic disgusting clown imbecile dummkopf trottel abschaum crétin ordure estúpido basura imbécil".split(),
    THREAT: "kill murder strangle exterminate umbringen ermorden tuer assassiner matar asesinar".split(),
    TARGET: "you your yours he she they them his her their du dich dir dein ihr euch tu te toi ton vous votre tú usted ustedes vosotros".split(),
    NEGATION: "not never no nobody isn't aren't don't won't nicht nie kein keine ne pas jamais nunca jamás".split(),
    SPEECH: "said says called calls wrote reported quoted quote sagte nannte schrieb dit appelé écrit dijo llamó escribió".split(),
}
#: An attack word stays denied for this many words after a negation.
NEGATION_REACH = 5

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]")


def sticky(trigger: str) -> dict:
    """A machine that is on from its trigger to the clause's end."""
    return {(state, symbol): int(state or symbol == trigger) for state in (0, 1) for symbol in (*WORDS, OTHER)}


def fading(trigger: str, reach: int) -> dict:
    """A machine that is on for some words after its trigger."""
    return {(state, symbol): reach if symbol == trigger else max(0, state - 1) for state in range(reach + 1) for symbol in (*WORDS, OTHER)}


def compose(*machines: dict) -> dict:
    """The product machine: for a tuple of states and a symbol, the next states and, for an attack word,
    the output (its kind, and for each machine whether it is on)."""
    states = product(*({state for state, _ in m} for m in machines))
    moves = {}
    for state, symbol in product(states, (*WORDS, OTHER)):
        after = tuple(m[s, symbol] for m, s in zip(machines, state))
        moves[state, symbol] = after, (symbol, *map(bool, after)) if symbol in (INSULT, THREAT) else None
    return moves


GRAMMAR = compose(fading(NEGATION, NEGATION_REACH), sticky(SPEECH), sticky(TARGET))
#: What an attack word comes out as: its kind, and whether it is denied, quoted, and aimed at somebody.
PATTERNS = list(product((INSULT, THREAT), (False, True), (False, True), (False, True)))
#: What an attack speaks for before any label is seen, by kind and aim. A denied or quoted one speaks against toxicity.
ATTACKS = {(INSULT, True): 5.5, (INSULT, False): 5.0, (THREAT, True): 6.0, (THREAT, False): 1.5}
DENIED_OR_QUOTED = -1.0
START_WEIGHTS = np.array([DENIED_OR_QUOTED if denied or quoted else ATTACKS[kind, aimed] for kind, denied, quoted, aimed in PATTERNS])
START_BIAS = -3.5
_START = (0, 0, 0)
_SYMBOLS = {word: symbol for symbol, words in reversed(WORDS.items()) for word in words}


@dataclass
class ToxicityGrammar:
    """Attack stems with their symbols, and the weight of each clause pattern."""

    stems: dict[str, str]
    weights: np.ndarray = field(default_factory=START_WEIGHTS.copy)
    bias: float = START_BIAS

    def __post_init__(self):
        self._hits = ahocorasick.Automaton()
        for stem in self.stems:
            self._hits.add_word(stem, len(stem))
        self._hits.make_automaton()
        self._lengths = sorted({len(s) for s in self.stems}, reverse=True)

    def __getstate__(self):
        return {"stems": self.stems, "weights": self.weights, "bias": self.bias}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.__post_init__()

    def symbol(self, word: str) -> str:
        return next((self.stems[word[:n]] for n in self._lengths if word[:n] in self.stems), None) or _SYMBOLS.get(word, OTHER)

    def patterns(self, text: str) -> np.ndarray:
        """How many attack words show each pattern."""
        counts, text, done = np.zeros(len(PATTERNS)), text.lower(), 0
        for end, size in self._hits.iter(text):
            start = end - size + 1
            if start < done or (start and text[start - 1].isalpha()):
                continue
            first = max(text.rfind(c, done, start) for c in ".!?;:\n") + 1 or done
            stop = _CLAUSE_END.search(text, end)
            done = stop.start() if stop else len(text)
            state, attacks = _START, []
            for word in _WORD.findall(text, first, done):
                state, output = GRAMMAR[state, self.symbol(word)]
                if output:
                    attacks.append(output)
            for attack in attacks:
                # A target may also follow the attack word.
                counts[PATTERNS.index((*attack[:3], bool(state[2])))] += 1
        return counts

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-(self.bias + _features(self.patterns(text)) @ self.weights))))


def _features(counts: np.ndarray) -> np.ndarray:
    """Damped counts of each pattern: one attack counts 1, three count 2."""
    return np.log2(1 + counts)


def toxic_stems(sample: DataFrame) -> list[str]:
    """Words and word beginnings that clearly favour toxic texts, found one after another.

    Each must still gain clearly on the toxic texts that those before it leave unexplained. So words that
    merely recur in copies of a toxic text, or beside an insult, aren't taken for insults.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{4,})"), 1))
    stems = F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(w, *(F.left(w, F.lit(n)) for n in STEM_LENGTHS)))))
    share = sample.agg(F.avg("label")).first()[0] or 0.0
    if not 0 < share < 1:
        return []
    each = sample.select("label", F.xxhash64("text").alias("id"), F.explode(stems).alias("stem"))
    counts = each.groupBy("stem").agg(F.sum(1 - F.col("label")).alias("clean"), F.collect_set(F.when(F.col("label") == 1, F.col("id"))).alias("toxic"))
    likely = counts.where((F.size("toxic") >= 3) & (F.size("toxic") >= 4 * F.col("clean")))
    left = {r["stem"]: (r["clean"], set(r["toxic"])) for r in likely.collect()}

    def gain(stem: str) -> tuple[float, int, str]:
        clean, toxic = left[stem][0], len(left[stem][1])
        part = toxic / (clean + toxic) if toxic else 0.0
        if part < 0.8:
            return 0.0, 0, stem
        return toxic * math.log(part / share) + (clean * math.log((1 - part) / (1 - share)) if clean else 0.0), len(stem), stem

    found = []
    while left and (best := max(map(gain, left)))[0] >= CLEAR_GAIN:
        found.append(best[2])
        explained = left.pop(best[2])[1]
        for _, toxic in left.values():
            toxic -= explained
    return found


def fit_grammar(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> ToxicityGrammar:
    """Learn attack stems and pattern weights from at most limit labelled documents that aren't held out."""
    sample = training_texts(documents, labels, "toxic", limit)
    stems = {w: kind for kind in (INSULT, THREAT) for w in WORDS[kind]}
    grammar = ToxicityGrammar({s: INSULT for s in toxic_stems(sample)} | stems)

    @F.pandas_udf("array<double>")
    def patterns(text: pd.Series) -> pd.Series:
        return text.map(lambda t: grammar.patterns(t).tolist())

    rows = sample.select("label", patterns("text").alias("patterns")).collect()
    x = _features(np.array([r["patterns"] for r in rows]).reshape(-1, len(PATTERNS)))
    y = np.array([r["label"] for r in rows], float)
    weights, bias = START_WEIGHTS.copy(), START_BIAS
    for _ in range(400):
        error = 1 / (1 + np.exp(-(x @ weights + bias))) - y
        weights -= 0.5 * (x.T @ error + 0.5 * (weights - START_WEIGHTS)) / (len(y) + 1)
        # Labels weigh the patterns, but never turn a denial into an attack or an attack into a defence.
        weights = np.where(START_WEIGHTS > 0, np.maximum(weights, 0), np.minimum(weights, 0))
        bias -= 0.5 * (error.sum() + 0.5 * (bias - START_BIAS)) / (len(y) + 1)
    grammar.weights, grammar.bias = weights, float(bias)
    return grammar


def toxicity_score(text: Column, grammar: ToxicityGrammar) -> Column:
    """Probability that a text is toxic; null text is scored as empty."""

    @F.pandas_udf("double")
    def score(many: pd.Series) -> pd.Series:
        return many.fillna("").map(grammar.score).astype(float)

    return score(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of every document of a corpus folder; predicted is 1 from 0.7 on."""
    documents = read_documents(spark, folder)
    grammar = fit_grammar(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), grammar).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
