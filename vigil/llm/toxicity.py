"""Toxicity of documents by a weighted grammar of insulting and threatening clauses."""

from __future__ import annotations

import re
from itertools import product
from math import exp, log, log1p
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.tables import bound, saved, text_or_empty
from vigil.session import ship_package
from vigil.sources.tables import read_table

#: Labelled documents that insults and weights are learned from, at most; picked by a hash of their id.
FITTED = 20_000
#: A stem counts as an insult from this log-likelihood ratio against chance, and this log-odds.
SURE, MARKED = 25.0, 2.0
#: A document is called toxic from this probability.
TOXIC = 0.3

# Words that steer how a clause is meant, in English, German, French and Spanish.
THREAT = "kill hurt destroy murder stab shoot strangle töten umbringen erschießen tuer frapper égorger matar golpear degollar"
TARGET = "you your yours yourself u du dich dir dein deine ihr euch tu te toi ton vous votre tú ti usted ustedes vosotros"
NEGATION = "not no never isn aren don doesn won nicht kein keine nie niemals ne pas jamais nunca tampoco"
REPORT = "said says told called wrote quoted claimed sagte schrieb nannte behauptete dit écrit prétend dijo escribió llamó"
QUOTES = '"“”„«»'

STOPS = ".!?;:\n"
TOKENS = re.compile(rf"\w+|[{STOPS}{QUOTES}]")
#: Characters of a text that are split into words at a time.
PART = 1 << 20
#: Words that a worker remembers with their symbols.
REMEMBERED = 1 << 20

OTHER, END = "", "end"
SIGNS = ("insult", "threat", "target", "negation", "report")


class Transducer(NamedTuple):
    """Arcs (state, symbol read) -> (next state, symbol written); without an arc a symbol passes unchanged."""

    arcs: dict[tuple[object, str], tuple[object, str]]
    start: object

    def step(self, state, symbol: str) -> tuple[object, str]:
        return self.arcs.get((state, symbol), (state, symbol))


def marks(sign: str, endings: list[str]) -> tuple[Transducer, list[str]]:
    """A transducer that adds ``sign`` to the ending of each clause in which the sign stands, and all endings it writes."""
    arcs: dict = {(False, sign): (True, OTHER), (True, sign): (True, OTHER)}
    arcs |= {(True, e): (False, f"{e} {sign}") for e in endings}
    return Transducer(arcs, False), [*endings, *(f"{e} {sign}" for e in endings)]


def compose(a: Transducer, b: Transducer, symbols: list[str]) -> Transducer:
    """The transducer that reads what ``a`` reads and writes what ``b`` makes of it."""
    arcs, todo, seen = {}, [(a.start, b.start)], set()
    while todo:
        state = todo.pop()
        if state in seen:
            continue
        seen.add(state)
        for symbol in symbols:
            in_a, between = a.step(state[0], symbol)
            in_b, written = b.step(state[1], between)
            arcs[state, symbol] = ((in_a, in_b), written)
            todo.append((in_a, in_b))
    return Transducer(arcs, (a.start, b.start))


def clause_grammar() -> Transducer:
    """Reads signs and clause ends, and writes at each end which signs its clause holds."""
    grammar, endings = marks(SIGNS[0], [END])
    for sign in SIGNS[1:]:
        other, more = marks(sign, endings)
        grammar, endings = compose(grammar, other, [*SIGNS, END]), more
    return grammar


GRAMMAR = clause_grammar()
#: Kinds of clauses that can be toxic: those with an insult or a threat.
KINDS = [" ".join([END, *(s for s, there in zip(SIGNS, signs) if there)]) for signs in product((True, False), repeat=5) if signs[0] or signs[1]]
PLACE = {kind: i for i, kind in enumerate(KINDS)}
#: What a clause of each kind weighs before any label is seen: more if aimed at someone, less if negated or reported.
EXPECTED = np.array([0.6 * (1.5 if "target" in k else 1) * (0.2 if "negation" in k else 1) * (0.4 if "report" in k else 1) for k in KINDS])


class Lexicon(dict):
    """Word -> (sign, strength); a word that begins with learned stems takes the surest of them."""

    def __init__(self, stems: dict[str, tuple[float, float]]):
        self.stems = stems
        self.fixed = {w: (sign, 5.0) for sign, words in zip(SIGNS[1:], (THREAT, TARGET, NEGATION, REPORT)) for w in words.split()}
        self.fixed |= {q: ("report", 5.0) for q in QUOTES}

    def __missing__(self, token: str) -> tuple[str, float]:
        if len(self) >= REMEMBERED:
            self.clear()
        if token in STOPS:
            found = (END, 0.0)
        else:
            sure = max((self.stems[token[:k]] for k in range(1, len(token) + 1) if token[:k] in self.stems), default=None)
            found = ("insult", sure[1]) if sure else self.fixed.get(token, (OTHER, 0.0))
        self[token] = found
        return found


def clauses(text: str, lexicon: Lexicon) -> np.ndarray:
    """Summed strength of the matched clauses per kind, and last the text's length (log of its words)."""
    found, n, state, strength, start = np.zeros(len(KINDS) + 1), 0, GRAMMAR.start, 0.0, 0
    text = text.lower()
    while start < len(text):
        end = start + PART
        while end < len(text) and not text[end].isspace():
            end += 1
        tokens = TOKENS.findall(text, start, end)
        n, start = n + len(tokens), end
        for sign, weight in [s for s in map(lexicon.__getitem__, tokens) if s[0]]:
            state, written = GRAMMAR.step(state, sign)
            if sign == END:
                if written in PLACE:
                    found[PLACE[written]] += strength
                strength = 0.0
            elif sign in ("insult", "threat"):
                strength += weight
    written = GRAMMAR.step(state, END)[1]
    if written in PLACE:
        found[PLACE[written]] += strength
    found[-1] = log1p(n) / 10
    return found


def insult_stems(sample: DataFrame) -> DataFrame:
    """(stem, sure, strength): beginnings of words that mark the toxic documents of ``sample`` (text, toxic).

    Words count once per word before them, so that copies of a document don't make its words insults.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))
    pairs = bound(words, lambda ws: F.transform(ws, lambda w, i: F.struct(w.alias("word"), F.get(ws, i - 1).alias("before"))))
    seen = sample.select("toxic", F.explode(pairs).alias("p")).select("toxic", "p.*").distinct()
    per_word = seen.groupBy("word").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    total = per_word.agg(F.sum("a"), F.sum("b")).first()
    all_a, all_b = float(total[0] or 0) + 1, float(total[1] or 0) + 1
    starts = F.transform(F.sequence(F.least(F.lit(3), F.length("word")), F.least(F.lit(15), F.length("word"))), lambda k: F.substring("word", F.lit(1), k))
    stems = per_word.select(F.explode(starts).alias("stem"), "a", "b").groupBy("stem").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))

    def part(n: Column, share: float) -> Column:
        return F.when(n > 0, n * F.log(n / ((F.col("a") + F.col("b")) * share))).otherwise(0.0)

    share = all_a / (all_a + all_b)
    rated = stems.select(
        "stem", (2 * (part(F.col("a"), share) + part(F.col("b"), 1 - share))).alias("sure"),
        F.log((F.col("a") + 0.5) / (F.col("b") + 0.5) * (all_b / all_a)).alias("strength"))
    return rated.where((F.col("sure") >= SURE) & (F.col("strength") >= MARKED))


def fit_weights(rows: np.ndarray, toxic: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic regression that starts from, and is drawn to, the expected weights; by Newton's method."""
    x = np.hstack([rows, np.ones((len(rows), 1))])
    prior = np.append(EXPECTED, [0.0, -4.0])
    hold = np.append(np.full(len(KINDS), 20.0), [1.0, 0.1])
    w = prior.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + hold * (w - prior)
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(hold), slope)
        w -= step * min(1.0, 2.0 / max(1e-9, np.abs(step).max()))
    return w


def detect(spark: SparkSession, docs: DataFrame, labels: DataFrame, fitted: int = FITTED) -> DataFrame:
    """Score the toxicity of every row of ``docs`` (doc_id, text), learning from ``labels`` (doc_id, toxic).

    Small transducers for insults, threats, targets, negations and reported speech, composed into one,
    tell for each clause which of these it holds.  Insults are stems that mark labelled toxic documents;
    what each kind of clause weighs is fitted on the same documents, at most ``fitted``.  Texts are
    read whole.  Null texts count as empty and score like any text without a match; of conflicting
    labels toxic counts; without labels all kinds of clauses keep their expected weights, and only
    threats are known.  Columns: doc_id, score (0 to 1), strength (of all matched clauses), predicted (1 from a
    score of 0.3).  Repeated rows stay.
    """
    ship_package(spark)
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fitted)
    sample = saved(spark, docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(picked), "doc_id"), "toxicity-sample")
    stems = saved(spark, insult_stems(sample), "insult-stems")
    # longer stems win over shorter ones that are as sure
    lexicon = spark.sparkContext.broadcast({r.stem: (round(r.sure, 6) + len(r.stem) * 1e-9, r.strength) for r in stems.toLocalIterator()})

    def worker_lexicon() -> Lexicon:
        if not isinstance(lexicon.value, Lexicon):
            lexicon._value = Lexicon(lexicon.value)
        return lexicon.value

    @F.pandas_udf("array<double>")
    def matched(texts: pd.Series) -> pd.Series:
        words = worker_lexicon()
        return pd.Series([clauses(t, words) for t in texts])

    measured = saved(spark, sample.select("doc_id", matched("text").alias("m"), "toxic"), "clause-strengths")
    rows = sorted((r.doc_id, r.m, r.toxic) for r in measured.toLocalIterator())
    weights = fit_weights(np.array([m for _, m, _ in rows]).reshape(len(rows), len(KINDS) + 1), np.array([t for *_, t in rows], float))

    @F.pandas_udf("score double, strength double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        words = worker_lexicon()
        found = [clauses(t, words) for t in texts]
        return pd.DataFrame([(1 / (1 + exp(-max(-30.0, min(30.0, f @ weights[:-1] + weights[-1])))), f[:-1].sum()) for f in found], columns=["score", "strength"])

    found = docs.select("doc_id", scored(text_or_empty()).alias("s")).select("doc_id", "s.*")
    return found.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of the table documents; a quarter of them, chosen by doc_id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, sf_dir, "labels").where(~held_out)
    found = detect(spark, read_table(spark, sf_dir, "documents"), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
