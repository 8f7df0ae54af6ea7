"""Language-model scores of documents, beside a word-frequency baseline."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import attention
from vigil.llm.subwords import REMEMBERED, ByteTokenizer, byte_characters, loaded
from vigil.llm.tables import saved, text_or_empty
from vigil.llm.words import word_parts
from vigil.session import ship_package
from vigil.sources.tables import read_table

#: Most frequent words that every executor holds (about 40 MB a worker).  All others are joined by a shuffle, to the same scores.
HELD = 150_000
#: Whole training documents from which the attention model starts, before it learns from all of them.
START = 1_500
#: How far the model moves at each step when it learns from all documents.
RATE = 0.005
#: Windows that it then learns from in one step.
TOGETHER = 160
#: Distinct words, or pairs of ids, that a task gathers before it hands them on.
GATHERED = 300_000
#: What each word's count gives up to unseen spellings.
DISCOUNT = 0.7
#: What each pair of subword ids gives up to ids that were not seen after the first.
PAIR_DISCOUNT = 0.5
#: Words of one first id after which a text's own words weigh as much as the corpus.
RECALL = 100


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, c) of every word of ``docs``; c counts only those not held out.  The empty word ends each text."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text, held_out in zip(batch["text"], batch["held_out"]):
                for words in word_parts(text):
                    if held_out:
                        counts.update(dict.fromkeys(words, 0))
                    else:
                        counts.update(words)
                counts[b""] += not held_out
                if len(counts) > GATHERED:
                    yield pd.DataFrame(counts.items(), columns=["word", "c"])
                    counts = Counter()
        yield pd.DataFrame(counts.items(), columns=["word", "c"])

    return docs.select("text", "held_out").mapInPandas(count, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def ids_of(word: bytes, tokenizer: ByteTokenizer) -> np.ndarray:
    """A word's subword ids; it is read as if a space stood before it."""
    return tokenizer.encode(" " + word.decode("utf-8", "replace"))


@cache
def begins_with_space(path: str) -> np.ndarray:
    """Whether each id of the tokenizer at ``path`` stands for text that begins with a space."""
    tokenizer, space = loaded(ByteTokenizer, path).tokenizer, byte_characters()[ord(" ")]
    found = np.zeros(tokenizer.get_vocab_size(), bool)
    found[[i for token, i in tokenizer.get_vocab().items() if token.startswith(space)]] = True
    return found


def ids_of_all(words: list[bytes], path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``words``, as ``ids_of`` gives them, and where each word's begin.

    They are encoded together unless white space of other scripts blurs where words begin.
    """
    tokenizer, text = loaded(ByteTokenizer, path), "".join(" " + w.decode("utf-8", "replace") for w in words)
    if words and len(text.split()) == len(words):
        ids = tokenizer.encode(text)
        starts = np.flatnonzero(begins_with_space(path)[ids])
        if len(starts) == len(words):
            return ids, starts
    single = [ids_of(w, tokenizer) for w in words]
    lengths = np.array([len(ids) for ids in single], np.int64)
    return np.concatenate([np.zeros(0, np.int64), *single]), np.cumsum(lengths) - lengths


def spelled(counts: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add each distinct word's subword ids, and the first of them."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, starts = ids_of_all([bytes(w) for w in batch["word"]], tokenizer_path)
            ids, ends = ids.astype(np.int32), [*starts[1:].tolist(), len(ids)]
            yield batch.assign(first=ids[starts], ids=[ids[a:b] for a, b in zip(starts.tolist(), ends)])

    return counts.where("word <> X''").mapInPandas(encode, "word binary, c long, first int, ids array<int>")


def priced(spark: SparkSession, words: DataFrame, size: int) -> DataFrame:
    """(word, c, first, chance): each word's probability, given its first subword id.

    It follows from the word's count.  What the counts give up goes to all spellings: one id after
    another, by how many distinct words have the pair.  What the pairs of an id give up goes to all
    ids, by the number of different ids they follow.  -1 ends a word.
    """
    steps = words.select("word", "c", F.explode(F.expr(
        "transform(ids, (x, i) -> struct(x AS before, coalesce(get(ids, i + 1), -1) AS after))")).alias("step")).select("word", "c", "step.*")
    pairs = saved(spark, steps.where("c > 0").groupBy("before", "after").count(), "spelling-pairs")
    before = pairs.groupBy("before").agg(F.sum("count").alias("total"), F.count("*").alias("kinds"))
    after = pairs.groupBy("after").agg(F.count("*").alias("follows"))
    alone = (F.coalesce("follows", F.lit(0)) + 0.01) / (pairs.count() + 0.01 * (size + 1))
    seen = F.greatest(F.coalesce("count", F.lit(0)) - PAIR_DISCOUNT, F.lit(0)) + PAIR_DISCOUNT * F.col("kinds") * alone
    chance = F.coalesce(seen / F.col("total"), alone)
    joined = steps.join(pairs, ["before", "after"], "left").join(F.broadcast(before), "before", "left").join(F.broadcast(after), "after", "left")
    spelling = joined.groupBy("word").agg(F.exp(F.sum(F.log(chance))).alias("spelling"))
    firsts = words.groupBy("first").agg(F.sum("c").alias("total"), F.count_if(F.col("c") > 0).alias("kinds"))
    # absolute discounting; half a kind more keeps an id that begins no training word from having no mass
    given = F.greatest(F.col("c") - DISCOUNT, F.lit(0)) + DISCOUNT * (F.col("kinds") + 0.5) * F.col("spelling")
    return words.join(spelling, "word").join(F.broadcast(firsts), "first").select(
        "word", "c", "first", F.greatest(given / (F.col("total") + 0.5 * DISCOUNT), F.lit(1e-300)).alias("chance"))


def drawn(weight: np.ndarray, times: np.ndarray) -> np.ndarray:
    """log10 of weight * (weight + 1) * ... with ``times`` factors."""

    def log_gamma(x: np.ndarray) -> np.ndarray:  # Stirling's series, eight places further on
        y = x + 8
        return (y - 0.5) * np.log(y) - y + 1 / (12 * y) - 1 / (360 * y**3) - sum(np.log(x + i) for i in range(8))

    found, more = np.log10(weight), times > 1
    found[more] = (log_gamma(weight[more] + times[more]) - log_gamma(weight[more])) / np.log(10)
    return found


class Reader:
    """Turns texts into the ids that the attention model reads, each word's first, and counts their words."""

    def __init__(self, held: pd.DataFrame, tokenizer_path: str):
        self.code = {bytes(w): i for i, w in enumerate(held["word"])}
        self.first = np.append(held["first"].to_numpy(np.int64), 0)
        self.c = held["c"].to_numpy(np.float64)
        self.chance = held["chance"].to_numpy(np.float64)
        self.path = tokenizer_path
        self.firsts: dict[bytes, int] = {}

    def firsts_of(self, words: list[bytes]) -> list[int]:
        if len(self.firsts) >= REMEMBERED:
            self.firsts = {}
        new = [w for w in dict.fromkeys(words) if w not in self.firsts]
        ids, starts = ids_of_all(new, self.path)
        self.firsts.update(zip(new, ids[starts].tolist()))
        return [self.firsts[w] for w in words]

    def read(self, texts: list[str]) -> pd.DataFrame:
        """Per text: ids, what the held words add to the scores, and how often it has each other word.

        A text draws each word from its own words with the same first id or from the corpus; the
        more of them it had, the rather from its own.  The order of the draws doesn't matter.
        """
        codes, lengths, rare, others = [], [], [], []
        for text in texts:
            own: list[bytes] = []
            n = 0
            for words in word_parts(text):
                found = np.fromiter(map(self.code.get, words, repeat(-1)), np.int64, len(words))
                own += [words[i] for i in np.flatnonzero(found < 0).tolist()]
                codes.append(found)
                n += len(words)
            lengths.append(n)
            rare += own
            others.append(Counter(own))
        code, lengths = np.concatenate([np.zeros(0, np.int64), *codes]), np.array(lengths, np.int64)
        ids, known, text = self.first[code], code >= 0, np.repeat(np.arange(len(texts)), lengths)
        if rare:
            ids[~known] = self.firsts_of(rare)

        def counted(values: np.ndarray, texts_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            size = int(values.max(initial=0)) + 1
            small = np.int32 if len(texts) * size < 1 << 31 else np.int64  # half as wide, they sort faster
            pairs, times = np.unique((texts_of * size + values).astype(small), return_counts=True)
            return pairs // size, pairs % size, times

        total = lambda of, weights: np.bincount(of, weights, len(texts))
        of, held, times = counted(code[known], text[known])
        of_id, _, same = counted(ids, text)
        return pd.DataFrame({
            "n_tokens": lengths + 1, "n_known": total(of, times * (self.c[held] > 0)).astype(np.int64), "base": total(of, times * np.log10(self.c[held] + 0.1)),
            "inner": total(of, drawn(RECALL * self.chance[held], times)) - total(of_id, drawn(np.full(len(same), float(RECALL)), same)),
            "units": np.split(ids.astype(np.int32), np.cumsum(lengths)[:-1]), "others": [list(o) for o in others], "times": [list(o.values()) for o in others]})


READ = "n_tokens long, n_known long, base double, inner double, units array<int>, others array<binary>, times array<long>"


def following(texts: DataFrame, size: int, end: int) -> DataFrame:
    """(before, after, n): how often one id follows another in all ``texts``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = np.concatenate([np.append(u, end) for u in batch["units"]] or [np.zeros(0)]).astype(np.int64)
            pairs, n = np.unique(np.append(end, ids[:-1])[: len(ids)] * size + ids, return_counts=True)
            yield pd.DataFrame({"before": pairs // size, "after": pairs % size, "n": n})

    return texts.select("units").mapInPandas(count, "before int, after int, n long").groupBy("before", "after").agg(F.sum("n").alias("n"))


def learned(spark: SparkSession, texts: DataFrame, counts: np.ndarray, end: int) -> attention.Model:
    """The attention model of all ``texts`` (doc_id, units).

    It starts from some of them.  From there each task learns once from every id of its texts, and
    the results are averaged by the number of ids.
    """
    size = len(counts)
    pairs = saved(spark, following(texts, size, end), "following-ids")
    often = attention.frequent_ids(counts)
    near = pairs.where(F.col("before").isin(often.tolist())).toPandas()
    place = np.zeros(size, np.int64)
    place[often] = np.arange(len(often))
    seen = np.zeros((size, attention.CONTEXTS), np.float32)
    seen[near["after"], place[near["before"]]] = near["n"]
    kind = attention.classes_of(seen)
    slot = attention.slots_of(counts, kind)
    groups = spark.createDataFrame(pd.DataFrame({"id": np.arange(size), "slot": slot, "kind": kind}))
    sums = pairs.join(F.broadcast(groups.select(F.col("id").alias("before"), "slot")), "before").join(
        F.broadcast(groups.select(F.col("id").alias("after"), "kind")), "after").groupBy("slot", "kind").agg(F.sum("n").alias("n")).toPandas()
    follows = np.zeros((attention.SLOTS, attention.CLASSES))
    follows[sums["slot"].to_numpy(np.int64), sums["kind"].to_numpy(np.int64)] = sums["n"]
    known = attention.tables(counts, kind, slot, follows)

    picked = texts.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(START)
    sample = texts.join(F.broadcast(picked), "doc_id").orderBy("doc_id", "units")
    start = attention.begun(known, [np.array(r.units, np.int64) for r in sample.select("units").toLocalIterator()], end)
    sent = spark.sparkContext.broadcast((known, start))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        learner, n = attention.Learner(*sent.value), 0
        for batch in batches:
            if len(batch):
                n += learner.read(list(batch["units"]), end, RATE, TOGETHER)
        if n:
            values = attention.flat(learner.p).astype(np.float64)
            yield pd.DataFrame({"values": [values * n], "n": [n]})

    parts = texts.select("units").mapInPandas(learn, "values array<double>, n long")
    sums = parts.select(F.posexplode("values").alias("place", "value"), "n").groupBy("place").agg(
        (F.sum("value") / F.sum("n")).alias("value")).toPandas().sort_values("place")
    return attention.model(known, attention.unflat(sums["value"].to_numpy()) if len(sums) else start)


def score_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str, held: int = HELD) -> DataFrame:
    """Score every text of ``docs`` under a language model learned from nine tenths of them.

    Documents whose CRC-32 of the id is divisible by ten are held out.  Texts are lower-cased in
    A-Z and read as words and one end.  The model gives a word the probability of its first id,
    by causal self-attention over the ids before, times that of the word given this id, from its
    count in the training documents, its spelling and the text's own words.  All parts are learned
    from all training documents.  ``held`` words are looked up in memory, the others joined; that
    doesn't change their scores.

    Returns doc_id, held_out, n_tokens (words and end), n_known (those seen in training),
    train_tokens, base_score (smoothed word frequencies) and score, both as log10 probabilities
    of the text.  A null or empty text is its end alone; a null id counts as the empty id.
    Repeated rows are scored and counted as often as they occur.
    """
    ship_package(spark)
    tokenizer = loaded(ByteTokenizer, tokenizer_path).tokenizer
    size, end = tokenizer.get_vocab_size(), tokenizer.get_vocab_size() - 1
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    docs = docs.select(F.col("doc_id").cast("string").alias("doc_id"), held_out.alias("held_out"), text_or_empty().alias("text"))

    counted = saved(spark, word_counts(docs), "word-counts")
    known, seen, ends = counted.agg(
        F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0), F.coalesce(F.sum(F.when(F.expr("word = X''"), F.col("c"))), F.lit(0))).first()
    words = saved(spark, priced(spark, saved(spark, spelled(counted, tokenizer_path), "spelled-words"), size), "words")
    top = saved(spark, words.where("c > 1").orderBy(F.desc("c"), "word").limit(held), "held-words").toPandas()
    counts = np.zeros(size)
    for row in words.groupBy("first").agg(F.sum("c").alias("c")).collect():
        counts[row["first"]] = row.c
    counts[end] = ends
    reader = spark.sparkContext.broadcast(Reader(top, tokenizer_path))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in (batch[i : i + 200] for i in range(0, len(batch), 200)):
                found = reader.value.read(part["text"].tolist())
                yield pd.concat([part[["doc_id", "held_out"]].reset_index(drop=True), found], axis=1)

    texts = saved(spark, docs.mapInPandas(read, f"doc_id string, held_out boolean, {READ}").withColumn("row", F.monotonically_increasing_id()), "read-texts")
    model = spark.sparkContext.broadcast(learned(spark, texts.where("NOT held_out").select("doc_id", "units"), counts, end))

    @F.pandas_udf("double")
    def attended(units: pd.Series) -> pd.Series:
        parts = [attention.log_probabilities(model.value, list(units[i : i + 200]), end) for i in range(0, len(units), 200)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    @F.pandas_udf("double")
    def recalled(chance: pd.Series, times: pd.Series) -> pd.Series:
        return pd.Series(drawn(RECALL * chance.to_numpy(), times.to_numpy()))

    others = texts.select("row", F.explode(F.arrays_zip("others", "times")).alias("said")).select(
        "row", F.col("said.others").alias("word"), "said.times").join(words, "word").select(
        "row", "c", "times", recalled("chance", "times").alias("inner")).groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.col("c") + 0.1)).alias("other_base"), F.sum("inner").alias("other_inner"),
        F.sum(F.when(F.col("c") > 0, F.col("times")).otherwise(0)).alias("other_known"))
    floor = known + 0.1 * (seen + 1)
    add = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    scored = texts.select("row", "doc_id", "held_out", "n_tokens", "n_known", "base", "inner", attended("units").alias("attended"))
    return scored.join(others, "row", "left").select(
        F.col("doc_id").cast("long").alias("doc_id"), "held_out", "n_tokens",
        (add("n_known", "other_known") + int(ends > 0)).alias("n_known"), F.lit(int(known)).cast("long").alias("train_tokens"),
        (add("base", "other_base") + float(np.log10(ends + 0.1)) - F.col("n_tokens") * float(np.log10(floor))).alias("base_score"),
        (add("inner", "other_inner") + F.col("attended")).alias("score"))


def document_scores(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Scores of the table documents; ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return score_documents(spark, read_table(spark, sf_dir, "documents"), path)
