"""Token sequences of equal length, mixed from all sources in target proportions."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.subwords import ByteTokenizer, loaded
from vigil.llm.tables import saved, text_or_empty
from vigil.session import ship_package
from vigil.sources.tables import read_table

#: Tokens of a sequence, tokens that a source adds per turn, and the id that ends a document.
LENGTH, TURN, END = 2048, 256, 1
#: Tokens that one task packs.  Only a task's last sequence is padded: 0.2 % of all tokens on average.
TASK_TOKENS = 1 << 19
#: Rows (source, partition) of queue positions that are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 200_000


def tokenised(docs: DataFrame, tokenizer_path: str, end: int) -> DataFrame:
    """Every document's ids and its place in the queue that its source has within the partition."""
    dtype = "<u2" if loaded(ByteTokenizer, tokenizer_path).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, filled = loaded(ByteTokenizer, tokenizer_path), {}
        for batch in batches:
            found = {"doc_id": batch["doc_id"], "queue": batch["queue"], "part": TaskContext.get().partitionId()}
            ids = [np.append(tokenizer.encode(text), end).astype(dtype) for text in batch["text"]]
            starts = []
            for queue, n in zip(batch["queue"], map(len, ids)):
                starts.append(filled.get(queue, 0))
                filled[queue] = starts[-1] + n
            yield pd.DataFrame(found | {"queued": starts, "doc_tokens": [len(x) for x in ids], "ids": [x.tobytes() for x in ids]})

    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("queue"), text_or_empty().alias("text"))
    found = rows.mapInPandas(encode, "doc_id long, queue string, part int, queued long, doc_tokens long, ids binary")
    return found.withColumn("width", F.lit(int(dtype[-1])))


def queue_positions(tokens: DataFrame, weights: DataFrame | None) -> DataFrame:
    """(queue, part, before, pace): tokens of a source in earlier partitions, and its clock per token."""
    parts = tokens.groupBy("queue", "part").agg(F.sum("doc_tokens").alias("n"))
    everything = tokens.agg(F.sum("doc_tokens")).first()[0] or 0
    placed = parts.select(
        "queue", "part",
        F.expr("sum(n) OVER (PARTITION BY queue ORDER BY part) - n").alias("before"),
        (everything / F.expr("sum(n) OVER (PARTITION BY queue)")).alias("pace"))
    if weights is None:
        return placed
    total = weights.agg(F.sum("weight")).first()[0]
    given = weights.select(F.coalesce("source", F.lit("")).alias("queue"), (total / F.col("weight")).alias("given"))
    return placed.join(given, "queue", "left").select("queue", "part", "before", F.coalesce("given", "pace").alias("pace"))


def _lay_out(turns: pd.DataFrame, length: int) -> pd.DataFrame:
    """Lay the turns of one task end to end and cut them where a sequence is full."""
    turns = turns.sort_values(["clock", "queue", "doc_id", "start"], kind="stable")
    out, at, first = [], 0, int(turns["task"].iloc[0]) << 32
    for doc, start, total, width, data in zip(*(turns[c] for c in ("doc_id", "start", "doc_tokens", "width", "ids"))):
        ids, done = np.frombuffer(data, f"<u{width}").astype("<u4"), 0
        while done < len(ids):
            take = min(len(ids) - done, length - at % length)
            out.append((doc, start + done, take, total, first + at // length, at % length, ids[done : done + take].tobytes()))
            done, at = done + take, at + take
    return pd.DataFrame(out, columns=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack(
    spark: SparkSession, docs: DataFrame, tokenizer_path: str, weights: DataFrame | None = None,
    length: int = LENGTH, turn: int = TURN, end: int = END,
) -> DataFrame:
    """Pack all ``docs`` into sequences of ``length`` tokens by deficit round-robin over their sources.

    Every source is a queue of documents and adds up to ``turn`` tokens when it is served.  A
    source's clock runs on by its tokens divided by its target share, and the lowest clock is
    served next, so what a source is owed carries over from window to window.  The clock of a
    turn follows from its place in the queue alone; tasks therefore pack stretches of the clock
    independently, and debts carry across partitions as well.  Targets are each source's share of
    the tokens, or ``weights`` (source, weight > 0); a source that runs dry leaves its place to the others.

    Returns one row per piece: doc_id, start (the document's tokens before it), length, doc_tokens,
    sequence_id, offset in the sequence, and ids (binary, little-endian unsigned 32-bit).  Each
    document ends with the id ``end``; a null or empty text is that id alone.  A null source is
    the queue of the empty name.  Repeated rows are packed as often as they occur.
    """
    ship_package(spark)
    tokens = saved(spark, tokenised(docs, tokenizer_path, end), "tokens")
    queues = saved(spark, queue_positions(tokens, weights), "queues")
    if queues.count() <= BROADCAST_ROWS:
        queues = F.broadcast(queues)
    cut = F.transform(F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(turn).cast("long")), lambda at: F.struct(
        at.alias("start"), F.substring("ids", (at * F.col("width") + 1).cast("int"), turn * F.col("width")).alias("ids")))
    turns = tokens.join(queues, ["queue", "part"]).select(
        "doc_id", "queue", "doc_tokens", "width", (F.col("before") + F.col("queued")).alias("ahead"), "pace", F.explode(cut).alias("turn"))
    clocked = turns.select("doc_id", "queue", "doc_tokens", "width", "turn.*", ((F.col("ahead") + F.col("turn.start")) * F.col("pace")).alias("clock"))
    tasks = clocked.withColumn("task", F.floor(F.col("clock") / TASK_TOKENS)).groupBy("task")
    return tasks.applyInPandas(
        lambda rows: _lay_out(rows, length),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The table documents in sequences of 2048 tokens, ids as their CRC-32; ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack(spark, read_table(spark, sf_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
