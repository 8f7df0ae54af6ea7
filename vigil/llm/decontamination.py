"""Benchmark passages inside training documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.tables import bound, saved, text_or_empty
from vigil.sources.tables import read_table

SHINGLE = 5
CONTAINMENT = 0.8
#: Rows of benchmark signatures (32 bytes each) that are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def words(text: Column) -> Column:
    """Lower-case words: runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def run_hashes(text: Column, sizes: Sequence[int]) -> Column:
    """Distinct hashes of all runs of as many words as each of ``sizes`` says; a text with fewer words has none."""

    def runs(h: Column, size: int) -> Column:
        each = F.transform(F.slice(h, 1, F.greatest(F.size(h) - (size - 1), F.lit(0))), lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, size))))
        return F.when(F.size(h) >= size, each).otherwise(F.lit([]).cast("array<bigint>"))

    hashes = F.transform(words(text), lambda w: F.xxhash64(w))
    return F.array_distinct(bound(hashes, lambda h: F.concat(*(runs(h, size) for size in sizes))))


def item_signatures(items: DataFrame, containment: float) -> DataFrame:
    """(item_id, size, hash): the rarest shingle hashes of each benchmark item, as many as its size needs.

    Items are partitioned by size: of n shingles a document may lack at most (1 - containment) n,
    so one more than that makes sure that a containing document has at least one of them.  Rare
    are shingles that few items hold, so a phrase that many items share is looked up for none of
    them that has enough others.  ``size`` is the number of words in a shingle: five, or all of a shorter item.
    """
    n_words = F.size(words(text_or_empty()))
    by_size = F.coalesce(*(F.when(n_words == n, run_hashes(text_or_empty(), [n])) for n in range(1, SHINGLE)), run_hashes(text_or_empty(), [SHINGLE]))
    hashed = items.select("item_id", F.xxhash64(text_or_empty()).alias("version"), F.least(n_words, F.lit(SHINGLE)).alias("size"), F.explode(by_size).alias("hash")).distinct()
    shared = hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("holders"))
    ranked = hashed.join(shared, "hash").groupBy("item_id", "version", "size").agg(F.array_sort(F.collect_list(F.struct("holders", "hash"))).alias("hashes"))
    # the small constant keeps rounding from cutting a signature short
    missing = F.floor((1 - containment) * F.size("hashes") + 1e-6).cast("int")
    return ranked.select("item_id", "size", F.explode(F.slice("hashes", 1, missing + 1)["hash"]).alias("hash")).distinct()


def contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Return (doc_id, item_id, containment) for each benchmark item that a document holds.

    An item is held if at least ``containment`` of its distinct five-word shingles stand in the
    document.  Candidates come from the items' signatures, looked up among all shingles of the
    documents; each is then verified on the words themselves.  Case and punctuation don't count.
    An item of one to four words is one shingle, looked up among the documents' runs of as many
    words.  An item or document without words matches nothing.  Repeated documents or items give one row per pair of ids.
    """
    signatures = saved(spark, item_signatures(items, containment), "signatures")
    rows = {r["size"]: r["count"] for r in signatures.groupBy("size").count().collect()}  # five sizes at most
    if sum(rows.values()) <= BROADCAST_ROWS:
        signatures = F.broadcast(signatures)
    hashed = docs.select("doc_id", F.explode(run_hashes(text_or_empty(), sorted(rows) or [SHINGLE])).alias("hash"))
    pairs = saved(spark, hashed.join(signatures, "hash").select("doc_id", "item_id").distinct(), "candidates")
    spaced = F.concat(F.lit(" "), F.array_join(words(text_or_empty()), " "), F.lit(" "))
    of_item = items.select("item_id", words(text_or_empty()).alias("words")).withColumn("shingles", _word_runs(F.col("words")))
    held = pairs.join(docs.select("doc_id", spaced.alias("document")), "doc_id").join(of_item.select("item_id", "shingles"), "item_id")
    # the document is bound once; each shingle is searched in it between spaces
    hits = bound(F.col("document"), lambda d: F.size(F.filter("shingles", lambda s: F.contains(d, F.concat(F.lit(" "), s, F.lit(" "))))))
    scored = held.select("doc_id", "item_id", (hits / F.size("shingles")).alias("containment"))
    return scored.where(F.col("containment") >= containment).groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def _word_runs(found: Column, size: int = SHINGLE) -> Column:
    """The distinct runs of ``size`` words as text; a shorter text is one run."""
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size(found) - (size - 1), F.lit(1))), lambda i: F.array_join(F.slice(found, i, size), " "))
    return F.array_distinct(runs)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents of the table documents that hold items of the table benchmark."""
    return contaminated(spark, read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
