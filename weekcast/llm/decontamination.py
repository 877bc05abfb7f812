"""Finding benchmark items inside documents.

Only places where a document shares a word sequence with an item can hold the
item, so item-sized windows are laid there. Each window and each item gets a
SimHash fingerprint. A fingerprint within ``RADIUS`` bits of another agrees
with it on at least one of ``RADIUS + 1`` blocks, so a join on blocks finds
all of them, and the exact weighted similarity decides. All of it is made of
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.tables import SPACE, in_steps, let, stored, table, texts

#: Words in a sequence.
WIDTH = 5
#: Least similarity of a window and an item.
SIMILAR = 0.8
#: Bits of 64 in which fingerprints may differ: at the least similarity they differ in 10 on average, with a deviation of 3.
RADIUS = 20
#: Sequences of all items up to which they are broadcast, 24 bytes each; beyond that both sides are shuffled.
BROADCAST_ROWS = 1_000_000


def _sequences(text: Column) -> Column:
    """Hashes of the runs of ``WIDTH`` words of a text, in order."""
    words = F.transform(F.filter(F.split(F.lower(text), f"{SPACE}+"), lambda x: x != ""), lambda x: F.xxhash64(x))
    none = F.array().cast("array<long>")

    def runs(own: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(own) - WIDTH)
        run = F.transform(places, lambda i: F.xxhash64(*[F.get(own, i + k) for k in range(WIDTH)]))
        return F.when(F.size(own) >= WIDTH, run).otherwise(none)

    return let(words, runs)


def _fingerprint(runs: Column) -> Column:
    """SimHash: each bit is what most sequences have there; repeated ones weigh more."""

    def majority(own: Column, place: int) -> Column:
        ones = F.aggregate(own, F.lit(0), lambda n, x: n + F.getbit(x, F.lit(place)).cast("int"))
        return F.when(ones * 2 > F.size(own), F.lit(1 << place if place < 63 else -(1 << 63)).cast("long")).otherwise(F.lit(0).cast("long"))

    return let(runs, lambda own: F.aggregate(F.array(*[majority(own, i) for i in range(64)]), F.lit(0).cast("long"), lambda x, y: x.bitwiseOR(y)))


def _blocks(fingerprint: Column) -> Column:
    """The fingerprint cut into ``RADIUS + 1`` blocks, each with its number."""
    cuts = [round(i * 64 / (RADIUS + 1)) for i in range(RADIUS + 2)]
    parts = [F.shiftrightunsigned(F.shiftleft(fingerprint, 64 - b), 64 - b + a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return F.array(*[F.xxhash64(F.lit(i), part) for i, part in enumerate(parts)])


def weighted_similarity(left: Column, right: Column) -> Column:
    """Shared over all sequences of two lists, each as often as it occurs."""

    def times(runs: Column, run: Column) -> Column:
        return F.size(F.filter(runs, lambda x: x == run))

    shared = F.aggregate(F.array_distinct(left), F.lit(0), lambda n, x: n + F.least(times(left, x), times(right, x)))
    return shared / (F.size(left) + F.size(right) - shared)


@in_steps
def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Items that documents contain: ``doc_id``, ``item_id``, ``start`` (word), ``similarity``.

    One row per document and item, for the best window of the item's length
    whose five-word sequences are at least 0.8 like the item's. Case and white
    space don't matter. Items under five words and null or empty texts match
    nothing; rows without id are left out; repeated rows count once. An empty
    table on either side gives an empty result.
    """
    items = texts(benchmark, "item_id").select(F.col("doc_id").alias("item_id"), _sequences(F.col("text")).alias("item_runs"))
    items = stored(items.where("item_id IS NOT NULL AND size(item_runs) > 0").distinct(), "items")
    places = items.select(F.size("item_runs").alias("length"), F.posexplode("item_runs").alias("offset", "run")).distinct()
    if places.count() <= BROADCAST_ROWS:
        places = F.broadcast(places)
    docs = texts(docs).where("doc_id IS NOT NULL").select("doc_id", _sequences(F.col("text")).alias("runs"))
    start = F.greatest(F.lit(0), F.col("at") - F.col("offset"))
    shared = docs.select("doc_id", F.posexplode("runs").alias("at", "run")).join(places, "run")
    windows = stored(shared.select("doc_id", start.alias("start"), "length").distinct(), "windows")
    own = F.slice("runs", F.col("start") + 1, F.col("length"))
    windows = docs.join(windows, "doc_id").select("doc_id", "start", "length", own.alias("runs"))
    windows = stored(windows.where("size(runs) > 0").withColumn("print", _fingerprint(F.col("runs"))), "fingerprints")
    prints = items.select("item_id", "item_runs", F.size("item_runs").alias("length"), _fingerprint(F.col("item_runs")).alias("item_print"))
    blocks = prints.select("item_id", "length", "item_print", F.explode(_blocks(F.col("item_print"))).alias("block"))
    near = (
        windows.select("doc_id", "start", "length", "print", F.explode(_blocks(F.col("print"))).alias("block"))
        .join(blocks, ["length", "block"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select("doc_id", "start", "length", "item_id")
        .distinct()
    )
    compared = near.join(windows, ["doc_id", "start", "length"]).join(items, "item_id")
    found = compared.select("doc_id", "item_id", "start", weighted_similarity(F.col("runs"), F.col("item_runs")).alias("similarity"))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start")))
    return (
        found.where(F.col("similarity") >= SIMILAR)
        .groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", (-F.col("best.start")).alias("start"), "best.similarity")
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
