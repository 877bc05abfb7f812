"""Exact Jaccard self-join of documents on word n-grams, as a metric-space join.

Jaccard distance is a metric, so a join within a small radius can be cut up by
pivots: every document belongs to its nearest pivot, and one near a border is
replicated to each region that could hold a partner. Unrelated texts all lie
at distance 1 of any pivot, where pivots tell nothing apart. The first cut
therefore compares slices of the sets: sets that differ in at most ``k``
n-grams agree on all but ``k`` slices of the hash range, so they agree on one
of the ``k + 1`` rarest slices of each. Documents that meet in such a slice,
directly or in chains, form a coarse region; a passage that many texts quote
is common, so it chains them only where it makes up much of them. Regions too
large for one task are cut by pivots again and again, and inside a task pivots
go on excluding pairs by the triangle inequality.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.components import connected
from weekcast.llm.tables import in_steps, let, small, stored, table, texts
from weekcast.llm.word_hashes import WordHasher, mix, sequences

#: N-grams that one task compares at once, 8 bytes each.
TASK_NGRAMS = 3_000_000
#: Pivots of a region that is cut, on average.
PIVOTS = 12
#: Cuts of a large region before its documents are compared block by block.
CUTS = 3
#: Ratio of the largest to the smallest set size in a size band.
BAND = 1.5
#: Slices with n-grams that a set should have, as a multiple of those in which linked sets may differ.
FILLED = 1.6
#: The lowest bits of a slice's key name its size band; the highest of them marks single n-grams.
BAND_BITS = 7

SKETCHES = "doc_id long, n_shingles long, set_key binary, slices array<struct<slice:long,needed:int>>"


def _sets(texts: pa.Array, width: int, lower: bool) -> Iterator[tuple[int, np.ndarray]]:
    """Position of each text and its distinct n-grams in order; a text with fewer words has one, of all of them."""
    for first, words, at in WordHasher(lower).blocks(texts):
        grams = sequences(words, width)
        for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True), first):
            if b - a >= width:
                yield i, np.unique(grams[a : b - width + 1])
            else:
                yield i, sequences(words[a:b], b - a) + np.uint64(b - a) if b > a else words[:0]


@cache
def _slices(band: int, percent: int) -> tuple[int, int]:
    """Most n-grams in which two linked sets of a band differ, and slices of which ``FILLED`` times as many have n-grams, as a rule."""
    largest = math.ceil(BAND ** (band + 1))
    differ, smallest = largest * (100 - percent) // percent, BAND**band
    count = differ + 1
    while count < 4 * differ and count * (1 - math.exp(-smallest / count)) < FILLED * (differ + 1) + math.sqrt(differ):
        count += 1
    return differ, count


def _slice_keys(grams: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a sorted set, and for each how many more keys of its band are needed than there are, usually a negative number.

    Two linked sets share the size band of the smaller one. There they differ
    in at most ``differ`` slices, so whatever the order of all keys, they have
    one in common among the first ``differ + 1`` of each. Of two sets with
    fewer filled slices, the lowest n-grams must overlap.
    """
    n, out = len(grams), []
    mixed = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams ^ np.uint64(0xA5A5)))])
    lowest, own = (int(math.log(x) / math.log(BAND) + 1e-9) for x in (-(-n * percent // 100), n))

    def add(keys: np.ndarray, code: int, needed: int) -> None:
        out.append((mix(keys) >> np.uint64(BAND_BITS) << np.uint64(BAND_BITS) | np.uint64(code), np.full(len(keys), needed, np.int32)))

    for band in range(lowest, own + 1):
        differ, count = _slices(band, percent)
        cuts = (np.arange(1, count, dtype=np.float64) * (2.0**64 / count)).astype(np.uint64)
        ends = np.concatenate([[0], np.searchsorted(grams, cuts), [n]])
        filled = np.flatnonzero(ends[1:] > ends[:-1])
        salt = np.uint64(band << 40)
        add((mixed[ends[filled + 1]] - mixed[ends[filled]]) ^ mix(filled.astype(np.uint64) + salt), band, differ + 1 - len(filled))
        if len(filled) <= differ:
            add(grams[: n - -(-n * percent // 100) + 1] ^ mix(np.full(1, ~salt)), band | 1 << BAND_BITS - 1, 0)
    return np.concatenate([keys for keys, _ in out]), np.concatenate([needed for _, needed in out])


def _sketches(width: int, percent: int, lower: bool):
    nothing = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, whole, keys = [], [], []
            for _, grams in _sets(batch.column(1), width, lower):
                sizes.append(len(grams))
                whole.append(np.concatenate([mix(grams), mix(grams ^ np.uint64(3))]).reshape(2, -1).sum(1).tobytes() if len(grams) else None)
                keys.append(_slice_keys(grams, percent) if len(grams) else nothing)
            ends = np.cumsum([0, *(len(x) for x, _ in keys)]).astype(np.int32)
            flat, needed = map(np.concatenate, zip(*keys, nothing, strict=True))
            slices = pa.StructArray.from_arrays([pa.array(flat.view(np.int64)), pa.array(needed)], ["slice", "needed"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(whole, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), slices)],
                ["doc_id", "n_shingles", "set_key", "slices"],
            )

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of slices that several documents have, with their number; rows arrive sorted by slice.

    The first and the last slice of a task may go on in others: their rows all
    pass, marked ``edge``.
    """
    held, started = None, False

    def counted(rows: list[np.ndarray], first: bool, last: bool) -> pa.RecordBatch:
        cuts = np.flatnonzero(np.concatenate([[True], rows[0][1:] != rows[0][:-1]]))
        sizes = np.diff(cuts, append=len(rows[0]))
        edge = np.zeros(len(cuts), bool)
        edge[0] |= first
        edge[-1] |= last
        keep = np.repeat((sizes > 1) | edge, sizes)
        columns = [*rows, np.repeat(sizes, sizes), np.repeat(edge, sizes)]
        return pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in columns], ["slice", "doc_id", "needed", "times", "edge"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [x.to_numpy() for x in batch.columns]
        held = rows if held is None else [np.concatenate(x) for x in zip(held, rows, strict=True)]
        cut = int(np.searchsorted(held[0], held[0][-1]))  # the last slice may go on in the next batch
        if cut:
            yield counted([x[:cut] for x in held], not started, False)
            held, started = [x[cut:] for x in held], True
    if held is not None:
        yield counted(held, not started, True)


def _rarest(slices: DataFrame, parts: int) -> DataFrame:
    """``(slice, doc_id)`` of the slices in which documents look for partners: of each size band as many as needed, the rarest first."""
    # Ranges over slice and document cut the rows of a very common slice too.
    ordered = slices.repartitionByRange(parts, "slice", "doc_id").sortWithinPartitions("slice", "doc_id")
    met = stored(ordered.mapInArrow(_shared, "slice long, doc_id long, needed int, times long, edge boolean"), "shared")
    edges = met.where("edge").groupBy("slice").agg(F.count("*").alias("all"))  # two rows per task at most
    met = met.join(F.broadcast(edges), "slice", "left").withColumn("times", F.coalesce("all", "times")).where("times > 1")
    band = F.col("slice").bitwiseAND((1 << BAND_BITS) - 1).alias("band")
    own = met.groupBy("doc_id", band, "needed").agg(F.sort_array(F.collect_list(F.struct("times", "slice")))["slice"].alias("own"))
    # Slices that no other document has are the rarest of all and need no row.
    return own.select(F.explode(F.slice("own", F.lit(1), F.greatest(F.lit(0), F.size("own") + F.col("needed")))).alias("slice"), "doc_id")


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between successive documents of a slice; the ends of the sorted rows link to those of other tasks."""
    last = np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, doc = (np.concatenate([x, y.to_numpy()]) for x, y in zip(last, batch.columns, strict=True))
        first = first or (int(key[0]), int(doc[0]))
        same = np.flatnonzero(key[1:] == key[:-1])
        yield pa.RecordBatch.from_pydict({"a": doc[same], "b": doc[same + 1], "edge": pa.nulls(len(same), pa.int64())})
        last = key[-1:], doc[-1:]
    if first:
        ends = [first, (int(last[0][0]), int(last[1][0]))]
        yield pa.RecordBatch.from_pydict({"a": [d for _, d in ends], "b": [d for _, d in ends], "edge": [k for k, _ in ends]})


def _coarse_regions(sketches: DataFrame) -> DataFrame:
    """``(doc_id, component)`` of the documents that meet another one in their rarest slices.

    Every such slice connects, as only documents that follow each other in a
    slice are seen to meet: the versions of a text that stand between two
    linked ones would hide how many slices those share.
    """
    parts = int(sketches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = sketches.select("doc_id", F.explode("slices").alias("own")).select("own.slice", "doc_id", "own.needed")
    slices = stored(_rarest(slices, parts), "rarest")
    ordered = slices.repartitionByRange(parts, "slice", "doc_id").sortWithinPartitions("slice", "doc_id")
    met = ordered.mapInArrow(_neighbours, "a long, b long, edge long").distinct()
    met = stored(met, "slices")
    ends = met.where("edge IS NOT NULL").groupBy("edge").agg(F.min("a").alias("a"), F.collect_set("a").alias("all"))
    across = ends.select("a", F.explode("all").alias("b"))  # two rows per task at most
    return connected(met.where("edge IS NULL").select("a", "b").unionByName(across))


def _ngrams(width: int, lower: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [grams for _, grams in _sets(batch.column(2), width, lower)]
            ends = pa.array(np.cumsum([0, *map(len, sets)]).astype(np.int32))
            flat = pa.array(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.ListArray.from_arrays(ends, flat)], ["region", "doc_id", "ngrams"])

    return run


def _regions_around_pivots(large: DataFrame, radius: float, depth: int) -> DataFrame:
    """The Voronoi regions that each document joins: its nearest pivot's, and any other that may hold a partner of it."""
    chosen = F.pmod(F.xxhash64("doc_id", F.lit(depth)), F.greatest(F.lit(1), (F.col("docs") / PIVOTS).cast("long"))) == 0
    pivots = large.where(chosen).groupBy("region").agg(F.collect_list(F.struct("doc_id", "ngrams")).alias("pivots"))

    def distance(pivot):
        shared = F.size(F.array_intersect("ngrams", pivot["ngrams"]))
        return F.struct((1 - shared / (F.size("ngrams") + F.size(pivot["ngrams"]) - shared)).alias("far"), pivot["doc_id"].alias("pivot"))

    def within(near):
        return F.filter(near, lambda x: x["far"] <= F.array_min(near)["far"] + 2 * radius + 1e-9)["pivot"]

    near = large.join(pivots, "region").select("region", "doc_id", F.size("ngrams").alias("own"), let(F.transform("pivots", distance), within).alias("near"))
    near = near.select(F.col("region").alias("parent"), "doc_id", "own", F.explode("near").alias("pivot"))
    return near.select("parent", F.xxhash64("parent", "pivot", F.lit(depth)).alias("region"), "doc_id", "own")


def _blocks(large: DataFrame) -> DataFrame:
    """Pairs of blocks of a region, so that any two documents meet in one of them."""
    count = F.ceil(F.col("weight") * 2 / TASK_NGRAMS).cast("long")
    own = F.pmod(F.xxhash64("doc_id"), count)
    pairs = large.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), count - 1)))
    return pairs.select(F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other")).alias("region"), "doc_id", "ngrams")


def region_links(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever is connected within one region.

    Documents take turns as pivot. A pair is skipped if both are connected
    already, if their sizes differ too much, or if their distances to an
    earlier pivot differ by more than the radius.
    """
    n, sizes, radius = len(ids), np.array([len(x) for x in sets]), 1 - percent / 100 + 1e-9
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    holders = np.repeat(np.arange(n), sizes)[np.argsort(codes, kind="stable")]  # documents by n-gram
    ends = np.cumsum(np.bincount(codes))
    group, pivots, links = np.arange(n), [], []
    for p in range(n - 1):
        open_ = (group != group[p]) & (np.minimum(sizes, sizes[p]) * 100 >= percent * np.maximum(sizes, sizes[p]))
        for far in pivots:
            open_ &= np.abs(far - far[p]) <= radius
        if not open_.any():
            continue
        own = codes[starts[p] : starts[p + 1]]
        counts = ends[own] - np.where(own > 0, ends[own - 1], 0)
        places = np.arange(counts.sum()) + np.repeat(ends[own] - np.cumsum(counts), counts)
        shared = np.bincount(holders[places], minlength=n)
        if len(pivots) < PIVOTS:
            pivots.append(1 - shared / (sizes + sizes[p] - shared))
        for x in np.flatnonzero(open_ & (100 * shared >= percent * (sizes + sizes[p] - shared))):
            if group[x] != group[p]:
                links.append((ids[p], ids[x]))
                group[group == group[x]] = group[p]
    return links


def _joined(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, ids, sets = None, [], []

        def found() -> pa.RecordBatch:
            links = region_links(ids, sets, percent) if len(ids) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

        for batch in batches:
            at, flat = batch.column(2).offsets.to_numpy(), batch.column(2).values.to_numpy()
            for i, (key, doc_id) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                if key != region:
                    if len(ids) > 1:
                        yield found()
                    region, ids, sets = key, [], []
                ids.append(doc_id)
                sets.append(flat[at[i] : at[i + 1]])
        yield found()

    return run


def _links(members: DataFrame, with_ngrams: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links within regions, however large the regions are.

    ``members`` has ``region``, ``doc_id`` and its region's ``weight`` (n-grams) and ``docs``.
    """
    radius, fits = 1 - percent / 100, F.col("weight") <= TASK_NGRAMS
    parts = [with_ngrams(members.where(fits))]
    weights = members.where(~fits).select("region", "weight", "docs").distinct()
    large = stored(with_ngrams(members.where(~fits)).join(weights, "region"), "large")
    for depth in range(CUTS):
        if large.isEmpty():
            break
        cut = stored(_regions_around_pivots(large, radius, depth), "cut")
        pieces = cut.groupBy("parent", "region").agg(F.sum("own").alias("weight"), F.count("*").alias("docs"))
        # Where the pieces together take over half the comparisons of the whole, pivots don't separate.
        work = pieces.groupBy(F.col("parent").alias("region")).agg(F.sum(F.col("weight") * F.col("weight")).alias("work"))
        judged = large.join(work, "region", "left").withColumn("whole", F.expr("work IS NULL OR work > 0.5 * weight * weight"))
        parts.append(_blocks(judged.where("whole")))
        split = judged.where("NOT whole").select(F.col("region").alias("parent"), "doc_id", "ngrams")
        split = split.join(cut.drop("own"), ["parent", "doc_id"]).join(pieces, ["parent", "region"]).drop("parent")
        parts.append(split.where(fits).select("region", "doc_id", "ngrams"))
        large = stored(split.where(~fits), "large")
    parts.append(_blocks(large))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.repartition("region").sortWithinPartitions("region").mapInArrow(_joined(percent), "a long, b long")


@in_steps
def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, lower: bool = True) -> DataFrame:
    """Per document ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Two documents link when at least ``percent`` per cent of the union of
    their sets of ``width``-word sequences is shared. Words are runs without
    white space, A-Z lower-cased if ``lower``. A text with fewer words is one
    sequence; a null text or one without words has none and links to nothing.
    Rows that repeat an id give one row each and count as linked. Rows without
    id are left out. An empty table gives an empty one. N-grams are compared
    by 64-bit hashes.
    """
    docs = texts(docs).where("doc_id IS NOT NULL")
    sketches = stored(docs.mapInArrow(_sketches(width, percent, lower), SKETCHES), "sketches")
    filled, empty = sketches.where("n_shingles > 0"), sketches.where("n_shingles = 0")
    first = filled.groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    distinct = stored(filled.select("doc_id", "n_shingles", "set_key").join(first, "set_key"), "sets")
    # Of equal sets the first stands for all, and a region with one set only has nothing to compare.
    later = distinct.where("doc_id != first_id").select("doc_id", "set_key")
    regions = _coarse_regions(filled.join(small(later), ["doc_id", "set_key"], "left_anti")).withColumnRenamed("component", "region")
    regions = stored(regions.join(distinct.where("doc_id = first_id").select("doc_id", "n_shingles"), "doc_id"), "regions")
    weights = regions.groupBy("region").agg(F.sum("n_shingles").alias("weight"), F.count("*").alias("docs")).where("docs > 1")
    members = stored(regions.join(weights, "region").select("region", "doc_id", "weight", "docs"), "members")

    def with_ngrams(chosen: DataFrame) -> DataFrame:
        own = docs.join(small(chosen.select("region", "doc_id")), "doc_id").select("region", "doc_id", "text")
        return own.mapInArrow(_ngrams(width, lower), "region long, doc_id long, ngrams array<long>")

    links = _links(members, with_ngrams, percent)
    linked = connected(links).select(F.col("doc_id").alias("first_id"), "component")
    return (
        distinct.join(linked, "first_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
        .unionByName(empty.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    )


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the rows whose near duplicates have a smaller ``doc_id``; all columns stay."""
    later = near_duplicates(docs, width, percent).where("doc_id != component_id").select("doc_id")
    return docs.join(small(later), "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return near_duplicates(table(spark, data_dir, "documents"), width=3, percent=90)
