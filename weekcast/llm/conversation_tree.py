"""The tree of shared beginnings of conversations.

Conversations are sorted by their turns, so that those with a common
beginning stand next to each other. With the number of leading turns that
each shares with the one before it (LCP), a beginning of ``d`` turns covers
the longest run of conversations around it whose LCPs are all ``d`` or more.
A sparse table of range minima finds both ends of that run by binary search,
for every beginning on its own. The sorted conversations lie in many
partitions; what a beginning counts in several of them is added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.tables import in_steps, small, stored
from weekcast.session import checkpoint_root

#: Turns of a partition of sorted conversations, on average.
PART_TURNS = 250_000
#: Conversation ids that are written into one piece of text.
PIECE_IDS = 50_000
#: Hexadecimal digits that stand for a turn.
DIGITS = 32

_NOTHING = hashlib.sha256(b"").hexdigest()
_COLUMNS = {
    "conv_id": "long", "depth": "long", "parent_conv_id": "long", "n_convs": "long", "n_children": "long", "n_leaves": "long",
    "saved_tokens": "long", "ends_sha256": "string", "owner": "int", "parent_owner": "int", "part": "int", "piece": "int", "ids": "string",
}
_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
_SCHEMA = pa.schema([(name, _TYPES[kind]) for name, kind in _COLUMNS.items()])
_KEY = ["owner", "depth"]


class RangeMin:
    """Minima of all runs of ``values`` whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels, width = [values], 1
        while 2 * width <= len(values):
            self.levels.append(np.minimum(self.levels[-1][:-width], self.levels[-1][width:]))
            width *= 2

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The smallest of ``values[first..last]``, for arrays of bounds."""
        out, level = np.empty(len(first), self.levels[0].dtype), np.frexp(last - first + 1)[1] - 1
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.levels[k][first[own]], self.levels[k][last[own] - (1 << k) + 1])
        return out

    def right(self, at: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """How far right of ``at`` all values stay at ``depth`` or more."""
        at = at.copy()
        for k in reversed(range(len(self.levels))):
            fits = at + (1 << k) < len(self.levels[0])
            fits[fits] = self.levels[k][at[fits] + 1] >= depth[fits]
            at[fits] += 1 << k
        return at

    def left(self, at: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The first position from which all values after it, up to ``at``, are ``depth`` or more."""
        at = at.copy()
        for k in reversed(range(len(self.levels))):
            fits = at - (1 << k) >= 0
            fits[fits] = self.levels[k][at[fits] - (1 << k) + 1] >= depth[fits]
            at[fits] -= 1 << k
        return at


class _Part:
    """The sorted conversations of one partition."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        batches = [batch for batch in batches if batch.num_rows]
        self.n = sum(batch.num_rows for batch in batches)
        if not self.n:
            return
        rows = pa.Table.from_batches(batches)
        self.number = rows["part"][0].as_py()
        self.ids = rows["conv_id"].to_numpy()
        self.paths = pc.cast(rows["path"], pa.large_string()).combine_chunks()
        if isinstance(self.paths, pa.ChunkedArray):
            self.paths = self.paths.chunk(0)
        ends = np.frombuffer(self.paths.buffers()[1], np.int64)[self.paths.offset : self.paths.offset + self.n + 1]
        turns = np.frombuffer(self.paths.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        self.start = (ends[:-1] - ends[0]) // DIGITS
        self.size = np.diff(ends) // DIGITS
        turns = np.ascontiguousarray(turns).view(np.uint64).reshape(-1, DIGITS // 8)
        words = pc.list_flatten(rows["words"]).to_numpy()
        self.words = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
        # Compare every turn with the one at the same place of the conversation before.
        common = np.minimum(self.size[1:], self.size[:-1])
        pair = np.repeat(np.arange(self.n - 1), common)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(common) - common, common)
        other = (turns[self.start[1:][pair] + place] != turns[self.start[:-1][pair] + place]).any(axis=1)
        np.minimum.at(common, pair[other], place[other])
        self.lcp = np.concatenate([[-1], common])


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = _Part(batches)
    if part.n:
        least = int(part.lcp[1:].min()) if part.n > 1 else 1 << 40
        yield pa.RecordBatch.from_pylist([
            {"part": part.number, "least": least, "first": part.paths[0].as_py(), "last": part.paths[part.n - 1].as_py()}
        ], pa.schema([("part", pa.int32()), ("least", pa.int64()), ("first", pa.string()), ("last", pa.string())]))


def _nodes(batches: Iterator[pa.RecordBatch], order: dict[int, int], shared: list[int], least: list[int]) -> Iterator[pa.RecordBatch]:
    """Every beginning that this partition knows of, with what it counts here.

    ``order`` numbers the partitions that hold conversations; ``shared`` has
    the LCP over the border before each and -1 at both ends, ``least`` the
    smallest LCP of each, the one over the border before it included. A
    beginning that goes on in another partition has an ``owner``, the partition
    that it starts in: there, only one of its depth can reach the last
    conversation.
    """
    part = _Part(batches)
    if not part.n:
        return
    here, lcp, size, start, n = order[part.number], part.lcp, part.size, part.start, part.n
    lcp[0], after = shared[order[part.number]], shared[order[part.number] + 1]
    ranges = RangeMin(lcp)

    # Beginnings, each at the first conversation here that has it.
    lowest = lcp + 1
    lowest[0] = 0
    count = size - lowest + 1
    offset = np.cumsum(count) - count
    at = np.repeat(np.arange(n), count)
    depth = np.arange(len(at)) - np.repeat(offset, count) + lowest[at]
    last = ranges.right(at, depth)
    carried = (at == 0) & (depth <= lcp[0])
    is_open = carried | ((last == n - 1) & (depth <= after))
    owner = np.full(len(at), here)
    if carried.any():
        before = np.full(int(carried.sum()), here - 1)
        owner[carried] = RangeMin(np.array(least)).left(before, depth[carried])

    # The parent is one turn shorter and may start further left.
    has_parent = depth > 0
    first = at.copy()
    first[has_parent] = ranges.left(at[has_parent], depth[has_parent] - 1)
    parent = np.where(has_parent, offset[first] + depth - 1 - lowest[first], 0)
    children = np.bincount(parent[has_parent & ~carried], minlength=len(at))

    # Words and leaves of whole runs, as differences of running sums.
    total = lambda values: np.concatenate([[0], np.cumsum(values)])
    words = lambda row, a, b: part.words[start[row] + b] - part.words[start[row] + a]
    rows = np.arange(n)
    all_words = total(words(rows, 0, size))
    new_words = total(words(rows, np.maximum(lcp, 0), size))
    leaves = total(np.append(lcp[1:], after) < size)
    members, above = last - at + 1, np.maximum(depth - 1, 0)
    told = all_words[last + 1] - all_words[at] - members * words(at, 0, above)
    own = np.where(carried, new_words[at + 1] - new_words[at], words(at, above, size[at]))
    kept = own + new_words[last + 1] - new_words[at + 1]
    smallest = RangeMin(part.ids).least(at, last)

    # Equal conversations follow each other by id. Ids of open ends travel as text.
    ends = np.full(len(at), _NOTHING, dtype=object)
    pieces = []
    fresh = np.append(True, (lcp[1:] < size[1:]) | (size[:-1] != size[1:]))
    groups = np.flatnonzero(fresh)
    for a, b in zip(groups.tolist(), np.append(groups[1:], n).tolist()):
        node = offset[a] + size[a] - lowest[a]
        ids = part.ids[a:b].tolist()
        if is_open[node]:
            for k in range(0, len(ids), PIECE_IDS):
                text = ",".join(map(str, ids[k : k + PIECE_IDS]))
                pieces.append({"owner": owner[node], "depth": size[a], "part": here, "piece": k // PIECE_IDS, "ids": text})
        else:
            ends[node] = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()

    open_parent = has_parent & is_open[parent] & ~carried
    columns = {
        "conv_id": smallest, "depth": depth, "parent_conv_id": pa.array(smallest[parent], mask=~has_parent | open_parent),
        "n_convs": members, "n_children": children, "n_leaves": leaves[last + 1] - leaves[at], "saved_tokens": told - kept,
        "ends_sha256": pa.array(ends, pa.string(), mask=is_open), "owner": pa.array(owner, pa.int32(), mask=~is_open),
        "parent_owner": pa.array(owner[parent], pa.int32(), mask=~open_parent),
    }
    empty = {name: pa.nulls(len(at), _SCHEMA.field(name).type) for name in ("part", "piece", "ids")}
    yield pa.table(columns | empty).cast(_SCHEMA).combine_chunks().to_batches()[0]
    if pieces:
        yield pa.RecordBatch.from_pylist(pieces, _SCHEMA)


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash per key of sorted pieces of text, read piece by piece."""
    schema = pa.schema([("owner", pa.int32()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
    key, digest = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if (row["owner"], row["depth"]) == key:
                digest.update(b",")
            else:
                done += [(*key, digest.hexdigest())] if key else []
                key, digest = (row["owner"], row["depth"]), hashlib.sha256()
            digest.update(row["ids"].encode())
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
    if key:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*key, digest.hexdigest())))], schema)


def _sorted_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation with its turns as one text of digests, sorted over all partitions."""
    said = F.sha2(F.concat(F.sha2(F.coalesce("role", F.lit("")), 256), F.coalesce("text", F.lit(""))), 256)
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.substring(said, 1, DIGITS).alias("digest"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    )
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(ids, allowMissingColumns=True)
    parts = max(turns.sparkSession.sparkContext.defaultParallelism, turns.count() // PART_TURNS + 1)
    own = F.filter(F.sort_array(F.collect_list(F.struct("turn", "digest", "words"))), lambda x: x["digest"].isNotNull())
    return (
        rows.groupBy("conv_id")
        .agg(own.alias("own"))
        .select("conv_id", F.array_join("own.digest", "").alias("path"), F.col("own.words").alias("words"))
        .repartitionByRange(parts, "path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
    )


@in_steps
def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of shared beginnings of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is a distinct sequence of first turns; its members are the
    conversations that start with it. Per node:

    * ``conv_id``, its smallest member, and ``depth``, its number of turns, name the node; ``parent_conv_id`` and ``depth - 1`` its parent;
    * ``n_convs`` members, ``n_children`` and ``n_leaves``, the nodes without children in its subtree;
    * ``saved_tokens``, the words that its subtree spares if each node is stored or computed once instead of once per member;
    * ``ends_sha256``, the hash of the ids of members that end here, ascending and joined by commas.

    The root, with no turns, has no parent. ``conversations`` may name further
    ids; those without turns are members of the root alone. Turns without
    number come first, turns of one number are ordered by a hash of role and
    text, repeated rows count as turns of their own, null roles and texts are
    empty, and rows without ``conv_id`` are left out. Without conversations
    there are no nodes.

    A conversation takes 36 bytes a turn in one row; only two of them per
    partition, those at its borders, reach the driver.
    """
    checkpoint_root(turns.sparkSession)
    # A checkpoint keeps partitions and their order, which a stored table does not.
    paths = _sorted_paths(turns, conversations).checkpoint().withColumn("part", F.spark_partition_id())
    borders = sorted(paths.mapInArrow(_borders, "part int, least long, first string, last string").collect())
    order = {row["part"]: i for i, row in enumerate(borders)}
    across = [len(commonprefix([a["last"], b["first"]])) // DIGITS for a, b in zip(borders, borders[1:])]
    shared = [-1, *across, -1]
    least = [min(row["least"], border) for row, border in zip(borders, shared)]

    schema = ", ".join(f"{name} {kind}" for name, kind in _COLUMNS.items())
    found = stored(paths.mapInArrow(lambda batches: _nodes(batches, order, shared, least), schema), "nodes")
    pieces = found.where("ids IS NOT NULL").select("owner", "depth", "part", "piece", "ids")
    hashes = pieces.repartition(*_KEY).sortWithinPartitions(*_KEY, "part", "piece").mapInArrow(_hashes, "owner int, depth long, ends_sha256 string")
    nodes = found.where("ids IS NULL").drop("part", "piece", "ids")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    spread = (
        nodes.where("owner IS NOT NULL")
        .groupBy(*_KEY)
        .agg(F.min("conv_id").alias("conv_id"), F.max("parent_owner").alias("parent_owner"), *sums)
        .join(hashes, _KEY, "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NOTHING)))
    )
    spread = stored(spread, "spread-nodes")
    parents = spread.select(F.col("owner").alias("parent_owner"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    result = nodes.where("owner IS NULL").unionByName(spread, allowMissingColumns=True)
    return result.join(small(parents), ["parent_owner", "depth"], "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
    )
