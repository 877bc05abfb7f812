"""Removal of word sequences that an earlier document has already.

Every run of ``width`` words is an edge of a De Bruijn graph, from its first
to its last ``width - 1`` words. Tasks exchange edges in packed form, by
ranges of their hash: about ten bytes an edge, and one entry per task for an
edge however many of its documents hold it. Edges with an earlier source
document come back as rows of their coordinates; consecutive ones are compacted
to paths when they are joined to their document, and the words on them go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.tables import stored, table, texts
from weekcast.llm.word_hashes import WordHasher, sequences

#: Edges that a task sorts at once.
HELD = 1_000_000
#: Characters of text per range of hashes, which one task compares.
RANGE_CHARS = 6_000_000


def _pack(hashes: np.ndarray) -> bytes:
    """Sorted hashes as differences, like bytes side by side: their high bytes are zeros and compress away."""
    return np.diff(hashes, prepend=hashes[:1] * 0).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def _later(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Of edges sorted by hash, those whose hash also occurs in a smaller document."""
    cuts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    first = np.minimum.reduceat(docs, cuts)
    return docs > np.repeat(first, np.diff(cuts, append=len(hashes)))


PACKED = pa.schema([("range", pa.int32()), ("hashes", pa.binary()), ("docs", pa.binary()), ("places", pa.binary())])


def _edges(width: int, ranges: int):
    def packed(held: list[tuple]) -> pa.RecordBatch:
        hashes, docs, places = map(np.concatenate, zip(*held, strict=True))
        order = np.argsort(hashes)
        hashes, docs, places = hashes[order], docs[order], places[order]
        later = _later(hashes, docs)
        limits = (np.arange(1, ranges, dtype=np.float64) * (2.0**64 / ranges)).astype(np.uint64)
        # Those known to be repeated have nothing to be compared with; their range only spreads them.
        rows, known = [], [docs[later].astype(np.int64), places[later].astype(np.int32)]
        parts, firsts = np.unique(np.searchsorted(limits, hashes[later], "right"), return_index=True)
        for k, a, b in zip(parts.tolist(), firsts, [*firsts, len(known[0])][1:], strict=True):
            rows.append({"range": k, "docs": known[0][a:b].tobytes(), "places": known[1][a:b].tobytes()})
        hashes, docs, places = hashes[~later], docs[~later], places[~later]
        cuts = [0, *np.searchsorted(hashes, limits).tolist(), len(hashes)]
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if b > a:
                names, own = np.unique(docs[a:b], return_inverse=True)
                halves = places[a:b].view(np.uint16).reshape(-1, 2).T
                own = own.astype(np.uint32).view(np.uint16).reshape(-1, 2).T
                rows.append({"range": k, "hashes": _pack(hashes[a:b]), "docs": names.astype(np.int64).tobytes() + own.tobytes(), "places": halves.tobytes()})
        return pa.RecordBatch.from_pylist(rows, PACKED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = WordHasher(), [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, words, at in hasher.blocks(batch.column(1)):
                lengths = np.diff(at)
                place = np.arange(len(words)) - np.repeat(at[:-1], lengths)
                own = np.repeat(ids[first : first + len(lengths)], lengths)
                full = np.flatnonzero(place + width <= np.repeat(lengths, lengths))
                if len(full):
                    held.append((sequences(words, width)[full], own[full], place[full].astype(np.uint32)))
                    size += len(full)
                if size >= HELD:
                    yield packed(held)
                    held, size = [], 0
        if held:
            yield packed(held)

    return run


def _coordinates(docs: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(places.astype(np.int32))], ["doc_id", "place"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated edges of each range, one row each; what arrives is sorted by range."""
    current, held = None, []

    def found() -> pa.RecordBatch:
        hashes, docs, places = map(np.concatenate, zip(*held, strict=True))
        order = np.argsort(hashes)
        docs, places = docs[order], places[order]
        later = _later(hashes[order], docs)
        return _coordinates(docs[later], places[later])

    for batch in batches:
        for i in range(batch.num_rows):
            part, packed, docs, places = (x[i].as_py() for x in batch.columns)
            if packed is None:
                yield _coordinates(np.frombuffer(docs, np.int64), np.frombuffer(places, np.int32))
                continue
            if part != current and held:
                yield found()
                held = []
            current, hashes = part, _unpack(packed)
            own = np.frombuffer(docs[-4 * len(hashes) :], np.uint16).reshape(2, -1).T.copy().view(np.uint32).ravel()
            names = np.frombuffer(docs[: -4 * len(hashes)], np.int64)
            held.append((hashes, names[own], np.frombuffer(places, np.uint16).reshape(2, -1).T.copy().view(np.uint32).ravel()))
    if held:
        yield found()


def _removed(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, gone, paths, kept = [], [], [], []
            at, edges = batch.column(2).offsets.to_numpy(), batch.column(2).values.to_numpy()
            for i, text in enumerate(batch.column(1)):
                own, path = text.as_py().encode().split(), []
                if at[i + 1] > at[i]:
                    places = np.sort(edges[at[i] : at[i + 1]].astype(np.int64))
                    cuts = np.flatnonzero(np.diff(places) > width)  # paths that touch or overlap are one
                    starts, ends = places[np.concatenate([[0], cuts + 1])], places[np.concatenate([cuts, [-1]])] + width
                    path = list(zip(starts.tolist(), ends.tolist(), strict=True))
                words.append(len(own))
                for a, b in reversed(path):
                    del own[a:b]
                gone.append(words[-1] - len(own))
                paths.append([{"start": a, "end": b} for a, b in path])
                kept.append(b" ".join(own).decode())
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(gone, pa.int64()), pa.array(paths, span), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "spans", "kept_text"],
            )

    return run


def repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Per document the passages that smaller ids have too, and its text without them.

    A word goes if it lies in a run of ``width`` words that also occurs in a
    document with a smaller ``doc_id``, judged on the given texts. Words are
    runs without white space and are compared as they are. Returns ``doc_id``,
    ``n_words``, ``n_removed``, ``spans`` (word positions ``[start, end)``) and
    ``kept_text``, the words left, joined by one space. Null and empty texts
    have no words; texts under ``width`` words stay whole. Rows that repeat an
    id count as one document. Rows without id are left out. An empty table
    gives an empty one. Runs are compared by 64-bit hashes.
    """
    docs = texts(docs).where("doc_id IS NOT NULL")
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    ranges = int(chars // RANGE_CHARS) + 1
    schema = "range int, hashes binary, docs binary, places binary"
    edges = docs.mapInArrow(_edges(width, ranges), schema).repartition(ranges, "range").sortWithinPartitions("range")
    repeats = stored(edges.mapInArrow(_compared, "doc_id long, place int"), "repeats")
    found = repeats.groupBy("doc_id").agg(F.collect_list("place").alias("edges"))
    joined = docs.join(found, "doc_id", "left").select("doc_id", "text", "edges")
    schema = "doc_id long, n_words long, n_removed long, spans array<struct<start:long,end:long>>, kept_text string"
    return joined.mapInArrow(_removed(width), schema)


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 13-word passages that earlier documents hold; texts as digests."""
    found = repeated_passages(table(spark, data_dir, "documents"), width=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
