"""SentencePiece encoding and decoding in vector operations.

The distinct words of a batch are grouped by length, and those of one length
advance together: every span between two symbol borders is hashed from running
sums, the hashes probe the sorted hashes of all pieces, and a row-wise maximum
picks each word's best merge, until no word has one. Words that occur again
reuse the result, in later batches too.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from weekcast.llm.tables import table, texts
from weekcast.llm.word_hashes import blocks_of_rows, mix

#: Stands for a space inside pieces.
SPACE_MARK = "▁"
_WORD = re.compile(f"{SPACE_MARK}+[^{SPACE_MARK}]*")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Symbols that words of one length take up at most while they advance.
CELLS = 100_000
#: Words whose ids a worker remembers, about 200 bytes each, before it starts afresh.
KNOWN_WORDS = 250_000


def _running(chars: np.ndarray) -> np.ndarray:
    """Running sums along rows of code points, from which any span's hash is read."""
    total = np.zeros((len(chars), chars.shape[1] + 1), np.uint64)
    powers = np.multiply.accumulate(np.full(chars.shape[1], _BASE))
    np.cumsum(mix(chars.astype(np.uint64) + np.uint64(1)) * powers, axis=1, out=total[:, 1:])
    return total


class PieceTokenizer:
    """Encodes and decodes with a byte-fallback BPE model file of the SentencePiece library."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        norm, kind = spec.normalizer_spec, spec.trainer_spec
        plain = not norm.precompiled_charsmap and norm.add_dummy_prefix and not norm.remove_extra_whitespaces
        if kind.model_type != kind.BPE or not kind.byte_fallback or not plain:
            raise ValueError("only byte-fallback BPE models that keep white space and normalise nothing are supported")
        normal = [(i, x) for i, x in enumerate(spec.pieces) if x.type == x.NORMAL]
        if any(SPACE_MARK in x.piece.lstrip(SPACE_MARK) for _, x in normal):
            raise ValueError("models with pieces across words are not supported")
        keys = np.array([self._key(x.piece) for _, x in normal], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array([i for i, _ in normal], np.int32)[order]
        self.scores = np.array([x.score for _, x in normal], np.float32)[order]
        own = {int(x.piece[3:5], 16): i for i, x in enumerate(spec.pieces) if x.type == x.BYTE}
        self.byte_ids = np.array([own[i] for i in range(256)], np.int32)
        self.bytes = [x.piece.replace(SPACE_MARK, " ").encode() if x.type == x.NORMAL else b"" for x in spec.pieces]
        for value, i in own.items():
            self.bytes[i] = bytes([value])
        self._forget()

    @staticmethod
    def _key(piece: str) -> int:
        chars = np.frombuffer(piece.encode("utf-32-le"), np.uint32)
        return int((_running(chars[None])[0, -1:] * _BACK)[0])

    def _probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys

    def _same_length(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of one length (rows of code points), one after the other, and how many each has."""
        n, size = chars.shape
        total, back = _running(chars), np.multiply.accumulate(np.full(size, _BACK))
        after = np.tile(np.arange(1, size + 1), (n, 1))  # where the symbol that starts here ends
        before = np.tile(np.arange(-1, size - 1), (n, 1))  # where the symbol to the left starts
        best = np.full((n, size), -np.inf, np.float32)

        def span(rows: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
            return (total[rows, end] - total[rows, start]) * back[start]

        def weigh(rows: np.ndarray, start: np.ndarray) -> None:
            """Score the merge of the symbol at ``start`` with the next one."""
            middle = after[rows, start]
            last = middle >= size
            end = after[rows, np.minimum(middle, size - 1)]
            at, known = self._probe(span(rows, start, end))
            best[rows, start] = np.where(known & ~last, self.scores[at], -np.inf)

        rows = np.repeat(np.arange(n), size)
        if size > 1:
            weigh(rows, np.tile(np.arange(size), n))
        rows = np.arange(n)
        while len(rows):
            start = best[rows].argmax(1)
            more = best[rows, start] > -np.inf
            rows, start = rows[more], start[more]
            middle = after[rows, start]
            end = after[rows, middle]
            after[rows, start], after[rows, middle], best[rows, middle] = end, 0, -np.inf
            inner = end < size
            before[rows[inner], end[inner]] = start[inner]
            weigh(rows, start)
            inner = start > 0
            weigh(rows[inner], before[rows[inner], start[inner]])
        rows, start = np.nonzero(after)
        at, known = self._probe(span(rows, start, after[rows, start]))
        ids, width = self.ids[at], np.ones(len(at), np.int64)
        unknown = np.flatnonzero(~known)  # single characters without a piece become the ids of their bytes
        raw = [chr(x).encode() for x in chars[rows[unknown], start[unknown]].tolist()]
        width[unknown] = [len(x) for x in raw]
        ids, fallback = np.repeat(ids, width), np.repeat(~known, width)
        ids[fallback] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        counts = np.bincount(rows, width, n).astype(np.int64)
        return ids, counts

    def encode(self, batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the ``len(batch) + 1`` bounds of the texts."""
        if len(self.index) > KNOWN_WORDS:
            self._forget()
        code, codes, bounds = self.index.__getitem__, [], [0]
        known = len(self.index)
        for text in batch:
            if text:
                codes += map(code, _WORD.findall(SPACE_MARK + text.replace(" ", SPACE_MARK)))
            bounds.append(len(codes))
        self._learn(list(islice(reversed(self.index), len(self.index) - known))[::-1])
        codes = np.array(codes, np.int64)
        each = self.counts[codes]
        ends = np.concatenate([[0], np.cumsum(each)])
        places = np.arange(ends[-1]) + np.repeat(self.starts[codes] - ends[:-1], each)
        return self.flat[places], ends[np.array(bounds)]

    def _forget(self) -> None:
        self.index: dict[str, int] = defaultdict(count().__next__)
        self.flat, self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode new words, those of one length together."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        ordered, counts, ids, at = lengths[order], np.zeros(len(words), np.int64), [self.flat], 0
        while at < len(order):
            size = int(ordered[at])
            end = min(int(np.searchsorted(ordered, size, "right")), at + max(1, CELLS // size))
            own = order[at:end]
            chars = np.frombuffer("".join([words[i] for i in own]).encode("utf-32-le"), np.uint32).reshape(-1, size)
            found, counts[own] = self._same_length(chars)
            ids.append(found)
            at = end
        starts = np.zeros(len(words), np.int64)
        starts[order] = len(self.flat) + np.cumsum(counts[order]) - counts[order]
        self.flat, self.starts, self.counts = np.concatenate(ids), np.concatenate([self.starts, starts]), np.concatenate([self.counts, counts])

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode(errors="replace")[1:]


@lru_cache(1)
def _tokenizer(model: bytes) -> PieceTokenizer:
    """One per Python worker, which keeps its words over many tasks."""
    return PieceTokenizer(model)


def _encoded(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model)
        for batch in blocks_of_rows(batches):
            own = batch.column(1).to_pylist()
            ids, bounds = tokenizer.encode(own)
            flat = ids.tolist()
            same = [tokenizer.decode(flat[a:b]) == x for x, a, b in zip(own, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(bounds)), lists, pa.array(same)], ["doc_id", "n_tokens", "ids", "round_trip"])

    return run


def _decoded(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model)
        for batch in batches:
            own = [tokenizer.decode(x or []) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.string())], ["doc_id", "text"])

    return run


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Per row of ``docs`` the piece ids of its text: ``doc_id``, ``n_tokens``, ``ids``, ``round_trip``.

    The ids are those of the SentencePiece library, without begin or end
    pieces. ``round_trip`` tells whether they decode to the very text. A null
    or empty text has no ids. Every row gives one row, repeated ones too; an
    empty table gives an empty one.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    return texts(docs).mapInArrow(_encoded(model), "doc_id long, n_tokens long, ids array<int>, round_trip boolean")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``doc_id`` and ``ids``; null or empty ids give an empty text."""
    with open(model_file, "rb") as file:
        model = file.read()
    return encoded.select("doc_id", "ids").mapInArrow(_decoded(model), "doc_id long, text string")


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode(table(spark, data_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
