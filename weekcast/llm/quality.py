"""Document quality from a linear-chain conditional random field over lines.

The field labels every line good or bad from features of the line and of its
neighbours. A document's score is the mean of its lines' marginals, weighted by
length and calibrated on the labels. It is fitted on a bounded sample, on
features that tasks compute; scoring runs where the documents are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.labelled import fold, sample
from weekcast.llm.tables import table, texts

#: Labelled documents that the field is fitted on at most, and the lines of one of them.
SAMPLE_ROWS = 4_000
SAMPLE_LINES = 200
STEPS = 250

_LETTERS = bytes([*range(65, 91), *range(97, 123), *range(128, 256)])
_DIGITS = b"0123456789"
_SYMBOLS = b"#$%&*+/<=>@\\^_`{|}~[]"
_POINTS = b".,;:!?'\"()-"


def line_features(line: bytes) -> tuple[float, ...]:
    """What a line is made of; an empty line has zeros."""
    words, size = line.split(), len(line) + 1
    n, without = len(words), lambda chars: (len(line) - len(line.translate(None, chars))) / size
    if not n:
        return (0.0,) * 10
    distinct = len(set(words)) / n
    return (
        1.0, min(n, 60) / 60, np.log1p(n) / 6, min((len(line) - n + 1) / n, 40) / 10, distinct,
        (1 - distinct) * min(n, 30) / 30, without(_LETTERS), without(_DIGITS) * 4, min(without(_SYMBOLS) * 8, 3), without(_POINTS) * 4,
    )


def document_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """One row per line with its own, the previous and the next line's features; the lengths of the lines."""
    lines = text.encode().split(b"\n")
    own = np.zeros((len(lines) + 2, 10), np.float32)
    own[1:-1] = [line_features(x) for x in lines]
    return np.hstack([own[1:-1], own[:-2], own[2:], np.ones((len(lines), 1), np.float32)]), np.array([len(x) + 1 for x in lines])


@dataclass
class LineField:
    """Weights of the good state per feature, of the moves between states, and the calibration of scores."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def marginals(self, rows: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over many documents at once: each line's chance to be good, and the expected moves."""
        order = np.argsort(-sizes, kind="stable")
        starts = (np.cumsum(sizes) - sizes)[order]
        active = np.searchsorted(-sizes[order], -np.arange(1, sizes.max() + 1), "right") if len(sizes) else []
        emit = np.zeros((len(rows), 2))
        emit[:, 1] = np.clip(rows @ self.weights, -30, 30)
        ahead, behind = emit.copy(), np.zeros_like(emit)
        sums = lambda x, axis: np.logaddexp(*np.moveaxis(x, axis, 0))
        for t in range(1, len(active)):
            own = starts[: active[t]] + t
            ahead[own] += sums(ahead[own - 1][:, :, None] + self.moves, 1)
        expected = np.zeros((2, 2))
        for t in range(len(active) - 1, 0, -1):
            own = starts[: active[t]] + t
            after = emit[own] + behind[own]
            pair = ahead[own - 1][:, :, None] + self.moves + after[:, None, :]
            behind[own - 1] = sums(self.moves + after[:, None, :], 2)
            pair -= pair.max((1, 2), keepdims=True)
            pair = np.exp(pair)
            expected += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
        both = ahead + behind
        return 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -60, 60))), expected

    def raw_scores(self, rows: np.ndarray, lengths: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Length-weighted mean marginal of each document, as log-odds."""
        good, _ = self.marginals(rows, sizes)
        starts = np.cumsum(sizes) - sizes
        mean = np.add.reduceat(good * lengths, starts) / np.add.reduceat(lengths, starts)
        mean = np.clip(mean, 1e-6, 1 - 1e-6)
        return np.log(mean / (1 - mean))

    def scores(self, rows: np.ndarray, lengths: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.raw_scores(rows, lengths, sizes) + self.shift)))


def fit_lines(rows: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> LineField:
    """Penalised maximum likelihood with Adam steps; every line carries its document's label."""
    field = LineField(np.zeros(rows.shape[1]), np.zeros((2, 2)))
    by_line = np.repeat(labels, sizes)
    seen = np.zeros((2, 2))
    for value in (0, 1):
        seen[value, value] = (sizes[labels == value] - 1).sum()
    first, second, n = 0.0, 0.0, len(rows)
    for step in range(1, STEPS + 1):
        good, moves = field.marginals(rows, sizes)
        slope = np.concatenate([rows.T @ (by_line - good), (seen - moves).ravel()]) / n
        now = np.concatenate([field.weights, field.moves.ravel()])
        slope -= 1e-3 * now
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        now = now + 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        field.weights, field.moves = now[:-4], now[-4:].reshape(2, 2)
    raw, pair = field.raw_scores(rows, lengths, sizes), np.array([1.0, 0.0])
    for _ in range(50):  # Newton steps of a penalised logistic calibration
        chance = 1 / (1 + np.exp(-np.clip(pair[0] * raw + pair[1], -30, 30)))
        x = np.stack([raw, np.ones_like(raw)])
        pair = pair + np.linalg.solve((x * chance * (1 - chance)) @ x.T + 0.1 * np.eye(2), x @ (labels - chance) - 0.1 * (pair - [0.3, 0]))
    field.slope, field.shift = max(float(pair[0]), 1e-3), float(pair[1])
    return field


def _stacked(batch: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    both = [document_features(x) for x in batch]
    return np.vstack([x for x, _ in both]), np.concatenate([y for _, y in both]), np.array([len(y) for _, y in both])


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            rows, lengths = document_features(text)
            yield pa.RecordBatch.from_pylist([{"rows": rows.tobytes(), "lengths": lengths.astype(np.int64).tobytes(), "label": label}])


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> LineField:
    """Fit on at most ``SAMPLE_ROWS`` labelled documents of at most ``SAMPLE_LINES`` lines."""
    chosen = sample(docs, labels, label, SAMPLE_ROWS).where(F.size(F.split("text", "\n")) <= SAMPLE_LINES)
    found = chosen.select("text", "label").mapInArrow(_sampled, "rows binary, lengths binary, label long").collect()
    if len({x.label for x in found}) < 2:
        raise ValueError("labelled documents of both kinds are needed")
    lengths = [np.frombuffer(x.lengths, np.int64) for x in found]
    rows = np.concatenate([np.frombuffer(x.rows, np.float32) for x in found]).reshape(-1, 31)
    return fit_lines(rows, np.concatenate(lengths), np.array([len(x) for x in lengths]), np.array([x.label for x in found]))


def _scored(field: LineField):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, scores = batch.column(1).to_pylist(), []
            for i in range(0, len(own), 500):
                scores.append(field.scores(*_stacked(own[i : i + 500])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([*scores, np.zeros(0)]))], ["doc_id", "score"])

    return run


def quality_scores(docs: DataFrame, field: LineField) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row of ``docs``.

    Only the text is looked at. A null or empty text is one empty line and
    gets that line's score. Repeated rows give a row each; an empty table
    gives an empty one.
    """
    return texts(docs).mapInArrow(_scored(field), "doc_id long, score double")


def _good(field: LineField, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [x or "" for x in batch.column(batch.schema.get_field_index("text")).to_pylist()]
            scores = [field.scores(*_stacked(own[i : i + 500])) for i in range(0, len(own), 500)]
            yield batch.filter(pa.array(np.concatenate([*scores, np.zeros(0)]) >= least))

    return run


def good_documents(docs: DataFrame, field: LineField, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores ``least`` or more; nothing is shuffled."""
    return docs.mapInArrow(_good(field, least), docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; those of one fold in four teach nothing and show how good the scores are."""
    docs, held_out = table(spark, data_dir, "documents"), fold(4) == 2
    field = fit_quality(docs, table(spark, data_dir, "labels").where(~held_out))
    predicted = F.when(F.col("score") >= 0.7, 1).otherwise(0)
    return quality_scores(docs, field).select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))
