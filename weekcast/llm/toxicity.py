"""Toxicity from boosted trees over a few dense features.

Three separate bounded samples of labelled documents are used in turn: one
gives the lexicon, words far more frequent in toxic texts; the next fits the
trees on features of its texts; the last calibrates their margins by isotonic
regression. So no step judges itself on what the one before has learned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.labelled import fold, sample
from weekcast.llm.tables import stored, table, texts

#: Labelled documents per step at most.
SAMPLE_ROWS = 6_000
#: Words of the lexicon at most.
LEXICON = 300
#: Times as frequent in toxic documents as in others, from which a word is suspicious.
LIFT = 6.0
#: Words that address the reader, in the languages of the corpus.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre tú ti tu usted ustedes vosotros".split())
#: Words between a lexicon word and one of address that count as near.
NEAR = 5

#: Letters of a stem. Inflected and compound words share it with their root; it is kept with a trailing hyphen.
STEM = 5

#: Digits and signs written for letters.
_PLAIN = str.maketrans("013457@$!", "oieastasi")
_WORD = re.compile(r"[^\W_](?:[\w@$!*.\-]*[^\W_])?[*]*")
_MASKED = re.compile(r"[^\W\d_][0-9@$!*]+[^\W\d_]")
_UPPER = re.compile(r"\b[A-Z]{2,}\b")
FEATURES = ["hits", "density", "distinct", "weight", "stem_density", "stem_words", "near", "capitals", "shouts", "points", "masked", "masked_hits", "words"]


def plain_words(text: str) -> list[str]:
    """Lower-case words with letters put back for the digits and signs that hide them."""
    return [x.translate(_PLAIN) if not x.isalpha() else x for x in _WORD.findall(text.lower())]


def text_features(text: str, lexicon: dict[str, float]) -> tuple[float, ...]:
    """Values of ``FEATURES``; an empty text has zeros."""
    words = plain_words(text)
    n = len(words) or 1
    at = [i for i, x in enumerate(words) if x in lexicon]
    stems = [x for x in words if x[:STEM] + "-" in lexicon]
    found = {words[i] for i in at}
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in at)
    masked = _MASKED.findall(text)
    hidden = len(at) - sum(x in lexicon for x in _WORD.findall(text.lower())) if masked and at else 0
    return (
        float(np.log1p(len(at))), 100 * len(at) / n, float(len(found)), sum(lexicon[x] for x in found),
        100 * len(stems) / n, float(len(set(stems))), float(near),
        100 * len(_UPPER.findall(text)) / n, 100 * text.count("!") / n, 100 * sum(map(text.count, ".,;:?")) / n,
        100 * len(masked) / n, float(hidden), float(np.log1p(len(words))),
    )


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            own = set(plain_words(text))
            own = [*own, *{x[:STEM] + "-" for x in own if len(x) > STEM}]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.string()), pa.array([label] * len(own), pa.int64())], ["word", "label"])


def _features(lexicon: dict[str, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_features(x, lexicon) for x in batch.column(1).to_pylist()], np.float64).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*batch.columns[:1], *batch.columns[2:], *map(pa.array, rows.T)], [*batch.schema.names[:1], *batch.schema.names[2:], *FEATURES])

    return run


def _with_features(rows: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``rows`` (``doc_id``, ``text`` and maybe a label) with the features in place of the text."""
    rest = "".join(f"{x} long, " for x in rows.columns[2:])
    return rows.mapInArrow(_features(lexicon), f"doc_id long, {rest}" + ", ".join(f"{x} double" for x in FEATURES))


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel

    def margins(self, rows: DataFrame) -> DataFrame:
        """``rows`` with features, and the trees' ``margin``."""
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
        return self.trees.transform(vectors).withColumn("margin", vector_to_array("rawPrediction")[1]).drop("features", "rawPrediction", "probability", "prediction")


def fit_lexicon(rows: DataFrame) -> dict[str, float]:
    """Words and stems at least ``LIFT`` times as frequent in toxic documents, with the logarithm of that ratio."""
    sizes = rows.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
    if not sizes.toxic or not sizes.clean:
        raise ValueError("labelled documents of both kinds are needed")
    found = rows.select("text", F.col("label").cast("long")).mapInArrow(_words, "word string, label long")
    counts = found.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    ratio = ((F.col("toxic") + 0.1) / (sizes.toxic + 0.2)) / ((F.col("clean") + 0.5) / (sizes.clean + 1))
    often = F.greatest(F.lit(3), F.lit(sizes.toxic * 0.01))
    chosen = counts.withColumn("ratio", ratio).where((F.col("toxic") >= often) & (F.col("ratio") >= LIFT))
    return {x.word: float(np.log(x.ratio)) for x in chosen.orderBy(F.desc("toxic"), "word").limit(LEXICON).collect()}


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Fit on three samples of at most ``SAMPLE_ROWS`` labelled documents each."""
    third = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(3))
    first, second, last = (sample(docs, labels.where(third == i), label, SAMPLE_ROWS) for i in range(3))
    lexicon = fit_lexicon(stored(first, "lexicon_sample"))
    rows = second.withColumn("part", F.lit(0)).unionByName(last.withColumn("part", F.lit(1)))
    rows = stored(_with_features(rows.select("doc_id", "text", F.col("label").cast("long"), F.col("part").cast("long")), lexicon).coalesce(1), "features")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.where("part = 0"))
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=7, labelCol="label").fit(vectors)
    model = ToxicityModel(lexicon, trees, None)
    isotonic = IsotonicRegression(featuresCol="margin", labelCol="label")
    model.calibration = isotonic.fit(model.margins(rows.where("part = 1")).select("margin", F.col("label").cast("double")))
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every row of ``docs``.

    Only the text is looked at; a null text is empty and gets the score of
    zero features. Repeated rows give a row each; an empty table gives an
    empty one.
    """
    scored = model.calibration.transform(model.margins(_with_features(texts(docs), model.lexicon)))
    # Steps of the calibration hold many rows; the margin orders them without moving a score over a half.
    return scored.select("doc_id", (0.98 * F.col("prediction") + 0.02 / (1 + F.exp(-2 * F.col("margin")))).alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; those of one fold in five teach nothing and show how good the scores are."""
    docs, held_out = table(spark, data_dir, "documents"), fold(5) == 0
    model = fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out))
    predicted = F.when(F.col("score") >= 0.5, 1).otherwise(0)
    return toxicity_scores(docs, model).select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))
