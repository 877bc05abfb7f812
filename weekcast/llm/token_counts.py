"""Token counts of documents without their token ids.

A byte-level BPE never merges across pre-tokens, so a document's count is the
sum, over its distinct pre-tokens, of frequency times pieces. Pieces are
counted once per distinct pre-token of the corpus. The common pre-tokens, a
bounded number, are sent to every task; the frequencies of the others are
joined to the table of counts.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.tables import stored, table, texts
from weekcast.llm.word_hashes import blocks_of_rows

#: How a byte-level pre-tokenizer splits text.
PRETOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A pre-token with at least this share of all is common; so at most 2 million are.
COMMON_SHARE = 5e-7
#: Distinct pre-tokens that a task holds before it hands on their counts.
HELD = 100_000


def special_strings(tokenizer_json: str) -> list[str]:
    """Strings that the tokenizer reads as one token each, longest first."""
    spec = json.loads(tokenizer_json)
    if (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec.get("normalizer"):
        raise ValueError("only byte-level tokenizers without a normalizer are supported")
    if spec["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError("tokenizers that add a leading space are not supported")
    return sorted((x["content"] for x in spec["added_tokens"]), key=len, reverse=True)


def _splitter(specials: list[str]):
    """A function from a text to its pre-tokens and its number of special tokens."""
    find = regex.compile(PRETOKEN).findall
    cut = regex.compile("|".join(map(regex.escape, specials))) if specials else None

    def split(text: str) -> tuple[list[str], int]:
        if cut is None or not cut.search(text):
            return find(text), 0
        parts = cut.split(text)
        return [x for part in parts for x in find(part)], len(parts) - 1

    return split


def _vocabulary(specials: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, seen = _splitter(specials), Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_pydict({"pretoken": pa.array(seen.keys(), pa.string()), "times": pa.array(seen.values(), pa.int64())})
            seen.clear()
            return out

        for batch in blocks_of_rows(batches):
            for text in batch.column(0).to_pylist():
                seen.update(split(text)[0])
                if len(seen) >= HELD:
                    yield flush()
        yield flush()

    return run


def _pieces(tokenizer_json: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        # One by one: a batch call starts a thread per core of the machine in every task, each with memory of its own.
        encode = Tokenizer.from_str(tokenizer_json).encode
        for batch in batches:
            sizes = [len(encode(x, add_special_tokens=False)) for x in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int64())], ["pretoken", "times", "pieces"])

    return run


def _frequencies(specials: list[str], common):
    """One row per text with what the common pre-tokens add up to, and one per other pre-token in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, pieces = _splitter(specials), common.value
        get = pieces.get
        for batch in blocks_of_rows(batches):
            ids, keys, sizes, names, times, known = [], [], [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found, total = split(text)
                raw, rare = text.encode(), []
                for x in found:
                    n = get(x)
                    if n is None:
                        rare.append(x)
                    else:
                        total += n
                rest = Counter(rare)
                more = 1 + len(rest)
                ids += [doc_id] * more
                keys += [zlib.crc32(raw)] * more
                sizes.append(len(raw))
                sizes += [None] * len(rest)
                names.append(None)
                names += rest.keys()
                times.append(1)
                times += rest.values()
                known.append(total)
                known += [None] * len(rest)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(names, pa.string()), pa.array(times, pa.int64()), pa.array(known, pa.int64())],
                ["doc_id", "text_key", "n_bytes", "pretoken", "times", "known"],
            )

    return run


def token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document its UTF-8 bytes and tokens (``doc_id``, ``n_bytes``, ``n_tokens``).

    The counts are those of the ``tokenizers`` library for ``tokenizer_file``
    without added begin or end tokens; special strings inside a text are one
    token each. A null or empty text has no tokens. Rows that repeat an id and
    its text give one row. An empty table gives an empty one.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    specials, docs = special_strings(spec), texts(docs)
    seen = docs.select("text").mapInArrow(_vocabulary(specials), "pretoken string, times long")
    distinct = seen.groupBy("pretoken").agg(F.sum("times").alias("times"))
    counted = stored(distinct.mapInArrow(_pieces(spec), "pretoken string, times long, pieces long"), "pretokens")
    total = counted.agg(F.sum("times")).first()[0] or 0
    is_common = F.col("times") >= max(2.0, COMMON_SHARE * total)
    common = counted.where(is_common).select("pretoken", "pieces").toPandas()
    shared = spark.sparkContext.broadcast(dict(zip(common["pretoken"], common["pieces"].tolist(), strict=True)))
    rows = docs.mapInArrow(_frequencies(specials, shared), "doc_id long, text_key long, n_bytes long, pretoken string, times long, known long")
    rare = counted.where(~is_common).select("pretoken", "pieces")
    # The row of a text itself has no pre-token; a key of its own spreads these rows over the join.
    own = F.concat(F.lit("\0"), F.col("doc_id"))
    counts = rows.withColumn("pretoken", F.coalesce("pretoken", own, F.lit("\0"))).join(rare, "pretoken", "left")
    tokens = F.coalesce("known", F.col("times") * F.col("pieces"))
    return (
        counts.groupBy("doc_id", "text_key")
        .agg(F.max("n_bytes").alias("n_bytes"), F.sum(tokens).alias("tokens"), F.count("n_bytes").alias("copies"))
        .select("doc_id", "n_bytes", (F.col("tokens") / F.col("copies")).cast("long").alias("n_tokens"))
    )


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Tokens of every document and whether they exceed a context of ``limit`` tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = token_counts(table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
