"""Exact deduplication that takes very frequent texts out before the shuffle.

A frequent-items sketch (a mergeable Misra-Gries summary) names the digests
that may be frequent. Their exact sizes are counted with a map-side aggregate,
and those that are frequent indeed, a bounded number, are broadcast: their
rows never move. A digest that the sketch leaves out has a small share of the
rows, so the remaining ones are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.llm.tables import SPACE, stored, table, texts

#: Entries of the sketch: it misses no digest with more than about 4 / TRACKED of all rows.
TRACKED = 16_384
#: Digests taken from the sketch and so the most rows that are ever broadcast.
WINNERS = 2_000
#: Copies from which a digest counts as frequent.
FREQUENT = 50

EXACT_COPIES_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY text_sha256) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY text_sha256) AS kept,
       text_sha256
FROM digests
"""


def exact_copies(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its group of equal texts and whether it stays.

    Texts are equal when they are identical after every run of white space is
    replaced by one space; null counts as empty. The row with the smallest
    ``doc_id`` stays. Rows that repeat an id and its text stand for one
    document and share its decision. A row without id stays only in a group
    without any id, with a null ``keep_id``. An empty table gives an empty one.
    """
    text = F.regexp_replace("text", f"{SPACE}+", " ")
    digests = stored(texts(docs).select("doc_id", F.sha2(text, 256).alias("text_sha256")), "digests")
    sketch = digests.agg(F.expr(f"approx_top_k(text_sha256, {WINNERS}, {TRACKED})").alias("top"))
    candidates = sketch.select(F.explode("top.item").alias("text_sha256"))
    winners = (
        digests.join(F.broadcast(candidates), "text_sha256")
        .groupBy("text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where(F.col("group_size") >= FREQUENT)
    )
    dealt = digests.join(F.broadcast(winners), "text_sha256", "left")
    frequent = dealt.where("group_size IS NOT NULL")
    group = Window.partitionBy("text_sha256")
    others = (
        dealt.where("group_size IS NULL")
        .withColumn("keep_id", F.min("doc_id").over(group))
        .withColumn("group_size", F.count("*").over(group))
    )
    return frequent.unionByName(others).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(table(spark, data_dir, "documents"))
