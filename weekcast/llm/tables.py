"""Reading the text tables and the columns that operators work on."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.session import work_dir

#: White space that separates words, lines excepted, as a character class.
SPACE = r"[\x20\x09-\x0D]"
#: Rows of ids that are broadcast at most, some 20 bytes each.
SMALL_ROWS = 1_000_000

#: Folders that the running job has written its steps to.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` and ``text``; a null text is empty. Other columns can't clash."""
    return docs.select(
        F.col(f"`{id_col}`").cast("long").alias("doc_id"),
        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where lambdas inside ``body`` use it."""
    return F.transform(F.array(value), body)[0]


def small(rows: DataFrame) -> DataFrame:
    """Stored ``rows`` of ids, marked for broadcast if they are few enough, so that the texts they are joined to stay in place."""
    return F.broadcast(rows) if rows.count() <= SMALL_ROWS else rows


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read again; the shuffle files behind it are removed at once.

    A job of several steps then needs disk for its largest step only.
    """
    spark = df.sparkSession
    key, path = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", work_dir(spark, name)
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    if (steps := _steps.get()) is not None:
        steps.append(path)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(key, before)
    return spark.read.parquet(path)


def in_steps(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store the result of ``job``, then remove the tables that it stored on its way."""

    @wraps(job)
    def run(*args, **options) -> DataFrame:
        own: list[str] = []
        token = _steps.set(own)
        try:
            result = job(*args, **options)
        finally:
            _steps.reset(token)
        result, spark = stored(result, job.__name__), result.sparkSession
        for path in own:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        return result

    return run
