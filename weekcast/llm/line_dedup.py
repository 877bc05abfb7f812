"""Removal of boilerplate lines by their templates.

Lines are parsed by a tree of fixed depth: token count, then leading tokens.
In a leaf that unrelated documents share, the most common token of each place
becomes part of the template if at least half of the lines have it; the other
places are variable fields. Lines that fit the template of enough unrelated
documents are dropped. A whole line that enough unrelated documents share is a
template too, whatever else is in its leaf, also if it is short, unless it looks
like the structure of a text: an indented line or one that ends in a bracket or
a mark such as a colon. All of it is made of DataFrame functions.

Copies of a document repeat all its lines, and dropping those would lose the
text itself. Exact copies therefore count once, and documents are related if
most of their signs agree: the lowest hashes of their other lines.

Whether a line goes depends on the line and the templates alone. Templates are
few, so each task gets them all and the texts stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.tables import in_steps, let, small, stored, table, texts

#: Tokens a line needs to be judged by a template with variable fields; shorter ones must recur as a whole.
LEAST_TOKENS = 5
#: Leading tokens that choose a leaf.
LEADING = 3
#: Unrelated documents that make a template boilerplate.
DOCUMENTS = 10
#: Line hashes by which near copies are recognised.
SIGNS = 8
#: Least share of a line's tokens that equal the template's.
FITTING = 0.7
#: Templates that every task gets at most, about 200 bytes each. Beyond that the dropped lines are joined to their documents.
IN_TASKS = 100_000
#: Groups of leaves in which a task looks a template up.
GROUPS = 4_096


def _tokens(line: Column) -> Column:
    # A single character is split at without a regular expression.
    return F.array_remove(F.split(F.trim(line), " "), "")


def _filled(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def _structural(line: Column) -> Column:
    """Short lines that hold a text together, such as those of program code; many texts have them without copying."""
    return (F.size("tokens") < LEAST_TOKENS) & line.rlike(r"^[ \t]|[\[\](){}:;,]\s*$")


def _leaf(tokens: Column) -> Column:
    lead = F.transform(F.slice(tokens, 1, LEADING), lambda x: F.when(x.rlike("[0-9]"), "<*>").otherwise(x))
    return F.xxhash64(F.size(tokens), lead)


def _whole(line: Column) -> Column:
    """The leaf of a line that is its own template."""
    return F.xxhash64(F.trim(line), F.lit("whole"))


def _fits(tokens: Column, template: Column) -> Column:
    same = F.size(F.filter(F.zip_with(tokens, template, lambda x, y: x == y), lambda x: x))
    return same >= FITTING * F.size(tokens)


def _sign(line: Column) -> Column:
    return F.xxhash64(F.substring(F.trim(line), 1, 20))


def _lines(docs: DataFrame) -> DataFrame:
    """Lines that aren't blank, once for each of their leaves, with their text's hash and the signs of its lines."""
    # The signs need a step of their own: beside the explode they would be computed again for every line.
    split = docs.select("doc_id", F.xxhash64("text").alias("copy"), F.split("text", "\n").alias("lines"))
    signs = F.array_distinct(F.transform(F.filter("lines", _filled), _sign))
    signed = split.select("doc_id", "copy", F.slice(F.array_sort(signs), 1, SIGNS + 1).alias("signs"), "lines")
    return (
        signed.select("doc_id", "copy", "signs", F.posexplode("lines").alias("line_no", "line"))
        .where(_filled(F.col("line")))
        .withColumn("tokens", _tokens(F.col("line")))
        .withColumn("leaves", F.when(F.size("tokens") >= LEAST_TOKENS, F.array(_whole(F.col("line")), _leaf(F.col("tokens")))).otherwise(F.array(_whole(F.col("line")))))
        .withColumn("structural", _structural(F.col("line")))
        .select("doc_id", "copy", "signs", "line_no", "structural", F.posexplode("leaves").alias("by_fields", "leaf"), "line")
    )


def _shared(lines: DataFrame) -> DataFrame:
    """Leaves that enough different texts share, related or not."""
    return lines.select("leaf", "copy").distinct().groupBy("leaf").count().where(F.col("count") >= DOCUMENTS).select("leaf")


def _unrelated(signs: Column) -> Column:
    """Those of ``signs`` that are related to none before them, up to the number that is asked for."""

    def related(x: Column, y: Column) -> Column:
        return (x == y) | (F.size(F.array_intersect(x, y)) * 2 > F.greatest(F.size(x), F.size(y)))

    def add(found: Column, x: Column) -> Column:
        known = (F.size(found) >= DOCUMENTS) | F.exists(found, lambda y: related(x, y))
        return F.when(known, found).otherwise(F.concat(found, F.array(x)))

    return F.aggregate(signs, F.array().cast("array<array<bigint>>"), add)


def _recurring(lines: DataFrame) -> DataFrame:
    """Leaves that enough unrelated documents share."""
    others = F.slice(F.array_remove("signs", _sign(F.col("line"))), 1, SIGNS)
    once = stored(lines.select("leaf", others.alias("signs")).distinct(), "signs")
    # Lists as long as there are lists, so that no task holds all documents of a very common leaf.
    lists = once.groupBy("leaf").agg(F.ceil(F.sqrt(F.count("*"))).alias("lists"))
    parts = once.join(F.broadcast(lists) if lists.count() <= IN_TASKS else lists, "leaf")
    parts = parts.groupBy("leaf", F.pmod(F.xxhash64("signs"), "lists").alias("part")).agg(_unrelated(F.collect_list("signs")).alias("signs"))
    found = parts.groupBy("leaf").agg(_unrelated(F.flatten(F.collect_list("signs"))).alias("signs"))
    return found.where(F.size("signs") >= DOCUMENTS).select("leaf")


@in_steps
def boilerplate_templates(docs: DataFrame) -> DataFrame:
    """``leaf`` and ``template`` (tokens, ``<*>`` for a variable field, or null for a whole line) of the lines that recur in unrelated documents."""
    lines = _lines(texts(docs)).where("NOT structural")
    shared = lines.join(small(stored(_shared(lines), "leaves")), "leaf").select("leaf", "copy", "signs", "by_fields", "line")
    shared = stored(shared.dropDuplicates(["leaf", "copy", "line"]).drop("copy"), "lines")
    whole = _recurring(shared.where("by_fields = 0")).withColumn("template", F.lit(None).cast("array<string>"))
    shared = shared.where("by_fields = 1").withColumn("tokens", _tokens(F.col("line")))
    counts = shared.select("leaf", F.posexplode("tokens").alias("place", "token")).groupBy("leaf", "place", "token").count()
    fields = counts.groupBy("leaf", "place").agg(F.max(F.struct("count", "token")).alias("top"), F.sum("count").alias("lines"))
    constant = F.when(F.col("top.count") * 2 >= F.col("lines"), F.col("top.token")).otherwise("<*>")
    templates = fields.groupBy("leaf").agg(F.sort_array(F.collect_list(F.struct("place", constant.alias("token"))))["token"].alias("template"))
    # Stored, one row per leaf, so that the lines of a very common leaf aren't dealt to one task by the join.
    templates = stored(templates, "templates")
    fitting = shared.join(templates, "leaf").where(_fits(F.col("tokens"), F.col("template"))).select("leaf", "signs", "line")
    return templates.join(_recurring(fitting), "leaf").unionByName(whole)


def _lookup(templates: DataFrame) -> Column:
    """All templates as one value: an array of ``GROUPS`` lists."""
    group = F.pmod("leaf", F.lit(GROUPS)).cast("int").alias("group")
    lists = templates.groupBy(group).agg(F.collect_list(F.struct("leaf", "template")).alias("own"))
    places = templates.sparkSession.range(GROUPS).select(F.col("id").cast("int").alias("group"))
    return places.join(lists, "group", "left").agg(F.sort_array(F.collect_list(F.struct("group", "own")))["own"]).scalar()


def _split() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _kept_in_place(docs: DataFrame, templates: DataFrame) -> DataFrame:
    def recurs(line: Column, lookup: Column) -> Column:
        def found(leaf: Column, fits: Callable[[Column], Column]) -> Column:
            own = F.get(lookup, F.pmod(leaf, F.lit(GROUPS)).cast("int"))
            return F.coalesce(F.exists(own, lambda x: (x["leaf"] == leaf) & fits(x["template"])), F.lit(False))

        def known(tokens: Column) -> Column:
            by_fields = let(_leaf(tokens), lambda leaf: found(leaf, lambda template: _fits(tokens, template)))
            return F.when(F.size(tokens) >= LEAST_TOKENS, by_fields).otherwise(False)

        whole = let(_whole(line), lambda leaf: found(leaf, lambda template: template.isNull()))
        return _filled(line) & (whole | let(_tokens(line), known))

    kept = let(F.col("_templates"), lambda lookup: F.filter(_split(), lambda line: ~recurs(line, lookup)))
    return docs.withColumn("_templates", _lookup(templates)).withColumn("_kept", kept).drop("_templates")


def _kept_by_join(docs: DataFrame, templates: DataFrame) -> DataFrame:
    # Ids may be null or repeated; what a text loses depends on the text alone.
    keys = [F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), F.xxhash64(F.coalesce("text", F.lit("")))]
    lines = _lines(texts(docs)).join(templates, "leaf").where(F.col("template").isNull() | _fits(_tokens(F.col("line")), F.col("template")))
    gone = lines.groupBy(F.coalesce("doc_id", F.lit(-1)).alias("_id"), F.col("copy").alias("_copy")).agg(F.collect_set("line_no").alias("_gone"))
    kept = F.filter(_split(), lambda x, i: ~F.array_contains("_gone", i))
    joined = docs.withColumns({"_id": keys[0], "_copy": keys[1]}).join(gone, ["_id", "_copy"], "left")
    return joined.withColumn("_kept", F.when(F.col("_gone").isNull(), _split()).otherwise(kept)).drop("_gone", "_id", "_copy")


def without_boilerplate(docs: DataFrame) -> DataFrame:
    """``docs`` with its ``text`` freed of boilerplate lines, and the columns ``n_lines`` and ``n_dropped``.

    Lines end at a line feed; those of white space only always stay, and so does
    the order of the lines. A text that loses nothing stays as it is, also a
    null one, which counts as one empty line. Other columns are kept, except
    those of the two names above, which are replaced. An empty table gives an
    empty one.
    """
    templates = boilerplate_templates(docs)
    kept = (_kept_in_place if templates.count() <= IN_TASKS else _kept_by_join)(docs, templates)
    n_dropped = F.size(_split()) - F.size("_kept")
    return kept.withColumns(
        {
            "text": F.when(n_dropped > 0, F.array_join("_kept", "\n")).otherwise(F.col("text")),
            "n_lines": F.size(_split()),
            "n_dropped": n_dropped,
        }
    ).drop("_kept")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without their boilerplate lines."""
    return without_boilerplate(table(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_dropped", "text")
