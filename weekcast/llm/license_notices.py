"""License notices in texts, also misspelt ones.

A notice with at most ``edits`` character edits holds at least one of
``edits + 1`` pieces of its wording unchanged (pigeonhole). Those pieces are
sought as plain substrings; only where one is found does a regular expression
with bounded errors look at the few characters around it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.tables import table, texts


@dataclass(frozen=True)
class Notice:
    """A short wording that names a license.

    ``names`` are the words that tell this license from others; they count
    only when spelt right, so that "MPL" is no misspelt "MIT". ``edits`` is
    the number of inserted, deleted or changed characters elsewhere.
    """

    label: str
    words: str
    names: tuple[str, ...]
    edits: int

    @cached_property
    def seeds(self) -> list[tuple[int, bytes]]:
        """``edits + 1`` pieces of the wording with their places in it."""
        text, parts = self.words.encode(), self.edits + 1
        cuts = [len(text) * i // parts for i in range(parts + 1)]
        return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]

    @cached_property
    def pattern(self) -> regex.Pattern:
        """The match with the fewest errors: names as they are, the words between them with up to ``edits`` errors."""
        parts = [
            " ".join(words) if named else "(?:%s){e<=%d}" % (" ".join(words), self.edits)
            for named, words in groupby(self.words.split(), self.names.__contains__)
        ]
        return regex.compile(f"(?b)(?<= ){' '.join(parts)}(?= )".encode())


#: The plain wordings whose every place is counted.
PLAIN_NOTICES = (
    Notice("mit", "under the mit license", ("mit",), 2),
    Notice("apache-2", "apache license version 2", ("apache", "2"), 2),
    Notice("cc-by-nc", "cc by nc", ("cc", "by", "nc"), 0),
)
#: Wordings of further licenses.
MORE_NOTICES = (
    Notice("gpl", "gnu general public license", ("gnu", "general"), 3),
    Notice("lgpl", "gnu lesser general public license", ("gnu", "lesser"), 3),
    Notice("agpl", "gnu affero general public license", ("gnu", "affero"), 3),
    Notice("mpl-2", "mozilla public license version 2", ("mozilla", "2"), 3),
    Notice("bsd", "redistribution and use in source and binary forms", ("source", "binary"), 4),
    Notice("mit", "permission is hereby granted free of charge to any person", ("permission", "granted"), 4),
    Notice("cc-by-nc", "creative commons attribution noncommercial", ("noncommercial",), 3),
)
NOTICES = PLAIN_NOTICES + MORE_NOTICES

# Bytes that belong to words keep their value, A-Z become a-z, all others a space.
# Every byte of a character beyond ASCII belongs to a word.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

_HIT = pa.struct([
    ("label", pa.string()), ("notice", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("edits", pa.int32()),
])
_FOUND = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("hits", pa.list_(_HIT))])


def _places(text: bytes, notice: Notice) -> Iterator[tuple[int, int, int]]:
    """``(start, end, edits)`` of the notice in words joined by single spaces, with a space at both ends.

    Every unchanged place is given. A misspelt one is given once, and only
    where no unchanged place overlaps it.
    """
    wording = notice.words.encode()
    exact, at = [], text.find(b" " + wording + b" ")
    while at >= 0:
        exact.append((at + 1, at + 1 + len(wording), 0))
        at = text.find(b" " + wording + b" ", at + 1)
    yield from exact
    if not notice.edits:
        return
    taken, near, slack = {start for start, _, _ in exact}, {}, notice.edits
    for offset, seed in notice.seeds:
        at = text.find(seed)
        while at >= 0:
            start = at - offset
            if start not in taken:
                # The pattern needs the spaces around the place, one character more than the edits on either side.
                low = max(0, start - slack - 1)
                match = notice.pattern.search(text, low, start + len(wording) + slack + 1)
                if match and sum(match.fuzzy_counts) <= slack:
                    near[match.span()] = sum(match.fuzzy_counts)
            at = text.find(seed, at + 1)
    end, starts = 0, [start for start, _, _ in exact]
    for (start, stop), edits in sorted(near.items(), key=lambda x: (x[0][0], x[1])):
        before = bisect_left(starts, stop)  # the last unchanged place that starts before this one ends
        if start >= end and not (before and exact[before - 1][1] > start):
            yield start, stop, edits
            end = stop


def _find(batches: Iterator[pa.RecordBatch], notices: tuple[Notice, ...]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, hits = [], []
        for value in batch["text"].cast(pa.binary()):
            words = value.as_py().translate(_WORD_BYTES).split()
            text = b" " + b" ".join(words) + b" "
            found = [
                (start, end, notice.label, notice.words, edits)
                for notice in notices
                if any(seed in text for _, seed in notice.seeds)
                for start, end, edits in _places(text, notice)
            ]
            own, word, at = [], -1, 0
            for start, end, label, notice, edits in sorted(found):
                word, at = word + text.count(b" ", at, start), start
                length = text.count(b" ", start, end) + 1
                own.append({"label": label, "notice": notice, "first_word": word, "n_words": length, "edits": edits})
            counts.append(len(words))
            hits.append(own)
        yield pa.record_batch([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(hits, pa.list_(_HIT))], schema=_FOUND)


def license_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``doc_id``, ``n_words`` and ``hits`` of every row of ``docs``.

    Words are runs of letters, digits and characters beyond ASCII; A-Z count
    as a-z. A hit has its license ``label``, the ``notice`` as it should be
    worded, ``first_word`` (from 0) and ``n_words`` of the place, and its
    ``edits``: the characters in which the two differ. Hits are ordered by
    place; a text without any has an empty list.

    A null text is empty, rows that repeat an id are each searched, a row
    without id keeps a null one, and an empty table gives an empty one.
    Documents stay in their partitions.
    """
    return texts(docs).mapInArrow(
        lambda batches: _find(batches, notices),
        "doc_id long, n_words long, hits array<struct<label string, notice string, first_word long, n_words long, edits int>>",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of the plain notices, and the labels of all notices, of every document.

    ``score`` is the similarity of the best hit to its wording, 0 without hits.
    """
    found = license_notices(table(spark, data_dir, "documents"))
    plain = [notice.words for notice in PLAIN_NOTICES]
    found = found.withColumn("plain", F.filter("hits", lambda x: (x["edits"] == 0) & x["notice"].isin(plain)))
    labels = lambda hits: F.array_join(F.array_sort(F.array_distinct(F.transform(hits, lambda x: x["label"]))), ",")
    starts = F.transform("plain", lambda x: x["first_word"])
    likeness = F.transform("hits", lambda x: F.lit(1.0) - x["edits"] / F.length(x["notice"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size("plain").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("plain").alias("base_labels"),
        labels("hits").alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"),
    )
