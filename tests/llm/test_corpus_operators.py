"""Operators on text corpora against brute force, on small texts made up here."""

import hashlib
import os
import random
import re
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekcast.llm import decontamination, exact_dedup, jaccard_join, line_dedup, piece_tokenizer, quality
from weekcast.llm import preferences, substring_dedup, token_counts, toxicity
from weekcast.llm.components import connected

COLUMNS = "doc_id long, text string, keep_id string, region int"  # the last two clash with names in the operators
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[tuple[int, str | None]]:
    """Random words with copies, near copies, shared passages, and odd texts."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("aeioumnrstßé") for _ in range(draw.randint(1, 6)))
    texts: list[str | None] = [" ".join(word() for _ in range(draw.randint(1, 150))) for _ in range(60)]
    shared = " ".join(word() for _ in range(30))
    for i in range(60):
        words = texts[i].split()
        words[draw.randrange(len(words))] = "Changed"
        texts.append(" ".join(words) if i % 3 else texts[i].replace(" ", "\t\n", 1))
        texts.append(f"{word()} {shared} {word()}\n{word()}")
    texts += [None, "", " \n\t", "x", "x", "A b", "a B", "    nbsp", "w" * 5000, "la " * 20_000, None, "<|endoftext|> it's  <|endoftext|>"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "other", 1) for i, t in rows], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def model_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def groups(rows, width, percent):
    sets, parent = {}, {}
    for i, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
        parent[i] = i

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in sets.items():
        for j, b in sets.items():
            if j < i and a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize(("width", "percent", "held"), [(3, 90, 3_000_000), (5, 80, 400)])
def test_near_duplicates(docs, rows, monkeypatch, width, percent, held):
    monkeypatch.setattr(jaccard_join, "TASK_NGRAMS", held)  # small: regions are cut and compared in blocks
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs, width, percent).collect()}
    assert got == groups(rows, width, percent)


def test_near_duplicates_among_many_versions(spark):
    # Made-up words: a text, its twin and, between their ids, versions with an eighth of the words changed.
    draw = np.random.default_rng(2)
    text = draw.integers(0, 10**9, 2000)
    versions = [np.where(draw.random(2000) < 0.12, draw.integers(0, 10**9, 2000), text) for _ in range(1000)]
    twin = np.where(np.arange(2000) == 1000, 7, text)
    rows = [(i, " ".join(map(str, words))) for i, words in enumerate([text, *versions, twin])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(docs, 5, 80).collect()}
    assert got == {i: i for i in range(1001)} | {1001: 0}


def first_slices(grams, percent, order):
    """The slices that a set keeps if the order of all slices is the one of ``order``."""
    keys, needed = jaccard_join._slice_keys(grams, percent)
    bands, kept = keys & np.uint64(127), []
    for band in np.unique(bands):
        own = keys[bands == band]
        kept.append(own[np.argsort(own * order)][: len(own) + needed[bands == band][0]])
    return np.concatenate(kept)


def test_linked_sets_share_one_of_their_first_slices():
    draw = np.random.default_rng(1)
    for _ in range(2000):
        percent, n = int(draw.choice([70, 80, 90])), int(np.exp(draw.uniform(0, 6))) + 1
        union = np.unique(draw.integers(0, 2**64 - 1, n, dtype=np.uint64))
        gone = draw.permutation(len(union))[: len(union) * (100 - percent) // 100]
        cut = draw.integers(0, len(gone) + 1)
        order = draw.integers(0, 2**63, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        a, b = (first_slices(np.delete(union, x), percent, order) for x in (gone[:cut], gone[cut:]))
        assert len(np.intersect1d(a, b))


def test_quoted_passages_do_not_chain_texts(spark):
    # Made-up texts of 200 words, each quoting two of 40 passages of 25 words, and a near copy of every twentieth.
    draw = np.random.default_rng(4)
    passages = draw.integers(0, 10**9, (40, 25))
    texts = [np.concatenate([draw.integers(0, 10**9, 150), *passages[draw.integers(0, 40, 2)]]) for _ in range(1500)]
    texts += [np.where(np.arange(200) == 9, 7, x) for x in texts[::20]]
    docs = spark.createDataFrame([(i, " ".join(map(str, x))) for i, x in enumerate(texts)], "doc_id long, text string")
    sketches = docs.mapInArrow(jaccard_join._sketches(5, 80, True), jaccard_join.SKETCHES)
    sizes = [r["count"] for r in jaccard_join._coarse_regions(sketches).groupBy("component").count().collect()]
    assert len(sizes) >= 75 and max(sizes) <= 4


def test_connected(spark):
    chain = [(i, i + 1) for i in range(10, 40)] + [(50, 60), (60, 70), (1, 70), (5, 5)]
    got = {r.doc_id: r.component for r in connected(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 41)} | {i: 1 for i in (1, 50, 60, 70)}


def test_repeated_passages(docs, rows, monkeypatch):
    monkeypatch.setattr(substring_dedup, "HELD", 500)
    monkeypatch.setattr(substring_dedup, "RANGE_CHARS", 9_000)
    seen, expected = set(), {}
    for i, text in rows:
        words = (text or "").encode().split()
        own = [tuple(words[k : k + 13]) for k in range(len(words) - 12)]
        gone = {k + x for k, w in enumerate(own) if w in seen for x in range(13)}
        seen |= set(own)
        expected[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    got = substring_dedup.repeated_passages(docs, width=13).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == expected
    assert all(r.n_removed == sum(s.end - s.start for s in r.spans) for r in got)


def test_exact_copies(docs, rows, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FREQUENT", 2)
    digest = {i: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest() for i, t in rows}
    same = {d: [i for i in digest if digest[i] == d] for d in digest.values()}
    expected = {(i, min(same[d]), len(same[d]), i == min(same[d]), d) for i, d in digest.items()}
    assert {tuple(r) for r in exact_dedup.exact_copies(docs).collect()} == expected


def test_structure_of_texts_stays(spark):
    # Made-up files: program code, and letters with carriage returns that end in the same notice.
    draw = random.Random(8)
    name = lambda: "".join(draw.choice("abcdefghij") for _ in range(8))
    code = ["\n".join([f"if {name()}:", f"    {name()}()", "    else:", "  return 0", "}", ""]) for _ in range(30)]
    letters = ["\r\n".join([name(), "", f"{name()} {name()}", " \t", "All rights reserved."]) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(code + letters)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.without_boilerplate(docs).collect()}
    assert [got[i] for i in range(30)] == code
    assert [got[i] for i in range(30, 60)] == [x.removesuffix("\nAll rights reserved.") for x in letters]


def test_token_counts(docs, rows):
    from tokenizers import Tokenizer

    path = model_file("byte_bpe_50k.json")
    ids = Tokenizer.from_file(path).encode_batch([t or "" for _, t in rows], add_special_tokens=False)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(docs, path).collect()}
    assert got == {i: (len((t or "").encode()), len(x)) for (i, t), x in zip(rows, ids, strict=True)}


def test_pieces_of_pretokens_are_counted_in_one_thread():
    code = """if True:
        import os, sys
        import pyarrow as pa
        from weekcast.llm import token_counts
        spec = open(sys.argv[1], encoding="utf-8").read()
        batch = pa.RecordBatch.from_pydict({"pretoken": [f" word{i}" for i in range(1000)], "times": [1] * 1000})
        before = len(os.listdir("/proc/self/task"))
        assert sum(len(x) for x in token_counts._pieces(spec)([batch])) == 1000
        print(len(os.listdir("/proc/self/task")) - before)
    """
    # A process of its own, as threads that other tests have started stay.
    done = subprocess.run([sys.executable, "-c", code, model_file("byte_bpe_50k.json")], capture_output=True, text=True, check=True)
    assert done.stdout.strip() == "0"


def test_pieces(docs, rows):
    from sentencepiece import SentencePieceProcessor

    path = model_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    encoded = piece_tokenizer.encode(docs, path)
    got = {r.doc_id: r for r in encoded.collect()}
    assert {i: list(r.ids) for i, r in got.items()} == {i: library.encode(t or "") for i, t in rows}
    assert all(r.round_trip for r in got.values())
    assert {r.doc_id: r.text for r in piece_tokenizer.decode(encoded, path).collect()} == {i: t or "" for i, t in rows}


def test_contamination(spark, docs):
    item = " ".join(f"Item{i}" for i in range(30))
    close = item.lower().replace("item0 ", "other ")
    far = " ".join(f"item{i}" if i % 4 else "x" for i in range(30))
    more = spark.createDataFrame([(900, f"a b {item}\tc"), (901, f"{close} z"), (902, far), (903, item), (903, item)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None), (None, item)], "item_id long, text string")
    got = decontamination.contaminated(docs.select("doc_id", "text").unionByName(more), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.start) for r in got} == {(900, 7, 2), (901, 7, 0), (903, 7, 0)} and len(got) == 3


@pytest.mark.parametrize("in_tasks", [line_dedup.IN_TASKS, 0])
def test_boilerplate_lines(spark, rows, in_tasks, monkeypatch):
    monkeypatch.setattr(line_dedup, "IN_TASKS", in_tasks)
    own = [(i, t if t is None else f"{t}\nCopyright 20{i % 90 + 10} by the authors of page {i}\nok") for i, t in rows]
    copies = [(1000 + i, "this line is only in copies\nand so is this other line here") for i in range(40)]
    docs = spark.createDataFrame([(*x, "kept") for x in own + copies], "doc_id long, text string, n_lines string")
    got = {r.doc_id: r for r in line_dedup.without_boilerplate(docs).collect()}
    for i, text in own:
        assert got[i].text is None if text is None else "Copyright" not in got[i].text and got[i].text.split("\n")[-1] != "ok"
    assert all(got[i].text == text and got[i].n_dropped == 0 for i, text in copies)


def test_boilerplate_beside_a_large_group_of_copies(spark):
    # Made-up pages: a header that stands five times in each, and one page with many copies and near copies.
    header, draw = "Printed from the archive of the town library", random.Random(4)
    word = lambda: "".join(draw.choice("aeioumnrst") for _ in range(8))
    pages = [[" ".join(word() for _ in range(7)) for _ in range(6)] for _ in range(31)]
    family = [[word() if i % 2 and k == i % 6 else x for k, x in enumerate(pages[0])] for i in range(400)]
    rows = [(i, "\n".join(f"{header}\n\n{x}" for x in own)) for i, own in enumerate(pages[1:] + family)]
    got = {r.doc_id: r.text for r in line_dedup.without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: text.replace(f"{header}\n", "") for i, text in rows}


@pytest.mark.parametrize("in_tasks", [line_dedup.IN_TASKS, 0])
def test_short_and_rarer_boilerplate_lines(spark, in_tasks, monkeypatch):
    monkeypatch.setattr(line_dedup, "IN_TASKS", in_tasks)
    # Made-up pages: a short notice, and a line that starts like a more common one of the same length.
    often, rarely = "All rights of this page belong to us", "All rights of those images are held elsewhere"
    rows = [(i, f"word{i}a\n\nAll rights reserved.\n{often if i % 3 else rarely}\nword{i}b") for i in range(60)]
    got = {r.doc_id: r.text for r in line_dedup.without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: f"word{i}a\n\nword{i}b" for i in range(60)}


@pytest.mark.parametrize("in_tasks", [line_dedup.IN_TASKS, 0])
def test_boilerplate_lines_without_or_with_repeated_ids(spark, in_tasks, monkeypatch):
    monkeypatch.setattr(line_dedup, "IN_TASKS", in_tasks)
    # Made-up pages; the notice stands in another place in every second one.
    rows = [(None if i % 3 else 7, f"All rights reserved.\nword{i}" if i % 2 else f"word{i}\nAll rights reserved.") for i in range(40)]
    got = line_dedup.without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in got) == sorted((f"word{i}", rows[i][0]) for i in range(40))


def test_preferences(spark):
    # Conversations made up for the test.
    good = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello <|im_end|>"), (1, 2, "user", "More?"), (1, 3, "assistant", "Yes"), (2, 0, None, None), (3, 0, "user", "x")]
    bad = [*good[:3], good[0], (1, 3, "assistant", "No!"), (2, 0, None, None), (4, 0, "user", "x")]
    schema = "conv_id long, turn long, role string, text string"
    got = {r.conv_id: r for r in preferences.preference_pairs(spark.createDataFrame(good, schema), spark.createDataFrame(bad, schema)).collect()}
    assert set(got) == {1, 2} and got[1].n_shared == 3 and got[1].prompt.count("<|im_end|>") == 3
    assert [got[1].chosen[a:b] for a, b in got[1].chosen_spans] == ["Yes<|im_end|>"]
    assert [got[1].rejected[a:b] for a, b in got[1].rejected_spans] == ["No!<|im_end|>"]
    assert got[2].chosen == "" and got[2].chosen_spans == []


def test_classifiers(spark):
    draw = random.Random(3)
    words = lambda n: " ".join(draw.choice("house tree river cloud stone light paper green".split()) for _ in range(n))
    texts, labels = [], []
    for i in range(600):
        junk, rude = i % 3 == 0, i % 4 == 0
        line = lambda: " | ".join(words(9).split()) if junk else words(9).capitalize() + "."
        texts.append((i, "\n".join(line() for _ in range(4)) + (" you idiot!" if rude else "")))
        labels.append((i, int(not junk), int(rude)))
    docs = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    train = labels.where("doc_id % 5 != 1")
    field, model = quality.fit_quality(docs, train), toxicity.fit_toxicity(docs, train)
    good = {r.doc_id: r.score for r in quality.quality_scores(docs, field).collect()}
    toxic = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, model).collect()}
    for i, quality_label, toxic_label in (tuple(x) for x in labels.where("doc_id % 5 = 1").collect()):
        assert (good[i] >= 0.5) == quality_label and (toxic[i] >= 0.5) == toxic_label
    assert all(0 <= x[i] <= 1 for x in (good, toxic) for i in (900, 901))


def test_empty_tables(nothing):
    assert jaccard_join.near_duplicates(nothing).isEmpty() and exact_dedup.exact_copies(nothing).isEmpty()
    assert substring_dedup.repeated_passages(nothing).isEmpty() and line_dedup.without_boilerplate(nothing).isEmpty()
    assert token_counts.token_counts(nothing, model_file("byte_bpe_50k.json")).isEmpty()
    items = nothing.select(F.col("doc_id").alias("item_id"), "text")
    assert decontamination.contaminated(nothing, items).isEmpty()
    assert piece_tokenizer.encode(nothing, model_file("piece_bpe_32k.model")).isEmpty()
