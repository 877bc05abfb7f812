"""License notices against a search of every place. All texts are made up for these tests."""

import random
import re

from weekcast.llm.license_notices import NOTICES, PLAIN_NOTICES, license_notices

COLUMNS = "doc_id long, text string, hits string, label int"  # the last two clash with names in the operator
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_places(text):
    words = WORD.findall(lower(text))
    return sorted(
        (i, n.words) for n in PLAIN_NOTICES for i in range(len(words)) if words[i : i + len(n.words.split())] == n.words.split()
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_plain_places_are_all_found(spark):
    draw = random.Random(2)
    words = ["under", "the", "MIT", "License", "apache", "version", "2", "CC", "BY", "nc", "É", "mit-license"]
    texts = [None, "", "  ", "CC BY-NC 4.0", "cc by nc cc-by-nc", "x" * 200_000 + " Under\nthe MIT  licenSE.", "aunder the mit license",
             "under the mit licenseé", "UNDER THE MİT LICENSE", "퟿ under.the.mit.license"]
    for _ in range(300):
        pick = [draw.choice(words) for _ in range(draw.randint(1, 12))]
        for notice in draw.choices(PLAIN_NOTICES, k=draw.randint(0, 3)):
            pick.insert(draw.randint(0, len(pick)), notice.words)
        texts.append(draw.choice([" ", ", ", "\n"]).join(pick))
    rows = [(i if i != 3 else None, t, "x", 1) for i, t in enumerate(texts)] + [(0, "cc by nc", "x", 1)]
    found = license_notices(spark.createDataFrame(rows, COLUMNS)).collect()
    plain = {n.words for n in PLAIN_NOTICES}
    own = sorted((str(r.doc_id), r.n_words, sorted((h.first_word, h.notice) for h in r.hits if not h.edits and h.notice in plain)) for r in found)
    assert own == sorted((str(i), len(WORD.findall(lower(t))), plain_places(t)) for i, t, *_ in rows)


def test_misspelt_notices(spark):
    """Every notice with up to its number of edits in one of its other words is found, and none with a wrong name."""
    draw, rows, expected = random.Random(4), [], {}
    for notice in NOTICES:
        for _ in range(40 if notice.edits else 0):
            words = notice.words.split()
            at = draw.choice([i for i, w in enumerate(words) if w not in notice.names and len(w) > notice.edits])
            for _ in range(draw.randint(1, notice.edits)):
                k = draw.randrange(len(words[at]))
                words[at] = words[at][:k] + draw.choice(["", "q", words[at][k] + "z"]) + words[at][k + 1 :]
            text = " ".join(words)
            expected[len(rows)] = notice, edit_distance(text, notice.words)
            rows.append((len(rows), f"Some words. {text}, and more.", "x", 1))
    wrong = ["Under the MPL license", "apache license version 3", "under the bit license", "gnu lesser public license", "cc by nd"]
    rows += [(10_000 + i, text, "x", 1) for i, text in enumerate(wrong)]
    found = {r.doc_id: r.hits for r in license_notices(spark.createDataFrame(rows, COLUMNS)).collect()}
    for i, (notice, edits) in expected.items():
        hit = next((h for h in found[i] if h.notice == notice.words), None)
        assert hit and hit.first_word == 2 and hit.edits <= edits, rows[i]
    assert not any(found[10_000 + i] for i in range(len(wrong)))


def test_empty_table(spark):
    assert license_notices(spark.createDataFrame([], COLUMNS)).collect() == []


def test_names_are_words_of_their_notice():
    for notice in NOTICES:
        assert set(notice.names) <= set(notice.words.split())
        assert b"".join(seed for _, seed in notice.seeds).decode() == notice.words
