"""MinHash near-duplicate groups against all pairs of shingle sets (all texts are made up for the tests)."""

import random

from formshred.llm import minhash

SCHEMA = "doc_id long, text string, root string"


def shingles(text):
    words = (text or "").lower().split()
    return set(zip(words, words[1:])) if len(words) > 1 else set(words)


def groups(rows):
    """The smallest id that each row reaches by links of at least 80 hundredths."""
    sets = [shingles(text) for _, text, _ in rows]
    ids = [row[0] for row in rows]
    found = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and 100 * len(one & other) >= 80 * len(one | other) and found[i] != found[j]:
                found = [found[j] if x == found[i] else x for x in found]
    return [min(ids[j] for j, x in enumerate(found) if x == own) for own in found]


def test_groups_match_all_pairs(spark):
    chance = random.Random(5)
    rows = [(1, None, "x"), (2, "", None), (3, " \n", "x"), (4, "One", "x"), (5, "one ", "x"), (6, "One two", "x"), (6, "One two", "x")]
    # Families of copies with few to many edits: some link to all others, some to a few, some to none.
    for family in range(3):
        base = [f"word{family}x{i}" for i in range(80)]
        for _ in range(50):
            words = base[:]
            for place in chance.sample(range(80), chance.randrange(14)):
                words[place] = f"edit{chance.randrange(10**6)}"
            rows.append((len(rows) + 10, " ".join(words), "x"))
    long = " ".join(f"w{i}" for i in range(30_000))
    rows += [(900, long, "x"), (901, long + " end", "x"), (902, long[: len(long) // 2], "x")]
    found = minhash.near_copy_groups(spark.createDataFrame(rows, SCHEMA), "text").collect()
    expected = sorted((row[0], len(shingles(row[1])), root, row[0] == root) for row, root in zip(rows, groups(rows), strict=True))
    assert sorted(map(tuple, found)) == expected


def test_long_lists_in_parts_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(minhash, "MEMBERS", 15)
    chance = random.Random(6)
    base = [f"word{i}" for i in range(100)]
    rows = []
    # Most of these copies are a little less alike than a link takes.
    for number in range(90):
        edits = set(chance.sample(range(100), chance.choice([2, 7, 8, 9, 10])))
        rows.append((number, " ".join(f"edit{number}x{i}" if i in edits else base[i] for i in range(100)), "x"))
    found = minhash.near_copy_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = groups(rows)
    assert 1 < len(set(expected)) and {r.doc_id: r.component_id for r in found} == dict(enumerate(expected))


def test_empty_table_and_null_ids(spark):
    assert minhash.near_copy_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(None, "a b c", "x"), (7, "a b c", "x")], SCHEMA)
    assert {tuple(r) for r in minhash.near_copy_groups(rows).collect()} == {(None, 2, 7, False), (7, 2, 7, True)}
