"""SimHash groups against a brute-force comparison of all pairs."""

import random

from xxhash import xxh64_intdigest

from tidemark.llm.simhash import keep_one, near_duplicates


def brute(rows, k=4, bits=4):
    prints = {}
    for i, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "")
        for c in "\t\n\x0b\x0c\r":
            words = words.replace(c, " ")
        words = [w for w in words.split(" ") if w]
        grams = [" ".join(words[j:j + k]) for j in range(max(1, len(words) - k + 1))] if words else []
        hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and group[b] < group[a]:
                    group[a], changed = group[b], True
    return {i: (prints[i], group[i]) for i in prints}


def test_groups_match_all_pairs(spark):
    dice = random.Random(5)
    base = [" ".join(dice.choices("ab cd ef gh éa xx yy zz".split(), k=200)) for _ in range(6)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One"), (4, "one"), (5, "a b c"), (6, " "), (7, "long " * 30000)]
    for i in range(8, 90):
        words = dice.choice(base).split()
        for _ in range(dice.choice([0, 0, 1, 1, 2, 30])):
            words[dice.randrange(len(words))] = "new"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame([(i, t, 1, t) for i, t in rows], "doc_id long, text string, fingerprint int, component string")
    found = {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == brute(rows)


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b")], schema)).collect()
    assert len(rows) == 3 and {r.component_id for r in rows} == {3}


def test_one_row_of_each_group_is_kept(spark):
    rows = [(3, "a b", 1), (3, "a b", 1), (5, "A b", 2), (None, "a b", 3),
            (None, "one two three", 4), (None, "one two three", 4), (None, "quite another text", 5), (9, None, 6), (9, "", 6)]
    kept = keep_one(spark.createDataFrame(rows, "doc_id long, text string, row int"))
    assert kept.columns == ["doc_id", "text", "row"]
    assert sorted((r.row, r.doc_id) for r in kept.collect()) == [(1, 3), (4, None), (5, None), (6, 9)]
    assert keep_one(spark.createDataFrame([], "doc_id long, text string")).count() == 0
