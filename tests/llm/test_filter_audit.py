"""Filter interactions against filters applied one after another to made-up texts."""

import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa

from tidemark.llm.filter_audit import STATISTICS, count_features, filter_audit

WORD = re.compile("[^\x20\x09-\x0d]+")


def made_up_texts():
    rng = random.Random(5)
    words = ["a", "The", "été", "x" * 9, "x" * 8 + "y", "x" * 17, "x" * 16 + "z", "𝄞𝄞𝄞", "#tag", "A B", " ", "UPPER", "\0", "\x1f"]
    texts = [None, "", " ", "\n\t", "one", "one one", " é", "\x85", "word " * 400, "long" * 50_000]
    texts += ["".join(rng.choice(words) + rng.choice(" \n\t\r\v\f") for _ in range(rng.randrange(300))) for _ in range(60)]
    return texts + [" ".join(str(i * k) for i in range(120)) for k in (1, 2, 3)] + [" ".join(f"{i}#" for i in range(120))]


def plain_statistics(text):
    words = WORD.findall(text or "")
    return (len(words), len(set(words)), len(re.findall("[A-Z]", text or "")), len(text or ""), len(re.findall(r"[#$%&*|]", text or "")))


def test_counts_equal_plain_ones():
    texts = made_up_texts()
    found = count_features(pa.array(texts))
    assert list(zip(*[found[n].tolist() for n in STATISTICS])) == [plain_statistics(t) for t in texts]
    sliced = count_features(pa.array(texts).slice(11, 20))
    assert sliced["n_distinct"].tolist() == found["n_distinct"][11:31].tolist()
    assert all(len(x) == 0 for x in count_features(pa.array([], pa.string())).values())


def plain_audit(documents, labels):
    smallest = {}
    for doc_id, text, _ in documents:
        smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    rows, shapley = Counter(), Counter()
    parts = {lang or "" for _, _, lang in documents}
    orders = ["".join(p) for p in permutations("ABCDE")]
    for doc_id, text, lang in documents:
        n, distinct, capitals, chars, symbols = plain_statistics(text)
        fails = dict(A=n < 100, B=100 * distinct < 80 * n, C=100 * capitals > 10 * chars, D=symbols > 0, E=smallest[text or ""] < doc_id)
        quality, toxic = labels.get(doc_id, (0, 0))
        for order in orders:
            gone = False
            for step, letter in enumerate(order, 1):
                at = (lang or "", order, step)
                if fails[letter]:
                    rows[*at, "redundant" if gone else "removed"] += 1
                    if not gone:
                        rows[*at, "good_lost"] += quality == 1
                        rows[*at, "toxic_lost"] += toxic == 1
                        shapley[lang or "", letter] += 1
                    gone = True
                rows[*at, "unique_fails"] += fails[letter] and sum(fails.values()) == 1
                rows[*at, "kept"] += not gone
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    return {(p, o, s): (*[rows[p, o, s, n] for n in names], shapley[p, o[s - 1]]) for p in parts for o in orders for s in range(1, 6)}


def test_audit_equals_filtering_in_every_order(spark, tmp_path):
    texts = made_up_texts()
    texts += texts[:30] + [texts[20]] * 40
    documents = [(i * 7 % 1009, t, [None, "", "en", "de"][i % 4]) for i, t in enumerate(texts)]
    labels = {d[0]: (i % 2, i % 3 % 2) for i, d in enumerate(documents) if i % 5}
    columns = "doc_id long, text string, lang string"
    (spark.createDataFrame([(*d, "x", 1) for d in documents], columns + ", failed string, good int")
     .repartition(5).write.parquet(str(tmp_path / "documents.parquet")))
    spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, None)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit(spark, str(tmp_path)).collect()}
    assert found == plain_audit(documents, labels)


def test_no_documents_give_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert filter_audit(spark, str(tmp_path)).collect() == []
