"""Quality statistics against plain counts, and learned rules on held-out rows."""

import os
import random
import re

from pyspark.sql import functions as F

from tidemark.llm.quality_rules import FEATURES, judge_quality, keep_good, learn_rules


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_statistics_match_plain_counts(spark):
    dice = random.Random(3)
    texts = [None, "", " \n ", "a", "a b c d e f g h", "a " * 9, "x y\n" * 12, "é|ü <b> $5\n\n \n\x0b", "w " * 400 + "end"]
    for _ in range(60):
        line = " ".join(dice.choices("aa b# éé C* d e f g h".split(), k=9))
        texts.append("\n".join(dice.choice([line, " ".join(dice.choices("p q r s t u".split(), k=dice.randrange(30)))]) for _ in range(5)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, stats string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = judge_quality(docs, labels)
    rows = {r[0]: tuple(r[1:7]) for r in found.collect()}
    assert rows == {i: brute(t) for i, t in enumerate(texts)}
    kept = keep_good(docs, labels)
    assert found.where("kept").count() == sum(not brute(t)[-1] for t in texts)
    assert sorted(map(tuple, kept.collect())) == [(i, t, "x") for i, t in enumerate(texts) if not brute(t)[-1]]
    assert judge_quality(docs.limit(0), labels).count() == 0


def test_a_sample_of_labels_teaches_the_same(spark):
    rows = [(i, " ".join(f"{'X*' if i % 3 == 0 else 'w'}{j}" for j in range(30 + i % 50)), i % 3 and 1) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, "a " * 9), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] * 2 + [(None, 0)], "doc_id long, quality int")
    good = {i for i, _, quality in rows if quality}
    assert {r.doc_id for r in keep_good(docs, labels, max_labels=300).collect()} == good
    assert {r.doc_id for r in keep_good(docs, labels).collect()} == good


def test_rules_find_a_planted_conjunction(spark):
    value = lambda f, k: (F.xxhash64("id", F.lit(k)) % 1000 / 1000.0).alias(f)
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.struct(*(value(f, k) for k, f in enumerate(FEATURES))).alias("stats"))
    bad = (F.col("stats.word_length") > 0.5) & (F.col("stats.upper_share") <= 0.2)
    rules = learn_rules(rows.withColumn("quality", F.when(bad, 0).otherwise(1)), min_precision=0.9)
    assert {c.feature for c in rules[0]} == {"word_length", "upper_share"}


def test_rules_hold_on_unseen_rows(spark, sf0001):
    root = os.path.join(os.path.dirname(sf0001), "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    found = judge_quality(docs, labels.where("doc_id % 5 > 0")).join(labels.where("doc_id % 5 = 0"), "doc_id").where("NOT base_failed")
    good, bad = (found.where(f"quality = {q}").agg(F.avg(F.col("kept").cast("int"))).first()[0] for q in (1, 0))
    assert good > 0.98 and bad < 0.3
