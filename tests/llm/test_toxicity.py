"""Toxicity scores on held-out rows.  The insults are made up for the tests."""

import os

from pyspark.sql import functions as F

from tidemark.llm.toxicity import Lexicon, density, folded, learn_lexicon, scored, toxicity_scores


def test_folding_and_exceptions():
    lexicon = Lexicon({" grump": 3.0, " grumpy ": 5.0}, [" grumpy cat "], 1, 0)
    weigh = lambda text: density(lexicon.automaton(), folded(text))
    assert weigh("a GRUMP!") > 0 and weigh("gr​umр") == weigh("grump") and weigh("ＧＲＵＭＰ") == weigh("grump")
    assert weigh("you grumpy one") > weigh("you grumps one") > 0
    assert weigh("the grumpy cat sat") == weigh("hagrump") == weigh("") == weigh(None) == 0
    assert weigh("grump " + "fine " * 500) < weigh("grump fine")


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (None, "", 5), (2, "word " * 50000, 5), (2, "x", 5)], "doc_id long, text string, score int")
    labels = docs.select("doc_id", "text", F.lit(None).cast("int").alias("toxic"))
    assert all(0 <= r.score < 0.5 for r in scored(docs, learn_lexicon(labels)).collect())
    assert scored(docs.limit(0), learn_lexicon(labels)).count() == 0


def test_held_out_accuracy(spark, sf0001):
    root = os.path.join(os.path.dirname(sf0001), "sf0.1")
    found = toxicity_scores(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    rates = {r.toxic: r.rate for r in found.groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()}
    assert rates[1] > 0.75 and rates[0] < 0.03
