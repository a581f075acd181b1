"""Keep or reject documents by decision lists learned from labelled statistics."""

from __future__ import annotations

from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.expressions import let, words, written
from tidemark.session import read_table

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Statistics that rules may test, as shares or sizes that do not depend on a document's length.
FEATURES = ("symbols_per_word", "upper_share", "repeated_share", "dup_line_share", "word_length", "distinct_share",
            "marks_per_word", "lone_marks_share")
BINS = 32


def _repeated_words(tokens: Column) -> Column:
    """Words inside windows of eight words that occur at least twice in the text."""

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.when(i == 0, WINDOW).otherwise(F.least(F.lit(WINDOW), x - F.get(at, i - 1))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def twice(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(by_hash, lambda s: F.filter(s, lambda x, i: F.coalesce(x.h == F.get(s, i - 1).h, F.lit(False))
                                                | F.coalesce(x.h == F.get(s, i + 1).h, F.lit(False))))
        return let(F.sort_array(F.transform(again, lambda x: x.i)), covered)

    windows = let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - WINDOW + 1), lambda i: F.xxhash64(F.slice(h, i, WINDOW))))
    found = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(twice(h)))
    return F.when(F.size(tokens) > WINDOW, found).otherwise(0)


def with_statistics(documents: DataFrame) -> DataFrame:
    """``documents`` with a struct column ``stats`` of counts and features; a null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    without = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    counts = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.size(F.array_distinct(w)).alias("n_distinct"), _repeated_words(w).cast("long").alias("n_repeat_words")))
    lines = let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    marks = F.struct(without(r"[#*$%&|<>]+").cast("long").alias("n_symbols"), without("[A-Z]+").alias("n_upper"),
                     without("[!?#*$%&|<>]+").alias("n_marks"), without(r" [^\p{L}\p{N} ]+(?= )").alias("n_lone"))
    s = F.col("stats")
    one = lambda n: F.greatest(n, F.lit(1)).cast("double")
    features = {
        "symbols_per_word": s.n_symbols / one(s.n_words), "upper_share": s.n_upper / one(s.word_chars),
        "repeated_share": s.n_repeat_words / one(s.n_words), "dup_line_share": s.n_dup_lines / one(s.n_lines),
        "word_length": s.word_chars / one(s.n_words), "distinct_share": s.n_distinct / one(s.n_words),
        "marks_per_word": s.n_marks / one(s.n_words), "lone_marks_share": s.n_lone / one(s.n_words)}
    counted = documents.withColumns({"stats": F.struct(counts.alias("w"), lines.alias("l"), marks.alias("m"))})
    flat = F.struct(*(F.col(f"stats.{part}.{name}").alias(name) for part, names in (
        ("w", ("n_words", "word_chars", "n_distinct", "n_repeat_words")), ("l", ("n_lines", "n_dup_lines")),
        ("m", ("n_symbols", "n_upper", "n_marks", "n_lone"))) for name in names))
    return counted.withColumn("stats", flat).withColumn("stats", F.struct("stats.*", *(x.alias(n) for n, x in features.items())))


def base_failed(stats: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (stats.n_words < MIN_WORDS) | (100 * stats.n_repeat_words > MAX_REPEATED_PERCENT * stats.n_words)


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def column(self, stats: Column) -> Column:
        value = stats[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


def matches(rule: list[Condition], stats: Column) -> Column:
    found = F.lit(True)
    for condition in rule:
        found = found & condition.column(stats)
    return found


def rejected(rules: list[list[Condition]], stats: Column) -> Column:
    """The ordered rules as one conditional expression: the first that matches rejects; else the document is kept."""
    found = F.lit(False)
    for rule in reversed(rules):
        found = F.when(matches(rule, stats), True).otherwise(found)
    return found


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, min_precision: float = 0.95,
                min_rows: int = 10) -> list[list[Condition]]:
    """Learn rules that find bad documents, by sequential covering.

    ``labelled`` has doc_id, stats and quality (1 good, 0 bad).  Two thirds
    of the rows grow a rule, condition by condition, by the gain in
    information about bad rows; the rest prune its last conditions.  A rule
    that is right on ``min_precision`` of the rows it rejects joins the list,
    and the next one learns from the rows left over.  Each step counts all
    rows in Spark, per feature and bin; only those counts reach the driver.
    """
    stats = F.col("stats")
    bad = (F.col("quality") == 0).cast("long")
    rows = written(labelled.where("quality IS NOT NULL").select(
        bad.alias("bad"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grow"), F.struct(*(stats[f].alias(f) for f in FEATURES)).alias("stats")), "labelled")
    at = [i / BINS for i in range(1, BINS)]
    limits = rows.agg(*(F.percentile_approx(stats[f], at, 1000).alias(f) for f in FEATURES),
                      *(F.percentile_approx(F.when(F.col("bad") == 1, stats[f]), at, 1000).alias(f"bad_{f}") for f in FEATURES)).first()
    edges = {f: sorted({*(limits[f] or []), *(limits[f"bad_{f}"] or [])}) for f in FEATURES}
    smaller = lambda value: lambda limit: limit < value
    bins = F.array(*(F.struct(F.lit(f).alias("feature"), F.size(F.filter(
        F.array(*map(F.lit, edges[f])).cast("array<double>"), smaller(stats[f]))).alias("bin")) for f in FEATURES))
    rows = written(rows.withColumn("bins", bins), "labelled")
    rules: list[list[Condition]] = []
    while len(rules) < max_rules:
        left = rows.where(~rejected(rules, stats))
        rule: list[Condition] = []
        for _ in range(max_conditions):
            counts = left.where("grow").where(matches(rule, stats)).select("bad", F.explode("bins").alias("b")).groupBy(
                "b.feature", "b.bin").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()
            best = _best_condition(counts, edges, min_rows)
            if best is None:
                break
            rule.append(best)
        if not rule:
            break
        tried = [matches(rule[:k], stats).cast("long") for k in range(1, len(rule) + 1)]
        n = left.agg(*(F.sum(t * w * g) for t in tried for g in ((~F.col("grow")).cast("long"), F.lit(1)) for w in (F.lit(1), F.col("bad")))).first()
        scores = [((n[4 * k + 1] + 1) / (n[4 * k] + 2), -k) for k in range(len(rule))]
        length = 1 - max(scores)[1]
        total, right = n[4 * length - 2], n[4 * length - 1]
        if total < min_rows or right < min_precision * total:
            break
        rules.append(rule[:length])
    return rules


def _best_condition(counts: list, edges: dict[str, list[float]], min_rows: int) -> Condition | None:
    """The threshold that gains most information about the bad rows, or none if no threshold helps."""
    best, found = 1e-9, None
    for feature, limits in edges.items():
        bins = [(0, 0)] * (len(limits) + 1)
        for row in counts:
            if row.feature == feature:
                bins[row.bin] = (row.bad, row.n)
        all_bad, all_n = (sum(x) for x in zip(*bins))
        if not all_bad or all_bad == all_n:
            continue
        bad = n = 0
        for k, limit in enumerate(limits):
            bad, n = bad + bins[k][0], n + bins[k][1]
            for above, b, m in ((False, bad, n), (True, all_bad - bad, all_n - n)):
                if b and m >= min_rows:
                    gain = b * (log2(b / m) - log2(all_bad / all_n))
                    if gain > best:
                        best, found = gain, Condition(feature, above, float(limit))
    return found


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every document: doc_id, n_words to n_repeat_words, base_failed, kept.

    Fixed rules reject documents of under 20 words or with over 30 % of
    their words in repeated windows; a decision list learned from ``labels``
    (doc_id, quality) judges the rest.  Without labelled rows only the fixed
    rules apply.  Null ids and repeated rows are judged like any other; an
    empty table gives no rows; other columns are ignored.
    """
    found = written(with_statistics(documents.select("doc_id", "text")).drop("text"), "statistics")
    rules = learn_rules(found.join(labels.select("doc_id", "quality"), "doc_id"))
    s = F.col("stats")
    return found.select("doc_id", s.n_words.alias("n_words"), s.word_chars.alias("word_chars"), s.n_symbols.alias("n_symbols"),
                        s.n_dup_lines.alias("n_dup_lines"), s.n_repeat_words.alias("n_repeat_words"), base_failed(s).alias("base_failed"),
                        (~base_failed(s) & ~rejected(rules, s)).alias("kept"))


def _label_sample(labels: DataFrame, max_rows: int) -> DataFrame:
    """(doc_id, quality) of about ``max_rows`` documents, chosen by a hash of their id; of repeated labels the worst counts."""
    labelled = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    step = max(1000, round(labelled.count() / max_rows * 1000))
    return labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) < 1000)


def keep_good(documents: DataFrame, labels: DataFrame, max_labels: int = 50_000) -> DataFrame:
    """The rows of ``documents`` that pass the fixed rules and a decision list, with their columns.

    Every document is judged.  The list is learned from about ``max_labels``
    labelled documents, few enough to send their labels to every task, so
    texts are never shuffled.  Null texts count as empty, and rows with null
    or repeated ids are judged like any other.
    """
    labelled = documents.select("doc_id", "text").join(F.broadcast(_label_sample(labels, max_labels)), "doc_id")
    rules = learn_rules(with_statistics(labelled))
    s = F.col("stats")
    judged = with_statistics(documents.select("text", F.struct("*").alias("document")))
    return judged.where(~base_failed(s) & ~rejected(rules, s)).select("document.*")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
