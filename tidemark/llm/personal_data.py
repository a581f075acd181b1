"""Find personal data by fixed patterns, and further identifiers by the contexts such data appears in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.expressions import let, running, written
from tidemark.session import read_table

#: Kinds in output order.  After a match the next one may begin at once (\G);
#: else only at the start of a run of its characters, which spares retries.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:\G|(?<![0-9]))[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Texts without this cannot hold the kind at all.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][0-9 -]{11}", "phone": r"\+[0-9]"}
BYTE_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$"
#: What a context may reveal: a word of eight or more letters, digits, - and _, with a digit among them.
IDENTIFIER = r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+"
#: Long hexadecimal keys are seeds too, beside the fixed kinds.
SEED_KEY = "^[0-9A-Fa-f]{32,}$"
#: The context of an identifier, read backwards: the marks before it and the word before those, such as ``token = "``.
CONTEXT = r"^([^\p{L}\p{N}]{1,5}\p{L}++)"
BLOCK = 1000


def located(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` as structs of start, end (code points, end exclusive), value and context."""

    def placed(both: Column) -> Column:
        """Matches from their values and the texts before each."""
        lengths = F.zip_with(both.before, both.value, lambda before, value: F.length(before) + F.length(value))
        context = lambda before: F.lower(F.reverse(F.regexp_extract(F.reverse(before), CONTEXT, 1)))
        return let(running(lengths, lambda a, b: a + b, F.lit(0)), lambda ends: F.transform(both.value, lambda value, i: F.struct(
            (F.get(ends, i) - F.length(value)).alias("start"), F.get(ends, i).alias("end"), value.alias("value"),
            context(F.get(both.before, i)).alias("context"))))

    empty = F.array().cast("array<struct<start: int, end: int, value: string, context: string>>")
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(values, lambda v: F.when(F.size(v) == 0, empty).otherwise(let(F.struct(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(v)).alias("before"), v.alias("value")), placed)))


def apart(found: Column, others: Column) -> Column:
    """Those of ``found`` that overlap none of ``others``.  Neither needs an order; ``found`` must not overlap itself."""
    # In this order, what may reach into a match has begun before the match's own entry.
    begun = F.transform(others, lambda y: F.struct(y.start.alias("at"), F.lit(1).alias("other"), y.end.alias("reach"), F.lit(-1).alias("which")))
    ended = F.transform(found, lambda x, i: F.struct(x.end.alias("at"), F.lit(0).alias("other"), F.lit(0).alias("reach"), i.alias("which")))
    free = let(F.sort_array(F.concat(begun, ended)), lambda entries: let(
        running(F.transform(entries, lambda e: e.reach), lambda a, b: F.greatest(a, b), F.lit(0)), lambda reaches: F.filter(
            entries, lambda e, i: (e.which >= 0) & (F.get(reaches, i) <= F.get(found, e.which).start))))
    return F.when((F.size(found) == 0) | (F.size(others) == 0), found).otherwise(F.transform(free, lambda e: F.get(found, e.which)))


def _between(blocks: Column, start: Column, end: Column) -> Column:
    """The text from ``start`` to ``end``, from blocks of ``BLOCK`` characters, so that no other part is read."""
    first = F.floor(start / BLOCK).cast("int")
    part = F.array_join(F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1), "")
    return F.when(end > start, F.substring(part, start % BLOCK + 1, end - start)).otherwise("")


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]+", "")
    if kind == "ip":
        return value.rlike(BYTE_PARTS)
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def with_entities(documents: DataFrame) -> DataFrame:
    """``documents`` with ``base`` (valid matches by kind, then start) and ``maybe`` (other identifiers)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<struct<kind: string, start: int, end: int, value: string, context: string>>")

    def entities(kind: str, pattern: str, hint: str) -> Column:
        some = F.filter(located(text, pattern), lambda x: _valid(kind, x.value))
        return F.when(text.rlike(hint), F.transform(some, lambda x: F.struct(
            F.lit(kind).alias("kind"), x.start.alias("start"), x.end.alias("end"), x.value.alias("value"), x.context.alias("context")))).otherwise(none)

    found = documents.withColumn("base", F.concat(*(entities(k, p, HINTS[k]) for k, p in PATTERNS.items())))
    free = let(F.struct("base", entities("identifier", IDENTIFIER, "[0-9]").alias("maybe")), lambda both: apart(both.maybe, both.base))
    return found.withColumn("maybe", free)


def trusted_contexts(found: DataFrame, rounds: int = 3, min_score: float = 0.8, min_values: int = 5) -> DataFrame:
    """Contexts that mostly precede personal data, from a graph of contexts and the values they precede.

    Seeds (the fixed kinds and long keys) have score 1.  In each round a
    context scores the mean of its distinct values, counting one unknown
    value more, and a value that is no seed takes the best score among its
    contexts.  Returns ``context`` of those that end at ``min_score`` or more
    with at least ``min_values`` values.
    """
    edges = written(found.select(F.explode(F.concat("base", "maybe")).alias("x")).where("x.context != ''").groupBy(
        "x.context", F.xxhash64("x.value").alias("value")).agg(
        F.max(((F.col("x.kind") != "identifier") | F.col("x.value").rlike(SEED_KEY)).cast("double")).alias("seed")), "contexts")
    scored = edges.withColumn("score", F.col("seed"))
    for step in range(rounds):
        contexts = scored.groupBy("context").agg((F.sum("score") / (F.count("*") + 1)).alias("trust"), F.count("*").alias("n"))
        if step < rounds - 1:
            values = edges.where("seed = 0").join(contexts.where(F.col("n") >= min_values), "context").groupBy("value").agg(F.max("trust").alias("best"))
            scored = written(edges.join(values, "value", "left").withColumn("score", F.greatest("seed", F.coalesce("best", F.lit(0.0)))).drop("best"), "contexts")
    return contexts.where((F.col("trust") >= min_score) & (F.col("n") >= min_values)).select("context")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` without ``text``, but with ``entities``: kind, start and end of all personal data, by kind, then start.

    Kinds are email, ip, card, phone, and identifier for what only its
    context gives away.  Positions count code points, the end excluded.  A
    null text holds none; repeated rows and null ids are searched like any
    other; an empty table gives no rows.  A column ``entities`` is replaced.
    """
    columns = [c for c in documents.columns if c not in ("text", "entities")]
    inner = [f"c{i}" for i in range(len(columns))]
    renamed = documents.select(*(F.col(f"`{c}`").alias(i) for c, i in zip(columns, inner)), F.col("text"))
    found = written(with_entities(renamed).drop("text").withColumn("row", F.monotonically_increasing_id()), "entities")
    # A key keeps its context in every row it occurs in, so only rows with other identifiers need the join.
    some = found.where(F.size("maybe") > 0).select("row", F.explode("maybe").alias("x")).withColumn("context", F.col("x.context"))
    more = some.join(trusted_contexts(found), "context").groupBy("row").agg(F.sort_array(F.collect_list("x")).alias("more"))
    both = found.where(F.size("maybe") > 0).join(more, "row", "left").select(
        *inner, F.concat("base", F.coalesce("more", F.array().cast(found.schema["base"].dataType))).alias("entities"))
    alone = found.where(F.size("maybe") == 0).select(*inner, F.col("base").alias("entities"))
    return alone.union(both).select(*(F.col(i).alias(c) for c, i in zip(columns, inner)), F.transform(
        "entities", lambda x: F.struct(x.kind.alias("kind"), x.start.alias("start"), x.end.alias("end"))).alias("entities"))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with every piece of personal data in ``text`` replaced by its kind, as in ``<EMAIL>``.

    Of pieces that overlap, the first names the kind.  All other columns stay
    as they are, and so do texts without personal data, nulls included.
    """
    text, length = F.col("document.text"), F.length("document.text")
    by_start = F.sort_array(F.transform("entities", lambda x: F.struct(x.start.alias("start"), x.end.alias("end"), x.kind.alias("kind"))))

    def masked(parts: Column) -> Column:
        """Each piece's kind after the text since the furthest end before it; then the rest."""
        ends = running(F.transform(parts.found, lambda x: x.end), lambda a, b: F.greatest(a, b), F.lit(0))
        return let(ends, lambda ends: F.concat(F.array_join(F.transform(parts.found, lambda x, i: let(
            F.coalesce(F.get(ends, i - 1), F.lit(0)), lambda done: F.when(x.start < done, "").otherwise(
                F.concat(_between(parts.blocks, done, x.start), F.lit("<"), F.upper(x.kind), F.lit(">"))))), ""),
            _between(parts.blocks, F.element_at(ends, -1), length)))

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    found = find_personal_data(documents.select("text", F.struct("*").alias("document")))
    new = F.when(F.size("entities") > 0, let(F.struct(by_start.alias("found"), blocks.alias("blocks")), masked)).otherwise(text)
    return found.select(*[(new if c == "text" else F.col(f"document.`{c}`")).alias(c) for c in documents.columns])


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    told = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    count = lambda kind: F.size(F.filter("entities", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("entities", lambda x: x.kind != "identifier")
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(told(base), 256).alias("base_sha256"), told(F.col("entities")).alias("spans"))
