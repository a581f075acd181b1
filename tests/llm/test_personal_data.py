"""Personal data against plain regular expressions.  All of it is made up for the tests."""

import random
import re

from tidemark.llm.personal_data import find_personal_data, mask_personal_data

KINDS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def brute(text):
    return [(k, m.start(), m.end()) for k, p in KINDS.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def test_fixed_kinds_match_plain_patterns(spark):
    dice = random.Random(8)
    bits = ["a.b@c.de", "@", "x@y", "_z@q-1.org", "1.2.3.4", "999.1.1.1", "0001.2.3.255", ".5", "4111 1111 1111 1111", "4111111111111112",
            "+1 (017) 555-7713", "+1-2", "é", "𝄞", " ", " ", "\n", "-", "0" * 13, "79927398713", ",", "tel", "5500-0000-0000-0004"]
    texts = [None, "", "@" * 50, "1" * 3000, "1-" * 9000, "a" * 20000 + "@", "+" + "1 " * 4000] + [
        "".join(dice.choices(bits, k=dice.randrange(25))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, base string, entities int")
    found = {r.doc_id: [tuple(x) for x in r.entities if x.kind != "identifier"] for r in find_personal_data(docs).collect()}
    assert found == {i: brute(t) for i, t in enumerate(texts)}
    assert find_personal_data(docs.limit(0)).count() == 0


def test_many_numbers_in_one_text(spark):
    text = " ".join(f"10.0.{i % 256}.{i % 200} id-{i:07d} é" for i in range(50_000)) + " mail a@b.cd"
    docs = spark.createDataFrame([(1, text, 5)], "doc_id long, text string, entities int")
    found = find_personal_data(docs).first()
    assert [tuple(x) for x in found.entities if x.kind != "identifier"] == brute(text)
    masked = mask_personal_data(docs).first()
    assert masked.entities == 5 and masked.text.endswith(" mail <EMAIL>")
    assert masked.text.count("<IP>") == 50_000 and "10.0." not in masked.text


def test_masks_leave_all_else_alone(spark):
    dice = random.Random(4)
    bits = ["a.b@c.de", "1.2.3.4", "4111 1111 1111 1111", "+1 (017) 555-7713", "é", "𝄞" * 700, " ", "\n", "x " * 900, "+1.2.3.4.5.6.7.8.9"]
    texts = [None, "", "no data"] + ["".join(dice.choices(bits, k=dice.randrange(30))) for _ in range(150)]

    def plain(text):
        out, done = [], 0
        for start, end, kind in sorted((s, e, k) for k, s, e in brute(text)):
            if start >= done:
                out += [text[done:start], f"<{kind.upper()}>"]
            done = max(done, end)
        return None if text is None else "".join([*out, text[done:]])

    docs = spark.createDataFrame([(i, t, f"e{i}", i) for i, t in enumerate(texts)], "doc_id long, text string, entities string, base int")
    assert sorted(map(tuple, mask_personal_data(docs).collect())) == [(i, plain(t), f"e{i}", i) for i, t in enumerate(texts)]


def test_contexts_reveal_unseen_identifiers(spark):
    key = lambda i: f"{i:02x}" * 20
    texts = [f"then token = \"{key(i)}\" end" for i in range(20, 50)] + ["my token = \"ab12-cd34\"", "page number-2024 of", "mail me@x.org"]
    texts += [f"the part number-{i:04d} of it" for i in range(30)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    masked = mask_personal_data(docs)
    rows = {r.doc_id: r.text for r in masked.collect()}
    assert masked.columns == docs.columns
    assert rows[0] == "then token = \"<IDENTIFIER>\" end" and rows[30] == "my token = \"<IDENTIFIER>\""
    assert rows[31] == texts[31] and rows[32] == "mail <EMAIL>" and rows[40] == texts[40]
