"""Allow and block URLs by glob rules, all rules at once in a bit-parallel automaton."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import flat_texts, slices
from tidemark.session import read_table


class Rule(NamedTuple):
    """Verdict for a site and its subdomains: ``site`` is a host followed by the start of a path."""
    verdict: str
    site: str


RULES = (Rule("allow", "com/"), Rule("block", "example.com/en/"), Rule("allow", "www.example.com/en/"),
         Rule("block", "net/es/"), Rule("block", "net/fr/"))
#: Globs over host and path that mark spam where no rule fits.
SPAM_GLOBS = ("*spam*/**", "*casino*/**", "*cheap-pills*/**", "*spam*", "*casino*", "*cheap-pills*")


class Globs:
    """Glob patterns packed into 64-bit words, one bit for each of their plain characters.

    ``*`` stands for any characters but ``/`` and ``**`` for any at all.  A
    set bit says that its pattern has matched up to that character.
    """

    def __init__(self, patterns: Sequence[str]):
        plain, bits = [], {"first": [], "entry": [], "entry_host": [], "any": [], "host": [], "last": []}
        for pattern in patterns:
            raw, at, previous = pattern.encode(), 0, None
            while at < len(raw):
                stars = 2 if raw[at:at + 2] == b"**" else int(raw[at:at + 1] == b"*")
                if stars:
                    if previous is None:
                        bits["entry" if stars == 2 else "entry_host"].append(len(plain))
                    else:
                        bits["any" if stars == 2 else "host"].append(previous)
                    at += stars
                    continue
                if previous is None:
                    bits["first"].append(len(plain))
                previous = len(plain)
                plain.append(raw[at])
                at += 1
            if previous is None:
                raise ValueError("a pattern needs a character other than *")
            bits["last"].append(previous)
        self.words = max(1, -(-len(plain) // 64))
        self.last = np.array(bits["last"], np.int64)
        first, entry, entry_host, stay, stay_host = (
            self._mask(bits[k]) for k in ("first", "entry", "entry_host", "any", "host"))
        self.begin, self.follow = first, ~first
        self.reads = np.stack([self._mask([i for i, c in enumerate(plain) if c == byte]) for byte in range(256)])
        self.enters, self.enters_after_slash = entry | entry_host, entry
        self.stays = np.tile(stay | stay_host, (256, 1))
        self.stays[ord("/")] = stay

    def _mask(self, positions: list[int]) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        for i in positions:
            mask[i // 64] |= np.uint64(1 << i % 64)
        return mask

    def matches(self, column: pa.Array) -> np.ndarray:
        """One row per text and one column per pattern: whether the pattern fits the whole text."""
        data, offsets = flat_texts(column)
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        begins, lengths = offsets[:-1][order], -sizes[order]
        state = np.zeros((len(order), self.words), np.uint64)
        slashed = np.zeros((len(order), 1), bool)
        for step in range(int(sizes.max(initial=0))):
            live = int(np.searchsorted(lengths, -step, "left"))
            read, old = data[begins[:live] + step], state[:live]
            moved = old << np.uint64(1)
            moved[:, 1:] |= old[:, :-1] >> np.uint64(63)
            enter = self.begin if step == 0 else np.where(slashed[:live], self.enters_after_slash, self.enters)
            state[:live] = ((moved & self.follow | enter) & self.reads[read]) | (old & self.stays[read])
            slashed[:live, 0] |= read == ord("/")
        found = np.zeros((len(order), len(self.last)), bool)
        found[order] = (state[:, self.last // 64] >> (self.last % 64).astype(np.uint64) & np.uint64(1)).astype(bool)
        return found


def canonical(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, spam: Sequence[str] = SPAM_GLOBS) -> DataFrame:
    """Verdict on every page's URL.

    The longest rule that fits the host (or a parent domain) and the start
    of the path decides.  Where none fits, a URL that matches a ``spam``
    glob is blocked and any other allowed, also an empty one.  Returns
    page_id, host, path, rule (null if none) and verdict for every row,
    repeated rows and null ids included; other columns are ignored.
    """
    rules = sorted(rules, key=lambda rule: -len(rule.site))
    globs = Globs([g for rule in rules for g in (f"{rule.site}**", f"*.{rule.site}**")] + list(spam))
    sites = pa.array([rule.site for rule in rules] + [None], pa.string())
    verdicts = pa.array([rule.verdict for rule in rules] + ["allow", "block"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "url"):
            found = globs.matches(part.column("url"))
            by_rule = found[:, :2 * len(rules)].reshape(-1, len(rules), 2).any(2)
            which = np.where(by_rule.any(1), by_rule.argmax(1) if rules else 0, len(rules))
            is_spam = (which == len(rules)) & found[:, 2 * len(rules):].any(1)
            yield pa.RecordBatch.from_arrays(
                [part.column(c) for c in ("page_id", "host", "path")]
                + [pc.take(sites, pa.array(which)), pc.take(verdicts, pa.array(which + is_spam))],
                ["page_id", "host", "path", "rule", "verdict"])

    host, path = canonical(F.col("url"))
    pages = pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
    return pages.withColumn("url", F.concat("host", "path")).mapInArrow(
        run, "page_id long, host string, path string, rule string, verdict string")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the site rules on every page."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
