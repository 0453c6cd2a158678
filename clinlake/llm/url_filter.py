"""Web address filters whose rules are found by their rarest word.

A long rule list can't be tried on every address. Each rule is therefore filed
under one word that any address it fits must hold: the one that the fewest
addresses have. An address looks up its own words, and only the rules found
there run their regular expression. Rules that require no whole word are few,
and are tried on every address.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.llm.common import map_batches, with_columns

_WORD = "[0-9A-Za-z]+"
ADDRESS = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class SiteRule:
    """Fits a host and its subdomains if the path starts with the rule's: ``example.com/en/``."""

    text: str
    verdict: str

    def regex(self) -> str:
        return rf"[^/]*\.{re.escape(self.text)}"

    def words(self) -> set[str]:
        return _whole_words(f".{self.text}")


@dataclass(frozen=True)
class PatternRule:
    """Fits a pattern anywhere in host and path: ``*`` is any text, ``^`` one character that isn't a letter or digit, or the end."""

    text: str
    verdict: str

    def regex(self) -> str:
        meaning = {"*": ".*", "^": "(?:[^0-9A-Za-z]|$)"}
        return ".*?" + "".join(meaning.get(c) or re.escape(c) for c in self.text)

    def words(self) -> set[str]:
        return _whole_words(self.text)


Rule = SiteRule | PatternRule


def _whole_words(text: str) -> set[str]:
    """The words that stand whole in every address with this text: no letter or digit can follow or precede them."""
    return {m[0] for m in re.finditer(_WORD, text) if text[m.start() - 1 : m.start()] not in ("", "*") and text[m.end() : m.end() + 1] not in ("", "*")}


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host in lower case, and the path. Both are empty without one."""
    part = lambda i: F.coalesce(F.regexp_extract(url, ADDRESS, i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def word_counts(addresses: DataFrame, words: Iterable[str]) -> dict[str, int]:
    """In how many addresses each of ``words`` stands; at most one row per word reaches the driver."""
    wanted = F.array(*[F.lit(w) for w in sorted(words)]).cast("array<string>")
    held = F.array_intersect(F.regexp_extract_all(F.concat("host", "path"), F.lit(_WORD), F.lit(0)), wanted)
    counts = addresses.select(F.explode(held).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return {row["word"]: row["n"] for row in counts.collect()}


def index_rules(rules: Sequence[Rule], counts: dict[str, int]) -> dict[str | None, list[int]]:
    """Rule numbers by the rarest word each rule requires; under None, those that require none."""
    index: dict[str | None, list[int]] = {}
    for number, rule in enumerate(rules):
        rarest = min(rule.words(), key=lambda w: (counts.get(w, 0), w), default=None)
        index.setdefault(rarest, []).append(number)
    return index


def filter_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """Judge the ``url`` of every row by the rules.

    The longest site rule that fits decides; without one, the longest pattern
    rule; without either, the verdict is ``default``. Of equally long rules the
    first listed wins. The rules are a list in memory, sent to every task.

    Returns all rows and columns of ``pages`` and adds ``host``, ``path``,
    ``rule`` (the site rule that decided, or null), ``pattern`` (the pattern
    rule, or null) and ``verdict``; columns of these names are replaced. A null
    url, or one without ``://``, has an empty host and path. An empty table
    gives an empty result.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path}).drop("rule", "pattern", "verdict")
    # Best rules first, so the first fit decides.
    rules = sorted(rules, key=lambda r: (isinstance(r, PatternRule), -len(r.text)))
    index = index_rules(rules, word_counts(pages, set().union(*[r.words() for r in rules])) if rules else {})

    def work(batch: pa.RecordBatch) -> dict:
        words, fits = re.compile(_WORD).findall, [re.compile(r.regex(), re.DOTALL).match for r in rules]
        always = index.get(None, [])
        found: list[Rule | None] = []
        for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
            address = f".{host}{path}"
            candidates = {n for word in words(address) if word in index for n in index[word]}.union(always)
            found.append(next((rules[n] for n in sorted(candidates) if fits[n](address)), None))
        return {name: batch.column(name) for name in batch.schema.names} | {
            "rule": [r.text if isinstance(r, SiteRule) else None for r in found],
            "pattern": [r.text if isinstance(r, PatternRule) else None for r in found],
            "verdict": [r.verdict if r else default for r in found],
        }

    text = T.StringType()
    return map_batches(pages, work, with_columns(pages, rule=text, pattern=text, verdict=text))
