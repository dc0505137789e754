"""Allow and block page addresses by rules, without a join.

A rule is a host and a folder, like ``example.com/en/``, and fits that host and
its subdomains. The list of rules becomes a cascade of Bloom filters. Its first
filter holds the listed keys; it also lets some keys pass that are not listed.
The second filter holds those, the third the listed keys that pass the second,
and so on until nothing is wrong any more. As every key that the table can ask
for was tried while building it, the answers for that table are exact, though
only a few bits for each rule are sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read
from .words import mix, split_words

MAX_RULES = 20_000_000  # about 20 to 40 bits each are sent to every task
_ANY_BYTE = np.ones(256, dtype=bool)

#: Rules of the shared block list, longest match first: host and folder, and what happens to addresses below it.
LANGUAGE_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def codes_of(keys: list[str]) -> np.ndarray:
    """A 64-bit code for each key; no key is empty."""
    return split_words(pa.array(keys, pa.string()), _ANY_BYTE).codes


class BloomFilter:
    """A set of codes in a bit array; ``rate`` is the share of other codes that it lets pass."""

    def __init__(self, codes: np.ndarray, rate: float, level: int):
        self.hashes = max(1, round(-log2(rate)))
        self.bits = max(64, ceil(len(codes) * -log(rate) / log(2) ** 2))
        self.level = level
        self.table = np.zeros(self.bits, dtype=bool)
        for place in self._places(codes):
            self.table[place] = True
        self.table = np.packbits(self.table)

    def _places(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        for k in range(self.hashes):
            yield (mix(codes + np.uint64(1000 * self.level + k + 1)) % np.uint64(self.bits)).astype(np.int64)

    def passes(self, codes: np.ndarray) -> np.ndarray:
        found = np.ones(len(codes), dtype=bool)
        for place in self._places(codes):
            found &= (self.table[place >> 3] >> (7 - (place & 7)) & 1).astype(bool)
        return found


def further_levels(first: BloomFilter, listed: np.ndarray, wrong: np.ndarray) -> list[BloomFilter]:
    """Filters until no listed code and none of the ``wrong`` ones that pass the first is mistaken."""
    levels, inside, outside = [first], wrong, listed
    while len(inside):
        levels.append(BloomFilter(inside, 0.5, len(levels)))
        inside, outside = outside[levels[-1].passes(outside)], inside
    return levels


def member(levels: list[BloomFilter], codes: np.ndarray) -> np.ndarray:
    """Whether each code is listed: the first filter that stops it decides."""
    answer, open_ = np.zeros(len(codes), dtype=bool), np.arange(len(codes))
    for k, level in enumerate(levels):
        passed = level.passes(codes[open_])
        answer[open_[~passed]] = k % 2 == 1
        open_ = open_[passed]
    answer[open_] = len(levels) % 2 == 1
    return answer


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null and without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    lower = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_keys(host: str, path: str, labels: int, folders: int) -> list[str]:
    """Every rule that would fit: up to ``labels`` last labels of the host, and ``folders`` first folders of the path; longest first."""
    names = host.split(".") if host else []
    hosts = [".".join(names[-n:]) for n in range(min(labels, len(names)), 0, -1)]
    ends, at = [], path.find("/")
    while at >= 0 and len(ends) < folders:
        ends.append(at + 1)
        at = path.find("/", at + 1)
    return sorted((name + path[:end] for name in hosts if name for end in ends), key=len, reverse=True)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], default: str = "allow") -> DataFrame:
    """The verdict on each address in ``pages`` (page_id, url; other columns are not read).

    ``rules`` are (host and folder, verdict) with a ``/`` at the end of each
    folder; the verdicts are allow and block. The longest rule that fits wins,
    of equally long ones that with the longer host. Returns page_id, host, path,
    rule (null if none fits) and verdict (``default`` if none fits). Null
    addresses and those without ``://`` have an empty host and path, which no
    rule fits. Repeated rows stay.
    """
    names = [rule for rule, _ in rules]
    if len(set(names)) < len(names) or not all("/" in x[1:] and x.endswith("/") for x in names):
        raise ValueError("rules are distinct and have a host and a folder that ends with /")
    if len(names) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules are sent to the tasks")
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    result = f"page_id {pages.schema['page_id'].dataType.simpleString()}, host string, path string, rule string, verdict string"
    if not names:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    labels = max(x.partition("/")[0].count(".") + 1 for x in names)
    folders = max(x.count("/") for x in names)
    listed, blocked = codes_of(names), np.array([verdict == "block" for _, verdict in rules])
    tried = F.least(F.size(F.split("host", r"\.")), F.lit(labels)) * F.least(F.size(F.split("path", "/")), F.lit(folders))
    universe = parts.agg(F.sum(tried.cast("long"))).first()[0] or 1
    first = BloomFilter(listed, min(0.5, len(names) / 2**0.5 / universe), 0)

    def candidates(rows: pd.DataFrame) -> tuple[list[str], np.ndarray]:
        found = [rule_keys(h, p, labels, folders) for h, p in zip(rows["host"], rows["path"])]
        return [x for own in found for x in own], np.repeat(np.arange(len(found)), [len(own) for own in found])

    def passing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            codes = np.unique(codes_of(candidates(rows)[0]))
            codes = codes[first.passes(codes)]
            yield pd.DataFrame({"code": codes[~np.isin(codes, listed)].view(np.int64)})

    # The first filter is made so sharp that fewer keys pass it wrongly than there are rules.
    wrong = parts.select("host", "path").mapInPandas(passing, "code long").distinct().toPandas()["code"]
    cascade = further_levels(first, listed, wrong.to_numpy(dtype=np.int64).view(np.uint64))
    block_filter = BloomFilter(listed[blocked], 0.5, 0)
    block = further_levels(block_filter, listed[blocked], listed[~blocked & block_filter.passes(listed)])

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            keys, row = candidates(rows)
            codes = codes_of(keys)
            hit = np.flatnonzero(member(cascade, codes))
            hit = hit[np.unique(row[hit], return_index=True)[1]]  # the longest of each row
            rule, verdict = np.full(len(rows), None, dtype=object), np.full(len(rows), default, dtype=object)
            rule[row[hit]] = [keys[k] for k in hit]
            verdict[row[hit]] = np.where(member(block, codes[hit]), "block", "allow")
            yield rows.assign(rule=rule, verdict=verdict)

    return parts.mapInPandas(judge, result)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every address of the pages table by the language rules."""
    return judge_urls(read(spark, data_dir, "pages"), LANGUAGE_RULES)
