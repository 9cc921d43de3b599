"""Allow or block URLs by hand-written rules, and by what these imply for all other URLs.

The URLs that a rule decides are labelled examples. Spark's FP-growth mines from them
which combinations of URL tokens go with a verdict. Combinations with enough support
and confidence become rules too; each is filed under its rarest token, so that a URL
meets only the few that may apply. The most confident one that fits decides.

Only mining uses a bounded sample of the labelled URLs. A null URL, or one without
``://``, has neither host nor path, so only mined rules may fit it. Repeated rows each
get their row, an empty table gives an empty result, and columns beside ``page_id``
and ``url`` are not read.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

ALLOW, BLOCK = "allow", "block"
VERDICT = "verdict:"  # no token of a URL has a colon
TOKEN = r"[^\W_]+"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


@dataclass(frozen=True)
class MinedRule:
    """A verdict for URLs that have all ``tokens``; the first one is the rarest."""

    tokens: tuple[str, ...]
    verdict: str
    confidence: float
    support: float


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case, and then up to ``?`` or ``#``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id, url, host, path, rule, decided``: the longest rule that fits each URL and its verdict, or nulls."""
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    found = F.coalesce(
        F.lit(None).cast("struct<rule:string,verdict:string>"),
        *[
            F.when(rule.fits(F.col("host"), F.col("path")), F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))
            for rule in longest_first
        ],
    )
    judged = split.withColumn("found", found)
    return judged.select("page_id", "url", "host", "path", "found.rule", F.col("found.verdict").alias("decided"))


def tokens(url: Column) -> Column:
    """The distinct letter and digit runs of a URL in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(url), F.lit(rf"(?U)({TOKEN})"), 1))


def mine_rules(
    labelled: DataFrame,
    *,
    support: float = 0.01,
    confidence: float = 0.8,
    sample: int = 200_000,
    vocabulary: int = 500,
    tokens_each: int = 8,
) -> list[MinedRule]:
    """Rules learned from ``labelled`` (``url, verdict``), the most confident first.

    About ``sample`` rows are used, chosen by a hash of the URL. Of each URL the ``tokens_each`` tokens
    count that tell verdicts apart best, among the ``vocabulary`` best in all: this bounds the number of
    combinations by 2 ** ``tokens_each`` / ``support``.
    """
    rows = labelled.count()
    share = min(1.0, sample / max(rows, 1))
    chosen = labelled.where(F.pmod(F.xxhash64("url"), F.lit(1 << 30)) < int(share * (1 << 30))).distinct()
    examples = stored(chosen.select("verdict", tokens(F.col("url")).alias("tokens")), "labelled_urls")
    totals = examples.agg(F.count("*"), F.count_if(F.col("verdict") == BLOCK)).first()
    if not totals[0]:
        return []
    counted = examples.select("verdict", F.explode("tokens").alias("token")).groupBy("token")
    counted = counted.agg(F.count("*").alias("urls"), F.count_if(F.col("verdict") == BLOCK).alias("blocked"))
    surprise = F.abs(F.col("blocked") - F.col("urls") * totals[1] / totals[0])
    frequent = counted.where(F.col("urls") >= support * totals[0])
    telling = frequent.orderBy(F.desc(surprise), "token").limit(vocabulary).collect()
    urls_with = {row["token"]: row["urls"] for row in telling}
    best = F.slice(F.array_intersect(F.array(*map(F.lit, urls_with)).cast("array<string>"), "tokens"), 1, tokens_each)
    items = examples.select(F.array_append(best, F.concat(F.lit(VERDICT), "verdict")).alias("items"))
    mined = FPGrowth(minSupport=support, minConfidence=confidence).fit(items).associationRules
    found = mined.where(F.col("consequent")[0].startswith(VERDICT)).collect()
    rules = [
        MinedRule(
            tuple(sorted(row["antecedent"], key=lambda token: (urls_with[token], token))),
            row["consequent"][0].removeprefix(VERDICT),
            row["confidence"],
            row["support"],
        )
        for row in found
    ]
    return sorted(rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens))


def matcher(rules: Sequence[MinedRule], otherwise: str = ALLOW) -> Column:
    """The verdict of the first of ``rules`` whose tokens the column ``url`` has, else ``otherwise``."""
    index: dict[str, list[tuple[int, frozenset[str]]]] = {}
    for place, rule in enumerate(rules):
        index.setdefault(rule.tokens[0], []).append((place, frozenset(rule.tokens)))
    verdicts = [*(rule.verdict for rule in rules), otherwise]

    def verdict_of(url: str | None) -> str:
        found = set(re.findall(TOKEN, (url or "").lower()))
        fitting = (place for token in found for place, wanted in index.get(token, ()) if wanted <= found)
        return verdicts[min(fitting, default=-1)]

    @F.pandas_udf("string")
    def verdict(urls: pd.Series) -> pd.Series:
        return urls.map(verdict_of)

    return verdict("url")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], **mining: float) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each page: by a rule of the list, else by a mined one.

    ``mining`` goes to :func:`mine_rules`. What no rule fits is allowed.
    """
    judged = by_rules(pages, rules)
    labelled = judged.where("decided IS NOT NULL").select("url", F.col("decided").alias("verdict"))
    mined = matcher(mine_rules(labelled, **mining))
    return judged.select("page_id", "host", "path", "rule", F.coalesce("decided", mined).alias("verdict"))
