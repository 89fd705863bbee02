"""Web address filter: host and path rules first, then a weighted vocabulary of address terms."""

from __future__ import annotations

from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One of these in an address is enough to reject it.
STRICT_TERMS = ("casino", "porn", "xxx", "escort", "viagra", "cialis", "sportsbook", "payday", "warez", "torrent", "hentai")
#: Several different ones of these reject an address; each is common in honest addresses too.
SOFT_TERMS = (
    "ads", "bet", "bets", "bonus", "buy", "cheap", "click", "coupon", "crack", "deal", "download", "free", "jackpot",
    "loan", "lottery", "pills", "pharma", "poker", "popup", "promo", "sex", "slot", "slots", "track", "tracker", "win",
)  # fmt: off


@dataclass(frozen=True)
class Rule:
    """Verdict for a host, its subdomains and every path that starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


#: Example policy: commercial hosts pass, except English pages of one domain outside its www host.
DEFAULT_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as struct(rule, verdict); null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):  # a longer rule is asked first
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def count_terms(url: Column, strict: tuple[str, ...], soft: tuple[str, ...]) -> Column:
    """struct(strict, soft): different terms of each kind that stand in the address between non-letters."""
    weights = {t: 0 for t in soft} | {t: 1 for t in strict}

    @F.pandas_udf("struct<strict:int,soft:int>")
    def count(urls: pd.Series) -> pd.DataFrame:
        finder = ahocorasick.Automaton()
        for term, weight in weights.items():
            finder.add_word(term, (term, weight))
        finder.make_automaton()
        rows = []
        for url in urls:
            found = set()
            low = url.lower() if isinstance(url, str) else ""
            for end, (term, weight) in finder.iter(low):
                start = end - len(term) + 1
                if not (low[start - 1 : start].isalpha() or low[end + 1 : end + 2].isalpha()):
                    found.add((term, weight))
            strict_hits = sum(weight for _, weight in found)
            rows.append((strict_hits, len(found) - strict_hits))
        return pd.DataFrame(rows, columns=["strict", "soft"])

    return count(url)


def judge_urls(
    pages: DataFrame,
    *,
    rules: tuple[Rule, ...] = DEFAULT_RULES,
    strict: tuple[str, ...] = STRICT_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
    soft_limit: int = 2,
) -> DataFrame:
    """(page_id, host, path, rule, verdict, strict_terms, soft_terms) for every row of ``pages``.

    A rule that fits decides. Elsewhere an address with one strict term or
    ``soft_limit`` different soft terms is blocked. Null or malformed addresses
    have an empty host and path, no terms, and are allowed.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), count_terms(F.col("url"), strict, soft).alias("terms"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    reject = (F.col("terms.strict") > 0) | (F.col("terms.soft") >= soft_limit)
    return judged.select(
        "page_id",
        "host",
        "path",
        rule["rule"].alias("rule"),
        F.coalesce(rule["verdict"], F.when(reject, F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"),
        F.col("terms.strict").alias("strict_terms"),
        F.col("terms.soft").alias("soft_terms"),
    )
