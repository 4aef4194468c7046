"""Blocking of listed URLs: a blocked Bloom filter, then an exact join.

The list's canonical URLs set bits in a table of 256-bit blocks; one lookup of
a URL's block tells that it is surely not listed, for nearly all URLs. Only
possible hits go on to the exact join, which removes false positives. Rules on
hosts and paths can decide before the list does.

Defined results: NULL URLs and URLs without :// have an empty host and path,
fit no rule and are never listed; repeated URLs get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.enrich import broadcast_if_small

# URLs for each block of 256 bits: with 6 bits each, about one unlisted URL in 400 passes.
URLS_PER_BLOCK = 20
_WORDS, _PROBES = 4, 6
TRACKING = "utm_[a-z]+|ref|fbclid|gclid"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for all URLs of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def split_url(df: DataFrame, url: str) -> DataFrame:
    """Add ``host`` (lower case A-Z) and ``path`` of column ``url``."""
    rest = F.expr(f"if(instr(`{url}`, '://') > 0, substring(`{url}`, instr(`{url}`, '://') + 3), '')")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return df.withColumns({"host": F.coalesce(lower, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def canonical_url(url: str) -> Column:
    """Host and path of a page without scheme, ``www.``/``m.``, fragment, tracking parameters, index suffix or final slash.

    Needs the columns of ``split_url``.
    """
    host = F.regexp_replace("host", r"^(www|m)\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_replace("path", r"(/index)?\.html?$", ""), r"/+$", "")
    query = F.regexp_extract(F.col(url), r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(f"^({TRACKING})(=|$)")))
    return F.when(F.col("host") != "", F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")))


def _probe(key: str, blocks: int) -> list[Column]:
    """The block of a key and its bits there, as one mask for each 64-bit word."""
    spots = [f"(shiftrightunsigned(xxhash64({key}, 1), {8 * i}) & 255)" for i in range(_PROBES)]
    masks = [" | ".join(f"if(shiftright({s}, 6) = {w}, shiftleft(1L, CAST({s} & 63 AS int)), 0L)" for s in spots) for w in range(_WORDS)]
    return [F.expr(f"pmod(xxhash64({key}), {blocks})").alias("block"), *(F.expr(m).alias(f"mask_{w}") for w, m in enumerate(masks))]


def listed(urls: DataFrame, key: str, listing: DataFrame) -> DataFrame:
    """The rows of ``urls`` whose ``key`` is among the keys in the only column of ``listing``."""
    keys = listing.toDF("__listed").where("__listed IS NOT NULL").distinct()
    blocks = max(1, keys.count() // URLS_PER_BLOCK)
    bits = keys.select(*_probe("__listed", blocks)).groupBy("block").agg(*(F.bit_or(f"mask_{w}").alias(f"bits_{w}") for w in range(_WORDS)))
    probed = urls.where(F.col(key).isNotNull()).select("*", F.struct(*_probe(f"`{key}`", blocks)).alias("__probe"))
    present = " AND ".join(f"__probe.mask_{w} & bits_{w} = __probe.mask_{w}" for w in range(_WORDS))
    possible = probed.join(broadcast_if_small(bits), F.col("__probe.block") == F.col("block")).where(present).select(*urls.columns)
    return possible.join(keys, F.col(key) == F.col("__listed"), "left_semi")


def judge_urls(pages: DataFrame, url: str, rules: Sequence[Rule], listing: DataFrame) -> DataFrame:
    """Add host, path, rule (the longest that fits, else NULL), on_list and verdict to ``pages``.

    ``listing`` holds URLs to block in its only column. A rule decides first;
    without one, listed URLs are blocked and all others allowed.
    """
    rule = F.lit(None).cast("string")
    verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, F.lit(r.name)).otherwise(rule), F.when(fits, F.lit(r.verdict)).otherwise(verdict)
    named = split_url(pages, url).withColumn("__key", canonical_url(url))
    list_keys = split_url(listing.toDF("__url"), "__url").select(canonical_url("__url").alias("key"))
    hits = listed(named.select("__key").distinct(), "__key", list_keys).select(F.col("__key").alias("__hit"))
    joined = named.join(hits, F.col("__key") == F.col("__hit"), "left").withColumn("on_list", F.col("__hit").isNotNull())
    return joined.withColumns({"rule": rule, "verdict": F.coalesce(verdict, F.when(F.col("on_list"), "block").otherwise("allow"))}).drop("__key", "__hit")
