"""Language of web pages by Bayesian fusion of the text with what surrounds it.

The posterior of a language is proportional to

* the likelihood of the visible text under byte trigram models, tempered because
  neighbouring trigrams repeat each other;
* the likelihood of the language that the markup declares;
* the likelihood of the host name's last label (the address suffix);
* the host's prior, smoothed towards its domain's, which is smoothed towards
  that of all pages. A page's own text does not count in its own priors.

All but the text models come from grouped sums over all pages, in which each
page counts by how probable its text makes each language.

Defined results: NULL, empty or unreadable pages are judged by declaration and
address alone; of equally probable languages the first by name is taken; repeated
rows get equal results; extra columns do not matter. Without labelled texts to
learn from, every page's language is ``und`` (undetermined).
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.url_filter import split_url
from strata.session import cut_lineage, scratch_tables

# Labelled texts that the trigram models are fitted on, chosen by a hash of the text.
MAX_TRAINING_ROWS = 20_000
BUCKETS = 1 << 14
TEXT_WEIGHT = 0.2
# Pages that the wider group's distribution counts for in the narrower one.
SMOOTHING = 5.0
UNDETERMINED = "und"
_FINEST_SHARE = 10**15

_HIDDEN = re.compile(r"(?is)<(script|style|nav|template)\b.*?</\1\s*>|<!--.*?-->")
_TAG = re.compile(r"(?s)<[^>]*>")


def visible_text(page: str) -> str:
    """The text of a page that readers see, without menus."""
    return html.unescape(_TAG.sub(" ", _HIDDEN.sub(" ", page)))


def _trigrams(text: str) -> np.ndarray:
    data = np.frombuffer(f" {' '.join(text.lower().split())} ".encode(), np.uint8).astype(np.int64)
    return ((data[:-2] * 65_536 + data[1:-1] * 256 + data[2:]) * 0x9E3779B1 >> 12) % BUCKETS


class TextModels:
    """Smoothed trigram log probabilities, one row for each language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        self.logs = np.log((counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * BUCKETS))

    @classmethod
    def train(cls, documents: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> TextModels:
        """Fit on ``documents`` (text, lang)."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals: dict[str, np.ndarray] = {}
            for batch in batches:
                for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                    totals[lang] = totals.get(lang, 0) + np.bincount(_trigrams(text), minlength=BUCKETS)
            for lang, total in totals.items():
                bucket = np.flatnonzero(total)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(bucket), "bucket": bucket.astype(np.int32), "n": total[bucket].astype(np.int64)})

        usable = documents.where("text IS NOT NULL AND lang IS NOT NULL")
        rate = min(1.0, max_rows / max(1, usable.count()))
        sample = usable.where(F.pmod(F.xxhash64("text"), F.lit(_FINEST_SHARE)) < int(rate * _FINEST_SHARE)).select("text", "lang")
        rows = sample.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
        languages = sorted(rows["lang"].unique())
        if not languages:
            return cls([UNDETERMINED], np.zeros((1, BUCKETS)))
        counts = np.zeros((len(languages), BUCKETS))
        counts[rows["lang"].map(languages.index), rows["bucket"]] = rows["n"]
        return cls(languages, counts)

    def likelihoods(self, page: Column) -> Column:
        """Tempered log likelihood of a page's visible text under each language."""
        logs = self.logs

        @F.pandas_udf("array<double>")
        def text_likelihoods(pages: pd.Series) -> pd.Series:
            return pd.Series([TEXT_WEIGHT * logs[:, _trigrams(visible_text(p or ""))].sum(1) for p in pages])

        return text_likelihoods(page)


def _normalised(logs: str) -> str:
    """SQL of the distribution with these log weights."""
    weights = f"transform({logs}, x -> exp(x - array_max({logs})))"
    return f"transform(array({weights}), w -> transform(w, x -> x / aggregate(w, 0D, (a, b) -> a + b)))[0]"


def identify_languages(pages: DataFrame, models: TextModels) -> DataFrame:
    """Columns page_id, language, probability, text_language and declared for ``pages`` (page_id, url, html)."""
    count = len(models.languages)
    sums = lambda name: F.array(*(F.sum(F.col("text")[i]) for i in range(count))).alias(name)
    read = split_url(pages.select("page_id", "url", "html"), "url").select(
        "page_id",
        F.regexp_replace("host", r":\d*$", "").alias("host"),
        F.lower(F.regexp_extract("html", r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1)).alias("declared"),
        models.likelihoods(F.col("html")).alias("logs"),
    )
    with scratch_tables(pages.sparkSession, "languages") as store:
        known = store(
            read.withColumns({"text": F.expr(_normalised("logs")), "declared": F.coalesce("declared", F.lit("")), "suffix": F.substring_index("host", ".", -1), "domain": F.substring_index("host", ".", -2)}),
            "texts",
        )
        totals = known.agg(sums("all_pages"))
        joined = known.join(F.broadcast(totals))
        for column in ("declared", "suffix", "domain", "host"):
            groups = known.groupBy(F.col(column).alias("__group")).agg(sums(f"by_{column}"))
            joined = joined.join(groups, F.col(column) == F.col("__group")).drop("__group")
        # a page leaves its own text out of all sums; what is left may be a rounding error below 0
        for column in ("all_pages", "by_declared", "by_suffix", "by_domain", "by_host"):
            joined = joined.withColumn(column, F.expr(f"zip_with({column}, text, (n, own) -> greatest(n - own, 0D))"))
        total = lambda a: f"aggregate({a}, 0D, (a, b) -> a + b)"
        smoothed = lambda own, wider: F.expr(f"transform({own}, (n, i) -> (n + {SMOOTHING} * {wider}[i]) / ({total(own)} + {SMOOTHING}))")
        fused = (
            joined.withColumn("overall", F.expr(f"transform(all_pages, n -> (n + 1) / ({total('all_pages')} + {count}))"))
            .withColumn("domain_prior", smoothed("by_domain", "overall"))
            .withColumn("host_prior", smoothed("by_host", "domain_prior"))
            # P(evidence | language), up to a factor that is equal for all languages
            .withColumn("declares", F.expr(f"transform(by_declared, (n, i) -> if(declared = '', 1D, (n + overall[i]) / (all_pages[i] + 1)))"))
            .withColumn("ends", F.expr("transform(by_suffix, (n, i) -> if(suffix = '', 1D, (n + overall[i]) / (all_pages[i] + 1)))"))
            .withColumn("evidence", F.expr("transform(logs, (x, i) -> x + ln(host_prior[i]) + ln(declares[i]) + ln(ends[i]))"))
            .withColumn("posterior", F.expr(_normalised("evidence")))
        )
        names = F.array(*map(F.lit, models.languages))
        best = lambda a: F.element_at(names, F.array_position(a, F.array_max(a)).cast("int"))
        return cut_lineage(fused.select("page_id", best("posterior").alias("language"), F.array_max("posterior").alias("probability"), best("text").alias("text_language"), "declared"))
