"""Quality rules whose cutoffs are certified on labelled documents.

Each rule rejects texts whose measure exceeds a cutoff. Per stratum (such as a
language), a cutoff is allowed only if an exact binomial test on the labelled
good documents shows that it rejects at most the permitted share of them.
Cutoffs are tested from the loosest on and the first failure ends the sequence,
so the sequence costs no certainty; rules and strata share the error
probability evenly (Bonferroni). With probability ``1 - ERROR`` all rules
together reject at most ``MAX_FALSE_REJECTION`` of the good documents in every
stratum. A stratum with too few labels to prove that keeps all its documents.

All steps are DataFrame operations. Defined results: NULL and empty texts have
measures of 0; a NULL stratum is one of its own; without labels no rule rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.enrich import broadcast_if_small
from strata.session import cut_lineage, scratch_tables

MAX_FALSE_REJECTION = 0.04
ERROR = 0.05

# What each rule measures (SQL over the columns of ``measure``), and its cutoffs from loose to strict.
RULES = {
    "symbols": ("n_symbols / greatest(n_words, 1)", (2.0, 1.0, 0.5, 0.2, 0.1)),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", (0.8, 0.6, 0.4, 0.3)),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", (0.8, 0.6, 0.4, 0.3, 0.2)),
    "capitals": ("n_capitals / greatest(word_chars, 1)", (0.8, 0.6, 0.4, 0.3, 0.2)),
}

_SPACE = r"\\x20\\x09-\\x0D"


def measure(documents: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and the counts that the rules use, from column ``text``.

    n_words, word_chars (code points in words), n_symbols (of ``#*$%&|<>``),
    n_capitals, n_lines (with a word), n_dup_lines (equal to an earlier one) and
    n_repeat_words (words in three-word windows that occur twice or more).
    """
    only = lambda chars: f"CAST(length(regexp_replace(text, '[^{chars}]+', '')) AS long)"
    split = documents.select(*keep, F.coalesce("text", F.lit("")).alias("text")).selectExpr(
        *(f"`{c}`" for c in keep),
        f"CAST(length(regexp_replace(text, '[{_SPACE}]+', '')) AS long) AS word_chars",
        f"{only('#*$%&|<>')} AS n_symbols",
        f"{only('A-ZÀ-ÖØ-Þ')} AS n_capitals",
        f"filter(split(text, '\\n', -1), l -> l RLIKE '[^{_SPACE}]') AS lines",
        f"filter(split(text, '[{_SPACE}]+', -1), w -> w <> '') AS words",
    )
    # a window's hash gives up its low bits to the window's place, as many as the text needs
    bits = "CAST(ceil(log2(size(words) + 1)) AS int)"
    keyed = f"transform(sequence(1, size(words) - 2), i -> shiftleft(shiftright(xxhash64(slice(words, i, 3)), {bits}), {bits}) | i)"
    places = split.selectExpr("*", f"{bits} AS bits", f"if(size(words) > 3, sort_array({keyed}), CAST(array() AS array<bigint>)) AS keys")
    same = lambda a, b: f"shiftright({a}, bits) = shiftright({b}, bits)"
    twice = places.selectExpr(
        "*",
        f"zip_with(keys, slice(keys, 2, greatest(size(keys) - 1, 0)), (a, b) -> coalesce({same('a', 'b')}, false)) AS next_same",
    ).selectExpr("*", "sort_array(filter(transform(keys, (k, i) -> if(next_same[i] OR (i > 0 AND next_same[i - 1]), k & (shiftleft(1L, bits) - 1L), 0L)), p -> p > 0)) AS repeats")
    covered = "aggregate(repeats, struct(0L AS n, -2L AS last), (s, p) -> struct(s.n + least(3L, p - s.last) AS n, p AS last)).n"
    return twice.select(
        *keep,
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_capitals",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(covered).alias("n_repeat_words"),
    )


def _at_most(k: str, n: str, p: str) -> str:
    """SQL of the probability of at most ``k`` hits in ``n`` draws of probability ``p``, summed in logarithms."""
    step = f"s.term + ln(({n} - i + 1) / i * {p} / (1 - {p}))"
    total = "greatest(s.total, {0}) + ln(1 + exp(-abs(s.total - {0})))".format(f"({step})")
    start = f"{n} * ln(1 - {p})"
    tail = f"aggregate(if({k} > 0, sequence(1L, {k}), CAST(array() AS array<bigint>)), struct({start} AS term, {start} AS total), (s, i) -> struct({step} AS term, {total} AS total)).total"
    return f"if({k} > {n} * {p}, 1D, exp({tail}))"


def certified_cutoffs(measured: DataFrame, labels: DataFrame, key: str, stratum: str) -> DataFrame:
    """(stratum, cutoffs): for each stratum a map from rule to its strictest certified cutoff.

    ``labels`` has ``key`` and quality (1: good). All labelled rows count.
    """
    good = labels.where("quality = 1").select(F.col(key).alias("__key")).distinct()
    rows = measured.join(good, F.col(key) == F.col("__key"), "left_semi")
    tests = [(rule, level, cut, value) for rule, (value, cuts) in RULES.items() for level, cut in enumerate(cuts)]
    counts = rows.groupBy(F.col(stratum).alias("stratum")).agg(
        F.count("*").alias("n"),
        F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(i).alias("level"), F.lit(c).alias("cut"), F.count_if(F.expr(f"{v} > {c}")).alias("rejected")) for r, i, c, v in tests)).alias("tests"),
    )
    strata = counts.select(F.count("*").alias("strata"))
    share = MAX_FALSE_REJECTION / len(RULES)
    passed = counts.join(F.broadcast(strata)).select("stratum", "n", "strata", F.explode("tests").alias("t")).withColumn(
        "passes", F.expr(f"{_at_most('t.rejected', 'n', f'{share}D')} <= {ERROR / len(RULES)} / strata")
    )
    ordered = passed.groupBy("stratum", "t.rule").agg(F.sort_array(F.collect_list(F.struct("t.level", "t.cut", "passes"))).alias("sequence"))
    last = F.expr("filter(sequence, (x, i) -> forall(slice(sequence, 1, i + 1), y -> y.passes))")
    return (
        ordered.withColumn("certified", last)
        .where(F.size("certified") > 0)
        .groupBy("stratum")
        .agg(F.map_from_entries(F.collect_list(F.struct("rule", F.element_at("certified", -1)["cut"]))).alias("cutoffs"))
    )


def apply_rules(documents: DataFrame, labels: DataFrame, key: str = "doc_id", stratum: str = "lang") -> DataFrame:
    """Measures of every document, and ``rejected_by``: the rules whose certified cutoff it exceeds."""
    with scratch_tables(documents.sparkSession, "quality") as store:
        measured = store(measure(documents, [key, stratum]), "measured")
        cutoffs = certified_cutoffs(measured, labels, key, stratum).withColumnRenamed("stratum", "__stratum")
        broken = F.array_compact(F.array(*(F.when(F.expr(f"{value} > cutoffs['{rule}']"), F.lit(rule)) for rule, (value, _) in RULES.items())))
        judged = measured.join(broadcast_if_small(cutoffs), F.col(stratum).eqNullSafe(F.col("__stratum")), "left")
        return cut_lineage(judged.withColumn("rejected_by", broken).drop("__stratum", "cutoffs"))
