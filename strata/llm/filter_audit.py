"""How document filters interact: what each removes, finds removed or loses, in every order of applying them.

The documents are reduced to cells, one for each part and set of failed
filters. Each cell folds across the array of all orders, step by step, into one
weighted struct a step; the structs of a part's cells (32 at most) are added
element by element. The work on documents is thus the same for any number of
orders.

Defined results: NULL texts are empty; a NULL part is the empty string; a text
is a repeat if a row with a smaller doc_id has it too, so rows without an id
are never repeats and rows equal in id are not repeats of each other; of
several labels of one doc_id, 1 wins. Columns of ``documents`` other than
doc_id, text and the part are not read.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import cut_lineage, scratch_tables

_WORDS = r"array_remove(split(text, '[\\x20\\x09-\\x0D]+'), '')"

# Letter and failure condition of each filter of a text; ``words`` are the runs without white space.
TEXT_FILTERS = {
    "A": "size(words) < 50",
    "B": "100L * size(array_distinct(words)) < 65L * size(words)",
    "C": "100L * length(regexp_replace(text, '[^A-Z]+', '')) > 5L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}
REPEAT_FILTER = "E"

_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
_STEP = "struct<" + ", ".join(f"{c}: bigint" for c in _COUNTS) + ">"


def failed_filters(documents: DataFrame, labels: DataFrame, part: str, text_filters: Mapping[str, str] = TEXT_FILTERS) -> DataFrame:
    """Cells of the documents: part, failed (the letters of the failed filters), n, good and toxic."""
    letters = " || ".join(f"if({condition}, '{letter}', '')" for letter, condition in text_filters.items())
    texts = documents.selectExpr("doc_id", f"coalesce({part}, '') AS part", "coalesce(text, '') AS text").selectExpr("*", f"{_WORDS} AS words")
    measured = texts.selectExpr("doc_id", "part", f"{letters} AS failed", "unhex(md5(text)) AS content")
    judged = labels.groupBy("doc_id").agg(F.expr("max(quality) <=> 1 AS good"), F.expr("max(toxic) <=> 1 AS toxic"))
    with scratch_tables(documents.sparkSession, "filter-audit") as store:
        key = ["content", "doc_id", "part", "failed", "good", "toxic"]
        rows = store(measured.join(judged, "doc_id", "left").groupBy(*key).agg(F.count("*").alias("n")), "rows")
        # one text may have very many rows, but hardly any of them share the id
        firsts = rows.groupBy("content").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
        marked = rows.join(firsts, ["content", "doc_id"], "left")
        failed = F.when(F.col("doc_id").isNull() | F.col("is_first"), F.col("failed")).otherwise(F.concat("failed", F.lit(REPEAT_FILTER)))
        cells = marked.withColumn("failed", failed).groupBy("part", "failed").agg(F.sum("n").alias("n"), F.expr("coalesce(sum(n) FILTER (WHERE good), 0) AS good"), F.expr("coalesce(sum(n) FILTER (WHERE toxic), 0) AS toxic"))
        return cut_lineage(cells)


def audit_orders(cells: DataFrame, letters: str) -> DataFrame:
    """part, filter_order, step and counts for every order of the filters ``letters``.

    ``kept`` documents remain after the step, ``removed`` go at it, ``redundant``
    ones fail its filter but went earlier; ``unique_fails`` fail no other filter;
    ``good_lost`` and ``toxic_lost`` are removed ones with that label; ``shapley``
    is what the filter removes in all orders together.
    """
    orders = ["".join(p) for p in permutations(letters)]
    width = len(letters)
    fails, earlier = "contains(failed, substr(o, i, 1))", "state.gone"
    weights = {
        "kept": f"if({earlier} OR {fails}, 0L, n)",
        "removed": f"if({fails} AND NOT {earlier}, n, 0L)",
        "redundant": f"if({fails} AND {earlier}, n, 0L)",
        "unique_fails": "if(failed = substr(o, i, 1), n, 0L)",
        "good_lost": f"if({fails} AND NOT {earlier}, good, 0L)",
        "toxic_lost": f"if({fails} AND NOT {earlier}, toxic, 0L)",
    }
    step = f"CAST(struct({', '.join(weights[c] for c in _COUNTS)}) AS {_STEP})"
    fold = f"""flatten(transform(orders, o -> aggregate(sequence(1, {width}),
        struct(false AS gone, CAST(array() AS array<{_STEP}>) AS steps),
        (state, i) -> struct({earlier} OR {fails} AS gone, array_append(state.steps, {step}) AS steps),
        state -> state.steps)))"""
    added = f"CAST(struct({', '.join(f'x.{c} + y.{c}' for c in _COUNTS)}) AS {_STEP})"
    merge = f"aggregate(slice(folded, 2, size(folded)), folded[0], (total, own) -> zip_with(total, own, (x, y) -> {added}))"
    merged = cells.withColumn("orders", F.lit(orders)).selectExpr("part", f"{fold} AS steps").groupBy("part").agg(F.collect_list("steps").alias("folded")).selectExpr("part", f"posexplode({merge}) AS (at, counts)")
    steps = merged.withColumn("orders", F.lit(orders)).selectExpr("part", f"orders[CAST(at div {width} AS int)] AS filter_order", f"at % {width} + 1 AS step", "counts.*")
    return steps.selectExpr("*", "sum(removed) OVER (PARTITION BY part, substr(filter_order, step, 1)) AS shapley")
