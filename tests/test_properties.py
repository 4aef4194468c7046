"""Indicators against a brute-force computation on random rows, and agreement across grains."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from strata.operators.indicators import finish, indicators, measure_parts, rollup


def half_away(num: Fraction):
    scaled = abs(num) * 100
    whole = int(scaled) + (1 if scaled - int(scaled) >= Fraction(1, 2) else 0)
    value = whole / 100
    return -value if num < 0 and whole else value


def brute_force(rows):
    """Measures per group computed with exact fractions, one group at a time."""
    out = {}
    for g in sorted({r[0] for r in rows}):
        group = [r for r in rows if r[0] == g]
        scores = [Fraction(r[1]) / 100 for r in group if r[1] is not None]
        flags = [r[2] for r in group if r[2] is not None]
        out[g] = (
            len(group),
            half_away(sum(scores) / len(scores)) if scores else None,
            half_away(Fraction(100 * sum(flags), len(flags))) if flags else None,
            half_away(Fraction(100 * sum(1 for r in group if r[2] == 0), len(group))),
        )
    return out


ROWS = st.lists(
    st.tuples(
        st.integers(0, 3),
        st.one_of(st.none(), st.integers(38000, 101000)),
        st.one_of(st.none(), st.integers(0, 1)),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=25, deadline=None)
@given(ROWS)
def test_indicators_match_brute_force(spark, rows):
    df = spark.createDataFrame(
        [(g, None if c is None else c / 100, f) for g, c, f in rows],
        "g int, vl_proficiencia_lp double, in_alfabetizado int",
    ).repartition(3)
    got = {
        r.g: (r.total_alunos, r.media_proficiencia_lp, r.percentual_alfabetizados, r.percentual_nao_alfabetizados)
        for r in indicators(df, ["g"]).collect()
    }
    assert got == brute_force(rows)


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_rolled_up_parts_equal_direct_aggregation(spark, rows):
    df = spark.createDataFrame(
        [(g % 2, g, None if c is None else c / 100, f) for g, c, f in rows],
        "a int, b int, vl_proficiencia_lp double, in_alfabetizado int",
    )
    fine = measure_parts(df, ["a", "b"])
    rolled = sorted(finish(rollup(fine, ["a"]), ["a"]).collect())
    direct = sorted(indicators(df, ["a"]).collect())
    assert rolled == direct
