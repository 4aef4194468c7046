"""Changes between years and the split of inequality, against plain Python."""

import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.functions.statistics import two_sided_normal_tail
from strata.plans.territories import inequality_parts, literacy_changes

SCHEMA = "nu_ano_avaliacao int, co_uf int, co_municipio bigint, id_escola bigint, vl_proficiencia_lp double, in_alfabetizado int"


def invented_pupils():
    """Pupils made up for the test: few or many per municipality, with gaps, missing flags and unknown territories."""
    rng = random.Random(4)
    rows = []
    for uf in (0, 1, 2):
        for m in range(12):
            for year in rng.sample([2022, 2023, 2025], 2):
                share = rng.random()
                for _ in range(rng.choice([1, 3, 40, 400])):
                    rows.append((year, uf, m, rng.randrange(3), rng.gauss(700 + 9 * m, 50), rng.choice([None, 2]) if rng.random() < 0.05 else int(rng.random() < share)))
    return rows + [(2025, 1, 3, 1, math.nan, None), (2025, 1, 3, 1, None, None)]


def test_normal_tail_keeps_its_digits(spark):
    points = [0.0, 0.1, -1.0, 1.96, 3.0, -6.0, 12.0, 30.0]
    got = spark.createDataFrame([(z,) for z in points], "z double").select(two_sided_normal_tail(F.col("z"))).collect()
    for z, (p,) in zip(points, got):
        assert p == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=2e-7)


def test_changes_equal_plain_tests_with_adjustment(spark):
    rows = invented_pupils()
    # two municipalities with the same counts give tied probabilities
    rows += [(y, 3, m, 1, 700.0, int(i < k)) for m in (1, 2) for y, k in ((2023, 10), (2025, 17)) for i in range(30)]
    counts = defaultdict(lambda: [0, 0])
    for y, u, m, _, _, flag in rows:
        if u and m and flag in (0, 1):
            counts[u, m, y][0] += 1
            counts[u, m, y][1] += flag
    want = {}
    for (u, m, y), (n2, k2) in counts.items():
        earlier = [x for a, b, x in counts if (a, b) == (u, m) and x < y]
        if earlier:
            n1, k1 = counts[u, m, max(earlier)]
            p = (k1 + k2) / (n1 + n2)
            z = (k2 / n2 - k1 / n1) / math.sqrt(p * (1 - p) * (1 / n1 + 1 / n2)) if 0 < p < 1 else 0.0
            want[y, u, m] = [max(earlier), n1, n2, 100 * (k2 / n2 - k1 / n1), z, math.erfc(abs(z) / math.sqrt(2))]
    for year in {k[0] for k in want}:
        own = sorted((v[5], k) for k, v in want.items() if k[0] == year)
        lowest = 1.0
        for rank in range(len(own), 0, -1):
            lowest = min(lowest, own[rank - 1][0] * len(own) / rank)
            want[own[rank - 1][1]].append(lowest)
    got = literacy_changes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(want) > 20
    for r in got:
        values = want[r.nu_ano_avaliacao, r.co_uf, r.co_municipio]
        assert [r.nu_ano_anterior, r.n_anterior, r.n_atual, r.diferenca_pp, r.z, r.p_valor, r.p_ajustado] == pytest.approx(values, abs=1e-6)
        assert r.significativo == (values[-1] <= 0.05)


@pytest.mark.parametrize("offset", [0.0, 1e9])
def test_inequality_parts_equal_distances_of_means(spark, offset):
    rows = invented_pupils()
    table = spark.createDataFrame([(*r[:4], r[4] if r[4] is None else r[4] + offset, r[5]) for r in rows], SCHEMA)
    scored = [r for r in rows if r[1] and r[2] and r[4] is not None and math.isfinite(r[4])]
    for got in inequality_parts(table, offset).collect():
        own = [r for r in scored if r[0] == got.nu_ano_avaliacao]
        mean = lambda row, depth: statistics.fmean(x[4] for x in own if x[1 : 1 + depth] == row[1 : 1 + depth])
        means = {r[1:4]: [mean(r, d) for d in range(4)] for r in own}
        part = lambda d: statistics.fmean((means[r[1:4]][d] - means[r[1:4]][d - 1]) ** 2 for r in own)
        within = statistics.fmean((r[4] - means[r[1:4]][3]) ** 2 for r in own)
        assert tuple(got)[1:] == pytest.approx((len(own), statistics.pvariance([r[4] for r in own]), part(1), part(2), part(3), within), rel=1e-5)
