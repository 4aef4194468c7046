"""Every query with a fixed result against an independent DuckDB statement of it.

Run on the regular tables and on the deliberately dirty copy (NULLs,
repeated rows and repeated keys). Load times are left out where a result
carries them, since they are only fixed within one run.
"""

import os

import pytest

from helpers import duck, rows_of, sql_rows
from strata.plans import  pupils, territories
from strata.streaming import ingest

LOAD_TIME = ("dt_ingestao",)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize(
    "query,sql,keys",
    [(pupils.repeater_progress, pupils.REPEATER_PROGRESS_SQL, 3), (territories.score_inequality_split, territories.SCORE_INEQUALITY_SPLIT_SQL, 1)],
    ids=["repeater_progress", "score_inequality_split"],
)
def test_unrounded_figures_match_cross_check_sql(spark, folder, con, query, sql, keys):
    df = query(spark, folder)
    got, want = ({r[:keys]: r[keys:] for r in rows} for rows in (rows_of(df), sql_rows(con, sql, df.columns)))
    assert got.keys() == want.keys()
    for key, row in got.items():
        assert row == pytest.approx(want[key], rel=1e-6, abs=1e-6)
