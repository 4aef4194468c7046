"""A hand-made set of deliveries small enough to work out every result by hand.

All rows are invented for the tests. Pupils are split by year into the two
deliveries; the 2025 delivery uses upper-case column names and carries an
extra weight column, as real later deliveries do.
"""

from __future__ import annotations

import os

STUDENT_SCHEMA_24 = (
    "id_aluno bigint, id_escola bigint, nu_ano_avaliacao int, co_uf int, co_municipio int, "
    "tp_dependencia int, in_presenca_lp int, vl_proficiencia_lp double, in_alfabetizado int"
)
STUDENT_SCHEMA_25 = (
    "ID_ALUNO bigint, ID_ESCOLA bigint, NU_ANO_AVALIACAO int, CO_UF int, CO_MUNICIPIO bigint, "
    "TP_DEPENDENCIA int, IN_PRESENCA_LP int, VL_PROFICIENCIA_LP double, IN_ALFABETIZADO int, VL_PESO_ALUNO_LP double"
)

# id, school, year, state, municipality, administration, presence, score, flag
STUDENTS = [
    (1, 10, 2024, 35, 100, 3, 1, 760.0, 1),
    (1, 10, 2024, 35, 100, 3, 1, 760.0, 1),  # exact repeat
    (2, 10, 2024, 35, 100, 3, 1, 700.0, 0),
    (3, 10, 2024, 35, 100, 3, 0, None, 0),  # absent
    (4, 11, 2024, 35, 100, 2, 1, 743.0, 1),  # exactly at the cut
    (5, 12, 2024, 33, 200, 3, 1, None, None),  # present without a score
    (6, 12, 2024, 33, 200, 3, 1, 720.0, None),  # missing flag
    (7, 13, 2024, None, None, None, 1, 690.0, 0),  # missing codes
    (8, 10, 2025, 35, 100, 3, 1, 780.0, 1),
    (9, 10, 2025, 35, 100, 3, 1, 750.0, 1),
    (10, 10, 2025, 35, 100, 3, 1, 742.75, 0),  # just below the cut
    (11, 12, 2025, 33, 200, 3, 1, 800.0, 1),
    (12, 14, 2025, 33, 999, 9, 1, 710.0, 0),  # codes unknown to the lookups
    (13, 10, 2025, 35, 100, 3, None, 755.0, 1),  # missing presence
]

MUNICIPALITY_SCHEMA_24 = "co_municipio int, no_municipio string, co_uf int"
MUNICIPALITY_SCHEMA_25 = "CO_MUNICIPIO int, NO_MUNICIPIO string, CO_UF int"
MUNICIPALITIES_24 = [(100, " Alfa ", 35), (100, "Alfa", 35), (200, "Beta", 33)]
MUNICIPALITIES_25 = [(100, "Alfa Nova", 35), (200, " ", 33)]

STATE_SCHEMA_24 = "co_uf int, sg_uf string, no_uf string"
STATE_SCHEMA_25 = "CO_UF int, SG_UF string, NO_UF string"
STATES_24 = [(35, "SP", "Sao Paulo"), (33, "RJ", "Rio de Janeiro")]
STATES_25 = [(35, "SP", "Sao Paulo"), (33, " RJ", "Rio de Janeiro")]

ITEM_SCHEMA_24 = (
    "co_item int, co_habilidade string, tx_descritor string, vl_param_a double, vl_param_b double, "
    "vl_param_c double, in_item_anulado int"
)
ITEM_SCHEMA_25 = (
    "CO_ITEM int, CO_HABILIDADE string, TX_DESCRITOR string, VL_PARAM_A double, VL_PARAM_B double, "
    "VL_PARAM_C double, IN_ITEM_ANULADO int, TP_FORMATO string"
)
ITEMS_24 = [(1, "H01", " Reads words ", 1.2, 0.5, 0.2, 0), (1, "H01", " Reads words ", 1.2, 0.5, 0.2, 0)]
ITEMS_25 = [(1, "H01", "Reads words", 1.2, 0.5, 0.2, 0, "objetivo"), (2, None, "Reads\tsentences", 0.9, 1.1, 0.1, 1, None)]


def write_deliveries(spark, folder: str) -> str:
    """Write the fixture deliveries as ``<folder>/<table>.parquet`` and return ``folder``."""
    rows_24 = [r for r in STUDENTS if r[2] == 2024]
    rows_25 = [r + (1.0,) for r in STUDENTS if r[2] == 2025]
    tables = {
        "df_aluno_24": (rows_24, STUDENT_SCHEMA_24),
        "df_aluno_25": (rows_25, STUDENT_SCHEMA_25),
        "df_municipio_24": (MUNICIPALITIES_24, MUNICIPALITY_SCHEMA_24),
        "df_municipio_25": (MUNICIPALITIES_25, MUNICIPALITY_SCHEMA_25),
        "df_estado_24": (STATES_24, STATE_SCHEMA_24),
        "df_estado_25": (STATES_25, STATE_SCHEMA_25),
        "df_item_24": (ITEMS_24, ITEM_SCHEMA_24),
        "df_item_25": (ITEMS_25, ITEM_SCHEMA_25),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
