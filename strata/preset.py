"""Names, labels and thresholds of the literacy assessment, kept in one place.

Everything that is specific to the assessment domain (column names, the
literacy cut, the Portuguese labels shown on dashboards) lives here so the
operators in ``strata.operators`` stay generic.
"""

# Delivery years of the yearly source tables (table suffix is the last two digits).
PERIODS = (2024, 2025)

# Entities delivered once per period, in the order the layers build them.
ENTITIES = ("aluno", "municipio", "estado", "item")

# Source label stamped on batch deliveries and on streamed events.
BATCH_ORIGIN = "BigQuery"
STREAM_ORIGIN = "simulacao_streaming"

# Lineage columns added by the bronze layer.
INGESTED_AT = "dt_ingestao"
ORIGIN = "origem"
PERIOD = "periodo_origem"
LINEAGE = (INGESTED_AT, ORIGIN, PERIOD)

# Columns ignored when deciding that two stored rows are the same row.
DEDUPE_IGNORED = (INGESTED_AT, ORIGIN)

# Pupil-result columns as delivered (the nine columns every delivery carries).
STUDENT_COLUMNS = (
    "id_aluno",
    "id_escola",
    "nu_ano_avaliacao",
    "co_uf",
    "co_municipio",
    "tp_dependencia",
    "vl_proficiencia_lp",
    "in_alfabetizado",
    "in_presenca_lp",
)

YEAR = "nu_ano_avaliacao"
SCORE = "vl_proficiencia_lp"
FLAG = "in_alfabetizado"
PRESENCE = "in_presenca_lp"
STATE = "co_uf"
STATE_NAME = "sg_uf"
MUNICIPALITY = "co_municipio"
MUNICIPALITY_NAME = "no_municipio"
ADMINISTRATION = "tp_dependencia"
ADMINISTRATION_LABEL = "tp_dependencia_desc"
SCHOOL = "id_escola"
STUDENT = "id_aluno"

# Inclusive score cut at or above which a pupil counts as literate.
LITERACY_CUT = 743.0

# Label given to missing or blank names and to unknown codes.
NOT_INFORMED = "Não Informado"

# Labels of the literacy flag: 1 is literate, anything else (NULL included) is not.
LITERATE_LABELS = {1: "Alfabetizado"}
NOT_LITERATE_LABEL = "Não Alfabetizado"

# Labels of the presence flag; anything else is NOT_INFORMED.
PRESENCE_LABELS = {1: "Presente", 0: "Ausente"}

# Labels of the school administration codes; anything else is NOT_INFORMED.
ADMINISTRATION_LABELS = {
    1: "1 - Federal",
    2: "2 - Estadual",
    3: "3 - Municipal",
    4: "4 - Privada",
}

# Column order of the enriched pupil table.
GOLD_STUDENT_COLUMNS = (
    "id_aluno",
    "id_escola",
    "nu_ano_avaliacao",
    "co_uf",
    "sg_uf",
    "co_municipio",
    "no_municipio",
    "tp_dependencia",
    "vl_proficiencia_lp",
    "in_alfabetizado",
    "in_presenca_lp",
    "status_alfabetizacao",
    "status_presenca_lp",
    "tp_dependencia_desc",
)

# Indicator measures, in output order, and the derived year-over-year columns.
MEASURES = (
    "total_alunos",
    "media_proficiencia_lp",
    "percentual_alfabetizados",
    "percentual_nao_alfabetizados",
)
PREVIOUS_SUFFIX = "_ano_anterior"
DIFFERENCES = {
    "media_proficiencia_lp": "dif_media_proficiencia_lp_yoy",
    "percentual_alfabetizados": "dif_percentual_alfabetizados_pp_yoy",
    "percentual_nao_alfabetizados": "dif_percentual_nao_alfabetizados_pp_yoy",
}
COUNT_CHANGE = ("total_alunos", "var_percentual_total_alunos_yoy")

# Grains of the stored indicator tables: group keys and the keys of one yearly series.
MUNICIPAL_KEYS = (YEAR, STATE, STATE_NAME, MUNICIPALITY, MUNICIPALITY_NAME, ADMINISTRATION)
TERRITORY_KEYS = (YEAR, STATE, MUNICIPALITY, ADMINISTRATION)
MUNICIPAL_SERIES = (STATE, MUNICIPALITY, ADMINISTRATION)
STATE_KEYS = (YEAR, STATE, STATE_NAME)
STATE_SERIES = (STATE,)
NATIONAL_KEYS = (YEAR,)
NATIONAL_SERIES = ()

# Measurement-event schema of the streaming source, in column order.
EVENT_SCHEMA_DDL = (
    "id_evento string, dt_evento timestamp, tipo_evento string, "
    "nu_ano_avaliacao int, co_uf int, sg_uf string, co_municipio int, "
    "no_municipio string, tp_dependencia int, in_presenca_lp int, "
    "vl_proficiencia_lp double, in_alfabetizado int, vl_peso_aluno_lp double"
)
NEW_MEASUREMENT = "nova_medicao_desempenho"
STREAM_QUERY_NAME = "streaming_alfabetizacao"

# Stored table names of each layer.
BRONZE_TABLES = {e: f"bronze_{e}" for e in ENTITIES}
SILVER_TABLES = {e: f"silver_{e}" for e in ENTITIES}
GOLD_STUDENTS = "gold_aluno"
GOLD_MUNICIPAL = "gold_indicador_municipio"
GOLD_STATE = "gold_indicador_estado"
GOLD_NATIONAL = "gold_indicador_brasil"
GOLD_TABLES = (GOLD_STUDENTS, GOLD_MUNICIPAL, GOLD_STATE, GOLD_NATIONAL)
EVENT_SOURCE = "eventos_streaming_origem"
EVENT_SINK = "bronze_streaming"
SILVER_EVENTS = "silver_eventos"
GOLD_EVENTS = "gold_indicador_eventos"

# Layout of the event tables: month of the event and number of the micro-batch that brought it.
EVENT_MONTH = "mes_evento"
BATCH = "lote"
