"""Pupil results for open publication: keyed pseudonyms instead of ids, and no group in which a pupil stands out.

The secret reaches the executors as the data of a one-row table, so it stands in
no plan, log or output. The released rows are dealt out and sorted by their
pseudonyms: their order says nothing about schools. Pseudonyms are long and don't
compress, so they are computed anew after the rows moved.
"""

from __future__ import annotations

import logging
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import preset as P
from strata.operators.enrich import MAX_BROADCAST_ROWS, broadcast_if_small
from strata.plans.gold import gold_student_frame
from strata.session import scratch_tables
from strata.sources.deliveries import ParquetFolder
from strata.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)

RELEASED_STUDENTS = "publicacao_aluno"
SMALLEST_GROUP = 10
PSEUDONYM = "codigo_aluno"
GROUP = (P.YEAR, P.STATE, P.MUNICIPALITY, P.ADMINISTRATION)
RELEASED = (P.YEAR, P.STATE, P.STATE_NAME, P.MUNICIPALITY, P.MUNICIPALITY_NAME, P.ADMINISTRATION, P.SCORE, P.FLAG)

# Block size of SHA-256 and the two bytes that HMAC mixes its key with.
_BLOCK, _INNER, _OUTER = 64, 0x36, 0x5C


def with_pseudonyms(df: DataFrame, column: str, secret: bytes, out: str = PSEUDONYM) -> DataFrame:
    """Add ``out``: the HMAC-SHA-256 of ``column`` as text under ``secret``, in hexadecimal.

    ``secret`` has 16 to 64 bytes.
    """
    if not 16 <= len(secret) <= _BLOCK:
        raise ValueError("the secret must have 16 to 64 bytes")
    block = secret.ljust(_BLOCK, b"\0")
    keys = [(bytearray(b ^ _INNER for b in block), bytearray(b ^ _OUTER for b in block))]
    key_row = df.sparkSession.createDataFrame(keys, "_inner binary, _outer binary")
    inner = f"unhex(sha2(concat(_inner, CAST(CAST({column} AS string) AS binary)), 256))"
    return df.crossJoin(F.broadcast(key_row)).withColumn(out, F.expr(f"sha2(concat(_outer, {inner}), 256)")).drop("_inner", "_outer")


def _small_groups(rows: DataFrame, smallest: int) -> DataFrame:
    """Groups with fewer pupils than ``smallest``.

    A group whose pupils fill that many of 64 bins is large enough; only the
    other groups' pupils are counted one by one.
    """
    bins = F.bit_or(F.expr(f"IF({P.STUDENT} IS NULL, 0L, shiftleft(1L, CAST(pmod(xxhash64({P.STUDENT}), 64) AS int)))"))
    unsure = rows.groupBy(*GROUP).agg(F.bit_count(bins).alias("_bins")).where(F.col("_bins") < smallest).select(*GROUP)
    sizes = rows.join(broadcast_if_small(unsure, MAX_BROADCAST_ROWS), list(GROUP), "left_semi").groupBy(*GROUP).agg(F.count_distinct(P.STUDENT).alias("_pupils"))
    return broadcast_if_small(sizes.where(F.col("_pupils") < smallest).select(*GROUP, F.lit(True).alias("_small")), MAX_BROADCAST_ROWS)


def release_students(lake: Lakehouse, students: DataFrame, secret: bytes, smallest_group: int = SMALLEST_GROUP) -> tuple[int, int]:
    """Write the release table; returns how many rows lost their municipality and how many were withheld.

    A group is a year, state, municipality and administration type. Rows of
    groups with too few pupils first lose their municipality; rows that are
    still in too small a group are withheld.
    """
    small = F.col("_small").isNotNull()
    with scratch_tables(lake.spark, "release") as store:
        rows = store(students.select(P.STUDENT, *RELEASED), "rows")
        marked = rows.join(_small_groups(rows, smallest_group), list(GROUP), "left")
        types = {f.name: f.dataType for f in rows.schema}
        hidden = {P.MUNICIPALITY: F.lit(0).cast(types[P.MUNICIPALITY]), P.MUNICIPALITY_NAME: F.lit(P.NOT_INFORMED)}
        columns = [F.when(small, hidden[c]).otherwise(F.col(c)).alias(c) if c in hidden else F.col(c) for c in RELEASED]
        general = marked.select(P.STUDENT, *columns, (small & (F.col(P.MUNICIPALITY) != 0)).alias("_hidden"))
        # groups with a municipality are large enough by now
        withheld = _small_groups(general.where(F.col(P.MUNICIPALITY) == 0), smallest_group)
        kept = general.join(withheld, list(GROUP), "left_anti").select(P.STUDENT, *RELEASED)
        dealt = with_pseudonyms(kept, P.STUDENT, secret).withColumn("_to", F.hash(PSEUDONYM)).drop(PSEUDONYM).repartition("_to")
        coded = with_pseudonyms(dealt, P.STUDENT, secret).select(PSEUDONYM, *RELEASED)
        lake.overwrite(coded.sortWithinPartitions(PSEUDONYM, *RELEASED), RELEASED_STUDENTS)
        report = general.where("_hidden").count(), rows.count() - lake.read(RELEASED_STUDENTS).count()
    log.info("rows released without their municipality or withheld: %d, %d", *report)
    return report


def anonymised_release(spark: SparkSession, sf_dir: str, secret: bytes | None = None) -> DataFrame:
    """The published pupil results. Without a ``secret``, one is drawn for this release and forgotten."""
    lake = Lakehouse.for_run(spark, "anonymised_release")
    release_students(lake, gold_student_frame(ParquetFolder(spark, sf_dir)), secret or secrets.token_bytes(32))
    return lake.read(RELEASED_STUDENTS)
