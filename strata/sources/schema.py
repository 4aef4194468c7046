"""Column-name and type handling for deliveries whose schemas drift between periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaConflict(ValueError):
    """Two deliveries (or two columns of one) cannot be reconciled."""


# Numeric types from narrowest to widest; a pair widens to the later one.
_NUMERIC_ORDER = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
)


def ident(name: str) -> str:
    """``name`` as a quoted SQL identifier, safe for names holding dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def quoted(name: str) -> Column:
    """Column by exact name, safe for names holding dots or spaces."""
    return F.col(ident(name))


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Rename every top-level column to lower case.

    Fails when two columns differ only in case, since lower-casing would
    silently merge them.
    """
    seen: dict[str, str] = {}
    for name in df.columns:
        low = name.lower()
        if low in seen and seen[low] != name:
            raise SchemaConflict(f"columns {seen[low]!r} and {name!r} differ only in case")
        seen[low] = name
    if all(n == n.lower() for n in df.columns):
        return df
    return df.toDF(*[n.lower() for n in df.columns])


def _numeric_rank(dt: T.DataType) -> int | None:
    for i, cls in enumerate(_NUMERIC_ORDER):
        if isinstance(dt, cls):
            return i
    return None


def widen(a: T.DataType | None, b: T.DataType | None, column: str = "?") -> T.DataType:
    """The type both ``a`` and ``b`` fit in: equal types stay, numerics widen.

    A missing side (None) yields the other one. A float next to an int or
    bigint becomes double, since a float would change large ids. Decimals widen to a decimal
    holding both, or to double next to a floating type. Anything else
    (for example a number against text) is a conflict.
    """
    if a is None and b is None:
        raise SchemaConflict(f"column {column!r} has no type")
    if a is None:
        return b
    if b is None or a == b:
        return a
    if isinstance(a, T.DecimalType) or isinstance(b, T.DecimalType):
        return _widen_decimal(a, b, column)
    ra, rb = _numeric_rank(a), _numeric_rank(b)
    if ra is None or rb is None:
        raise SchemaConflict(
            f"column {column!r} is {a.simpleString()} in one delivery and {b.simpleString()} in another"
        )
    if isinstance(a, T.FloatType) != isinstance(b, T.FloatType) and max(ra, rb) == _NUMERIC_ORDER.index(T.FloatType) and min(ra, rb) >= _NUMERIC_ORDER.index(T.IntegerType):
        return T.DoubleType()
    return a if ra >= rb else b


_INTEGRAL_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 20}


def _as_decimal(dt: T.DataType) -> T.DecimalType | None:
    if isinstance(dt, T.DecimalType):
        return dt
    for cls, digits in _INTEGRAL_DIGITS.items():
        if isinstance(dt, cls):
            return T.DecimalType(digits, 0)
    return None


def _widen_decimal(a: T.DataType, b: T.DataType, column: str) -> T.DataType:
    if isinstance(a, (T.FloatType, T.DoubleType)) or isinstance(b, (T.FloatType, T.DoubleType)):
        return T.DoubleType()
    da, db = _as_decimal(a), _as_decimal(b)
    if da is None or db is None:
        raise SchemaConflict(
            f"column {column!r} is {a.simpleString()} in one delivery and {b.simpleString()} in another"
        )
    scale = max(da.scale, db.scale)
    digits = max(da.precision - da.scale, db.precision - db.scale)
    if digits + scale > 38:
        raise SchemaConflict(f"column {column!r} needs {digits + scale} digits; a decimal holds 38")
    return T.DecimalType(digits + scale, scale)


def unify(schemas: Sequence[T.StructType]) -> T.StructType:
    """Union of the columns of ``schemas`` (first-seen order) with widened types.

    Names are compared without case and returned in lower case.
    """
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    for schema in schemas:
        lowered = set()
        for field in schema.fields:
            name = field.name.lower()
            if name in lowered:
                raise SchemaConflict(f"column {field.name!r} appears twice when case is ignored")
            lowered.add(name)
            if name not in types:
                order.append(name)
                types[name] = field.dataType
            else:
                types[name] = widen(types[name], field.dataType, name)
    return T.StructType([T.StructField(n, types[n], True) for n in order])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` in order, casting and NULL-filling.

    Columns are matched without case. One ``select`` keeps the projection a
    single node for the optimizer.
    """
    by_lower = {c.lower(): c for c in df.columns}
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for field in schema.fields:
        source = by_lower.get(field.name.lower())
        target = field.dataType.simpleString()
        if source is None:
            exprs.append(f"CAST(NULL AS {target}) AS {ident(field.name)}")
        elif types[source] != field.dataType:
            exprs.append(f"CAST({ident(source)} AS {target}) AS {ident(field.name)}")
        else:
            exprs.append(f"{ident(source)} AS {ident(field.name)}")
    return df.selectExpr(*exprs)
