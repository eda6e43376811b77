"""Column roles and missing-value expressions.

A column's role follows its Spark type: integer, floating and decimal columns
are ``numeric``; string columns are ``categorical``; dates, timestamps,
booleans and nested types are ``other``. A cell is missing when it is NULL or,
for floating columns, NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_ROLE = "numeric"
CATEGORICAL_ROLE = "categorical"
OTHER_ROLE = "other"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType)


def quoted(name: str) -> str:
    """Backtick-quote a column name so spaces, dots and digits are safe."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quoted(name))


def is_floating(data_type: T.DataType) -> bool:
    return isinstance(data_type, _FLOATING)


def is_integral(data_type: T.DataType) -> bool:
    return isinstance(data_type, _INTEGRAL)


def role_of(data_type: T.DataType) -> str:
    if isinstance(data_type, _INTEGRAL + _FLOATING + (T.DecimalType,)):
        return NUMERIC_ROLE
    if isinstance(data_type, (T.StringType, T.VarcharType, T.CharType)):
        return CATEGORICAL_ROLE
    return OTHER_ROLE


def columns_of_role(df: DataFrame, role: str) -> list[str]:
    """Names of the columns of one role, in table order.

    ``role`` is ``numeric``, ``categorical``, ``other`` or ``non_numeric``.
    """
    if role == "non_numeric":
        return [f.name for f in df.schema.fields if role_of(f.dataType) != NUMERIC_ROLE]
    return [f.name for f in df.schema.fields if role_of(f.dataType) == role]


def numeric_columns(df: DataFrame) -> list[str]:
    return columns_of_role(df, NUMERIC_ROLE)


def string_columns(df: DataFrame) -> list[str]:
    return columns_of_role(df, CATEGORICAL_ROLE)


def integer_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_integral(f.dataType)]


def missing(name: str, data_type: T.DataType) -> Column:
    """True where the cell is NULL, or NaN in a floating column."""
    c = col(name)
    if is_floating(data_type):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def clean_double(name: str, data_type: T.DataType) -> Column:
    """The column as DOUBLE with NaN turned into NULL."""
    c = col(name)
    if is_floating(data_type):
        return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))
    return c.cast("double")


def non_finite(name: str, data_type: T.DataType) -> Column:
    """True where a numeric cell is NULL, NaN or infinite."""
    c = col(name)
    if is_floating(data_type):
        return c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return c.isNull()
