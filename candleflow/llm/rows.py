"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack all input columns into a struct named ``row`` and add the given ``columns``."""
    extra_columns = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *extra_columns)


def unpack_rows(df: DataFrame) -> DataFrame:
    """Restore the original columns from the ``row`` struct created by :func:`pack_rows`."""
    return df.select("row.*")


def null_safe_key(name: str) -> Column:
    """Wrap a column as a null-safe join key, so that nulls match each other and sort last."""
    return F.struct(F.col(name).isNull().alias("is_null"), F.col(name).alias("value"))
