"""Helpers to reference, sanitize and add corpus table columns using Spark built-ins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, make_valid_utf8

from oddbeat.functions.sql_text import identifier


def quoted_col(col_name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return col(identifier(col_name))


def sanitize_utf8(col_name: str) -> Column:
    """Cast a column to string and replace invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(quoted_col(col_name).cast("string"))


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    The struct is expanded with a generator so that downstream filters cannot re-evaluate it.
    """
    fields = inline(array(struct))
    field_names = df.select(fields).columns
    passthrough_cols = [
        quoted_col(name) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*passthrough_cols, fields)
