"""Backfill stored records from their rescued data after schema drift."""

import string
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StringType

from oddbeat.errors import SettingError
from oddbeat.functions import json_text, sql_text
from oddbeat.operators.frames import with_expressions_once, with_expressions
from oddbeat.readings import SIGNALS

_CASE_INSENSITIVE_FIELDS = ("device_id", *SIGNALS)


def recover_fields(records: DataFrame, new_columns: Mapping[str, str]) -> DataFrame:
    """Backfill null fields from ``_rescued_data``, leaving only the unused entries there.

    ``device_id`` and the signals match keys ignoring ASCII case, using the first key in code point
    order with a valid value. ``new_columns`` maps column names to SQL types; these require an exact
    key match. Existing values are never overwritten, so recovery is idempotent.
    """
    missing_columns = {
        name: dtype
        for name, dtype in new_columns.items()
        if name not in records.columns
    }
    df = with_expressions(
        records,
        {name: f"CAST(NULL AS {dtype})" for name, dtype in missing_columns.items()},
    )
    entries = "array_sort(map_entries(from_json(_rescued_data, 'MAP<STRING, STRING>')))"
    lowercase_key = (
        f"translate(entry.key, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    key_exprs = dict.fromkeys(new_columns, "entry.key") | dict.fromkeys(
        _CASE_INSENSITIVE_FIELDS, lowercase_key
    )

    match_exprs, fill_exprs = [], {}
    for i, (name, key) in enumerate(key_exprs.items()):
        column, dtype = sql_text.identifier(name), df.schema[name].dataType
        is_match = f"{key} = {sql_text.string(name)} AND {_value('entry.value', dtype)} IS NOT NULL"
        match_exprs.append(
            f"if({column} IS NULL, get(filter(_entries, entry -> {is_match}), 0), NULL)"
        )
        fill_exprs[name] = f"coalesce({column}, {_value(f'_taken[{i}].value', dtype)})"
    df = with_expressions_once(df, {"_entries": entries})
    df = with_expressions_once(df, {"_taken": f"array({', '.join(match_exprs)})"})
    remaining_json = json_text.entries_to_json(
        "array_except(_entries, _taken)", "key", "value"
    )
    return with_expressions(df, fill_exprs | {"_rescued_data": remaining_json}).drop(
        "_entries", "_taken"
    )


def _value(raw_expr: str, dtype: DataType) -> str:
    if dtype not in json_text.TOKEN_SPECS:
        raise SettingError(
            f"a column of type {dtype.simpleString()} cannot be recovered"
        )
    return (
        raw_expr
        if dtype == StringType()
        else json_text.TOKEN_SPECS[dtype].value_of(raw_expr)
    )
