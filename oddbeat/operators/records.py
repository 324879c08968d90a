"""Typed records from lines of JSON, on batches and streams, without losing what does not fit.

A *blank* line holds nothing and every other line is one *record*. A record that is not exactly one
JSON object is *corrupt*. A key outside the schema is *unknown* and a value that does not fit its
field is a *misfit*; both are *rescued*. A JSON null counts as an absent key, and case matters.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, from_json, inline
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from oddbeat.functions import json_text
from oddbeat.functions.sql_text import identifier, string
from oddbeat.operators.frames import computed_once, with_expressions
from oddbeat.readings import RECORD_SCHEMA

CORRUPT_FIELD = "_corrupt_record"

# Whether line_text holds anything but spaces and tabs. The first test spares most lines the second.
IS_RECORD = r"coalesce(startswith(line_text, '{') OR line_text RLIKE '[^ \t]', false)"

# One pattern with a branch per field is the fastest way up to about this many.
_MAX_MATCHED_FIELDS = 24
_KIND_TYPES = {"bigint": LongType(), "double": DoubleType(), "boolean": BooleanType()}
_WHOLE_LINE = f"""named_struct(
    'field', '{CORRUPT_FIELD}', 'reason', 'corrupt', 'raw_value', make_valid_utf8(line_text))"""
_OWN_COLUMNS = {
    "line_id",
    "source_file",
    "landed_at",
    "line_text",
    "is_corrupt",
    "rescued",
}


def parse_records(
    lines: DataFrame, schema: StructType = RECORD_SCHEMA, rescue: bool = False
) -> DataFrame:
    """As :func:`parse_lines`, without the blank lines."""
    return parse_lines(lines.filter(IS_RECORD), schema, rescue)


def parse_lines(
    lines: DataFrame, schema: StructType = RECORD_SCHEMA, rescue: bool = False
) -> DataFrame:
    """Parse ``line_text``, adding ``is_corrupt`` and a column for each field of ``schema``.

    With ``rescue``, also add ``rescued``: an array of ``(field, reason, raw_value)`` that is null
    or empty if everything fits. A corrupt record is rescued whole.
    """
    if len(schema) > _MAX_MATCHED_FIELDS:
        return _parsed_by_member(lines, schema, rescue)
    fits = {json_key(field): _fit(field) for field in schema}
    values = {
        field.name: _fit(field).convert(f"get(_tokens, {at})")
        for at, field in enumerate(schema)
    }
    records = with_expressions(
        _taken_apart(lines, fits),
        values | {"is_corrupt": f"_tokens IS NULL AND {IS_RECORD}"},
    )
    if rescue:
        records = computed_once(records, {"rescued": _rescued(schema)})
    return records.drop("_tokens", "_members")


def with_rescued_data(records: DataFrame) -> DataFrame:
    """Replace ``rescued`` by ``_rescued_data``, the text of a JSON object from field to value."""
    as_json = json_text.object_of_strings("rescued", "field", "raw_value")
    return records.withColumn("_rescued_data", expr(as_json)).drop("rescued")


def value_kinds(lines: DataFrame) -> DataFrame:
    """One row per non-null top-level value in ``lines``, with its ``field`` and its ``kind``."""
    usual = dict.fromkeys(RECORD_SCHEMA.names, json_text.ANY_VALUE)
    return (
        _taken_apart(lines.select("line_text"), usual)
        .selectExpr(f"inline_outer({_all_members(list(usual))})")
        .filter("token != ''")
        .selectExpr("key AS field", f"{json_text.kind('token')} AS kind")
    )


def schema_of_kinds(kinds: Mapping[str, str]) -> StructType:
    """A record schema from each key's kind. Kinds other than numbers and booleans are kept as text.

    JSON keys may differ only in case or hold any character, which column names cannot. Such a key
    gets a plain column name, and :func:`json_key` gives it back.
    """
    taken, schema = set(_OWN_COLUMNS), StructType()
    for key in sorted(kinds, key=lambda key: (key != key.lower(), key)):
        name = re.sub(r"[^0-9A-Za-z_]", "_", key).lstrip("_") or "field"
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        metadata = {"json_key": key, "any_kind": kinds[key] not in _KIND_TYPES}
        schema.add(name, _KIND_TYPES.get(kinds[key], StringType()), metadata=metadata)
    return schema


def json_key(field: StructField) -> str:
    """The JSON key that a field is read from."""
    return field.metadata.get("json_key", field.name)


def text_by_key(schema: StructType) -> StructType:
    """The same fields in the same order, named by their JSON keys and typed as text."""
    return StructType([StructField(json_key(field), StringType()) for field in schema])


def _fit(field: StructField) -> json_text.Fit:
    if field.dataType not in json_text.FITS:
        raise TypeError(
            f"field {field.name!r}: {field.dataType.simpleString()} is not supported"
        )
    return (
        json_text.ANY_VALUE
        if field.metadata.get("any_kind")
        else json_text.FITS[field.dataType]
    )


def _parsed_by_member(lines: DataFrame, schema: StructType, rescue: bool) -> DataFrame:
    """As :func:`parse_lines`, with a plan and a cost per value that no schema's width changes."""
    keys_by_fit = defaultdict(list)
    for field in schema:
        keys_by_fit[_fit(field)].append(string(json_key(field)))
    known = " ".join(
        f"WHEN m.key IN ({', '.join(keys)}) THEN array(string({fit.value_of('m.token')}))"
        for fit, keys in keys_by_fit.items()
    )
    members = f"""transform(
        filter({_all_members([])}, m -> m.token != ''),
        m -> named_struct('key', m.key, 'token', m.token, 'known', CASE {known} END))"""
    judged = computed_once(_taken_apart(lines, {}), {"_members": members})

    as_json = expr(json_text.object_of_strings("_members", "key", "known[0]"))
    typed = from_json(as_json, text_by_key(schema)).cast(schema)
    lost = f"""transform(filter(_members, m -> m.known[0] IS NULL), m -> named_struct(
        'field', m.key,
        'reason', nvl2(m.known, 'misfit', 'unknown'),
        'raw_value', {json_text.ANY_VALUE.convert("m.token")}))"""
    verdicts = [f"_tokens IS NULL AND {IS_RECORD} AS is_corrupt"]
    verdicts += (
        [f"if(is_corrupt, array({_WHOLE_LINE}), {lost}) AS rescued"] if rescue else []
    )
    records = judged.selectExpr("*", *verdicts).select("*", inline(array(typed)))
    return records.drop("_tokens", "_members")


def _taken_apart(lines: DataFrame, fits: Mapping[str, json_text.Fit]) -> DataFrame:
    """Add ``_tokens``, the values that fit, which is null unless the line is one object.

    For the few objects that are not ordinary, ``_members`` lists all values.
    """
    is_ordinary = f"get(_matched, {len(fits) + 1}) <=> '{{'"
    matched = json_text.ordinary_tokens("line_text", fits)
    is_unusual = f"NOT {is_ordinary} AND {json_text.is_one_object('line_text')}"
    listed = lines.selectExpr("*", f"{matched} AS _matched").selectExpr(
        "*", f"if({is_unusual}, {json_text.members('line_text')}, NULL) AS _members"
    )
    looked_up = json_text.fitting_tokens("_members", fits)
    tokens = f"if({is_ordinary}, _matched, if(_members IS NULL, NULL, {looked_up}))"
    return computed_once(listed, {"_tokens": tokens, "_members": "_members"}).drop(
        "_matched"
    )


def _has_others(keys: Sequence[str]) -> str:
    return f"(_members IS NOT NULL OR get(_tokens, {len(keys)}) != '')"


def _all_members(keys: Sequence[str]) -> str:
    known = json_text.keyed_tokens(
        f"array({', '.join(map(string, keys))})", f"slice(_tokens, 1, {len(keys)})"
    )
    listed = f"coalesce(_members, {json_text.ordinary_members('line_text')})"
    return f"if({_has_others(keys)}, {listed}, {known})"


def _rescued(schema: StructType) -> str:
    keys = [json_key(field) for field in schema]
    is_lost = [f"{identifier(name)} IS NULL" for name in schema.names]
    out_of_range = [
        f"{lost} AND get(_tokens, {at}) != ''" for at, lost in enumerate(is_lost)
    ]
    known_cases = " ".join(
        f"WHEN m.key = {string(key)} THEN if({lost}, 'misfit', NULL)"
        for key, lost in zip(keys, is_lost)
    )
    judged = f"""transform({_all_members(keys)}, m -> named_struct(
        'field', m.key,
        'reason', CASE WHEN m.token = '' THEN NULL {known_cases} ELSE 'unknown' END,
        'raw_value', {json_text.ANY_VALUE.convert("m.token")}))"""
    return f"""CASE WHEN is_corrupt THEN array({_WHOLE_LINE})
                    WHEN {" OR ".join([_has_others(keys), *out_of_range])}
                    THEN filter({judged}, entry -> entry.reason IS NOT NULL) END"""
