"""Spark SQL expressions for strict parsing of JSON lines.

``from_json`` drops unknown keys, accepts "NaN" as a number, rewrites 1.50 as 1.5 and ignores any
text after the first object. These expressions preserve that information by representing each value
as a *token*: a string is its opening quote followed by its unescaped content, and any other value
is its raw text. Every function takes SQL expressions and returns one.
"""

import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType

from oddbeat.functions.sql_text import string

_INTEGER = r"-?(?:[1-9]\d*|0)"
_NUMBER = rf"{_INTEGER}(?:\.\d+)?(?:[eE][-+]?\d+)?"
# The regex engine sees invalid UTF-8 as U+FFFD.
_UNESCAPED_TEXT = r'[^"\\\x00-\x1f\x{FFFD}]*+'
_STRING = (
    rf'"{_UNESCAPED_TEXT}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED_TEXT})*+"'
)
_WHITESPACE = r"[ \t\r\n]*+"
_COLON = f"{_WHITESPACE}:{_WHITESPACE}"
_AFTER_MEMBER = rf'{_WHITESPACE}(?:,{_WHITESPACE}(?=")|(?=\}}))'
_MAX_SIMPLE_DEPTH = 3
_IN_BRACES = string(r"(?s)\A\s*\{(.*)\}\s*\z")
_TRIMMED = string(r"(?s)\S(?:.*\S)?")
_NEVER_MATCH = "(?!)"
# Modulo infinity leaves finite numbers unchanged and turns infinities into NaN.
_FINITE_DOUBLE = "nanvl(try_cast({} AS DOUBLE) % double('inf'), NULL)"
# Matches JSON text up to and including the next bracket, comma or colon outside a string.
_UP_TO_DELIMITER = r'(?:"(?:[^"\\]++|\\.)*+"|[^"{}\[\],:]++)*+[{}\[\],:]'


class TokenSpec(NamedTuple):
    """Patterns for a field's valid values: unquoted, quoted, or as a :func:`parse_members` token.

    Each pattern has a single capture group that extracts the token.
    """

    bare: str
    quoted: str
    token: str
    conversion: str

    def convert(self, token: str) -> str:
        """Convert a token to the field's type. Empty tokens and out-of-range numbers yield null."""
        return f"if({token} != '', {self.conversion.format(token)}, NULL)"

    def kept(self, token: str) -> str:
        """Extract the captured part of a member's token, or an empty string on a mismatch."""
        anchored_pattern = rf"(?s)\A{self.token}\z"
        return f"regexp_extract({token}, {string(anchored_pattern)}, 1)"

    def value_of(self, token: str) -> str:
        """Validate and convert a member's token, yielding null if it is invalid for the field."""
        return self.convert(self.kept(token))


def _numeric_token_spec(pattern: str, conversion: str) -> TokenSpec:
    return TokenSpec(f"({pattern})", f'"({pattern})"', f'"?({pattern})', conversion)


ANY_VALUE = TokenSpec(
    f"({_NUMBER}|true|false)",
    f'("{_UNESCAPED_TEXT})"',
    "(.*)",
    """substring({0}, if(startswith({0}, '"'), 2, 1))""",
)
TOKEN_SPECS = {
    StringType(): TokenSpec(
        f"({_NEVER_MATCH})", ANY_VALUE.quoted, '(".*)', "substring({}, 2)"
    ),
    BooleanType(): TokenSpec(
        "(true|false)", f"({_NEVER_MATCH})", "(true|false)", "{} = 'true'"
    ),
    LongType(): _numeric_token_spec(_INTEGER, "try_cast({} AS BIGINT)"),
    DoubleType(): _numeric_token_spec(_NUMBER, _FINITE_DOUBLE),
    IntegerType(): _numeric_token_spec(
        _NUMBER, "try_cast(try_cast({} AS DOUBLE) AS INT)"
    ),
}


def _json_value_pattern(depth: int) -> str:
    """Build a regex for a valid JSON value nested at most ``depth`` levels deep."""
    scalar = f"{_NUMBER}|{_STRING}|true|false|null"
    if depth == 0:
        return scalar
    inner = _json_value_pattern(depth - 1)
    array = rf"\[{_WHITESPACE}(?:(?:{inner}){_WHITESPACE}(?:,{_WHITESPACE}(?!\])|(?=\])))*+\]"
    return rf"{scalar}|{array}|\{{{_WHITESPACE}(?:{_STRING}{_COLON}(?:{inner}){_AFTER_MEMBER})*+\}}"


def extract_simple_tokens(line: str, fields: Mapping[str, TokenSpec]) -> str:
    """Tokenize a *simple* object in one regex match. This fast path covers nearly every line.

    A simple object has shallow nesting, no escapes in its keys, and no escapes or nested values in
    ``fields``. The result is an array: each field's token, a non-empty marker if any value matches
    no field, and finally "{" if the line is a simple object. Missing entries are empty strings.

    With a numeric field ``a`` and a string field ``b``, the line ``{"b":"x","c":true,"a":"12"}``
    yields ``12``, ``"x``, ``true`` and ``{``.
    """
    keys = [_key_pattern(key) for key in fields]
    # One regex alternative per field, plus a catch-all for other simple values. Each has two
    # capture groups, for unquoted and quoted values. The key's opening quote is matched earlier.
    simple_patterns = [
        f'{key}"{_COLON}(?:{spec.bare}|{spec.quoted})'
        for key, spec in zip([*keys, _UNESCAPED_TEXT], [*fields.values(), ANY_VALUE])
    ]
    not_known_key = f'(?!(?:{"|".join([*keys, _NEVER_MATCH])})")'
    nested_or_escaped = rf'{not_known_key}{_UNESCAPED_TEXT}("){_COLON}(?:{_json_value_pattern(_MAX_SIMPLE_DEPTH)})'
    member = "|".join(
        [*simple_patterns, f'{_UNESCAPED_TEXT}"{_COLON}null', nested_or_escaped]
    )
    # The last alternative matches any other line, leaving all capture groups empty.
    pattern = rf'\A{_WHITESPACE}(\{{){_WHITESPACE}(?:"(?:{member}){_AFTER_MEMBER})*+\}}{_WHITESPACE}\z|(?s:.+)'
    # Replace the line with its capture groups, delimited by newlines, which no token can contain.
    tokens = "\n".join(f"${2 * i + 2}${2 * i + 3}" for i in range(len(simple_patterns)))
    replacement = f"{tokens}${2 * len(simple_patterns) + 2}\n$1"
    return f"split(regexp_replace({line}, {string(pattern)}, {string(replacement)}), '\\n')"


def parse_simple_members(line: str) -> str:
    """Parse like :func:`parse_members`, but much faster and for simple objects only."""
    member = string(rf'"([^"]*)"{_COLON}({_json_value_pattern(_MAX_SIMPLE_DEPTH)})')
    keys, values = (
        f"regexp_extract_all({line}, {member}, {group})" for group in (1, 2)
    )
    return zip_keys_and_tokens(
        keys, f"transform({values}, written -> {_parse_token('written')})"
    )


def zip_keys_and_tokens(keys: str, tokens: str) -> str:
    """Zip two arrays into an array of ``(key, token)`` structs."""
    return f"CAST(arrays_zip({keys}, {tokens}) AS ARRAY<STRUCT<key: STRING, token: STRING>>)"


def _key_pattern(key: str) -> str:
    needs_escapes = re.search(r'["\\\x00-\x1f]', key)
    return _NEVER_MATCH if needs_escapes else rf"\Q{key}\E"


def is_single_json_object(line: str) -> str:
    """Check whether the line is exactly one JSON object.

    Spark's parser stops after the first value. To detect trailing text, the line is parsed wrapped
    in an array and wrapped in an object, since no trailing text is valid in both.
    """
    return f"""({line} RLIKE {_IN_BRACES} AND is_valid_utf8({line})
                AND try_parse_json(concat('[', {line}, ']')) IS NOT NULL
                AND try_parse_json(concat('{{"line":', {line}, '}}')) IS NOT NULL)"""


def parse_members(line: str) -> str:
    """Parse a single valid JSON object into a ``(key, token)`` array. Nulls yield empty tokens.

    The line is split on the object's top-level delimiters.
    """
    depth = """seen.depth + CASE WHEN right(piece, 1) IN ('{', '[') THEN 1
                                 WHEN right(piece, 1) IN ('}', ']') THEN -1 ELSE 0 END"""
    is_split_point = (
        "seen.depth = 0 OR seen.depth = 1 AND right(piece, 1) IN (':', ',', '}')"
    )
    raw_pairs = f"""aggregate(
        regexp_extract_all({line}, {string(_UP_TO_DELIMITER)}, 0),
        named_struct('depth', 0, 'chars', 0, 'cuts', CAST(array() AS ARRAY<INT>)),
        (seen, piece) -> named_struct(
            'depth', {depth},
            'chars', seen.chars + length(piece),
            'cuts', if({is_split_point}, concat(seen.cuts, array(seen.chars + length(piece))), seen.cuts)),
        seen -> transform(
            array_repeat(0, int((size(seen.cuts) - 1) / 2)),
            (unused, i) -> array({_text_after_delimiter(line, "2 * i")}, {_text_after_delimiter(line, "2 * i + 1")})))"""
    key = "string(try_parse_json(pair[0]))"
    token = _parse_token("pair[1]")
    return (
        f"transform({raw_pairs}, pair -> named_struct('key', {key}, 'token', {token}))"
    )


def _parse_token(raw_value: str) -> str:
    return f"""CASE WHEN NOT startswith({raw_value}, '"') THEN if({raw_value} = 'null', '', {raw_value})
                    WHEN contains({raw_value}, '\\\\') THEN '"' || string(try_parse_json({raw_value}))
                    ELSE substring_index({raw_value}, '"', 2) END"""


def _text_after_delimiter(line: str, delimiter_index: str) -> str:
    start = f"seen.cuts[{delimiter_index}]"
    end = f"seen.cuts[{delimiter_index} + 1]"
    return f"regexp_extract(substring({line}, {start} + 1, {end} - {start} - 1), {_TRIMMED}, 0)"


def extract_matching_tokens(members: str, fields: Mapping[str, TokenSpec]) -> str:
    """Extract each field's token from :func:`parse_members` output, if it matches the spec."""
    tokens = (
        spec.kept(f"get(filter({members}, m -> m.key = {string(key)}), 0).token")
        for key, spec in fields.items()
    )
    return f"array({', '.join(tokens)})"


def kind(token: str) -> str:
    """Infer a token's data type: string, struct, array, boolean, bigint or double."""
    return f"""CASE WHEN startswith({token}, '"') THEN 'string'
                    WHEN startswith({token}, '{{') THEN 'struct'
                    WHEN startswith({token}, '[') THEN 'array'
                    WHEN {token} IN ('true', 'false') THEN 'boolean'
                    WHEN contains({token}, '.') OR try_cast({token} AS BIGINT) IS NULL THEN 'double'
                    ELSE 'bigint' END"""


def entries_to_json(entries: str, key: str, value: str) -> str:
    """Serialize an array of structs as a JSON object, yielding null if there are no entries.

    Entries are serialized individually because a single map would fail on duplicate keys.
    """
    member = (
        f"regexp_extract(to_json(map(entry.{key}, entry.{value})), {_IN_BRACES}, 1)"
    )
    joined = f"array_join(transform({entries}, entry -> {member}), ',')"
    return f"CASE WHEN size({entries}) > 0 THEN concat('{{', {joined}, '}}') END"
