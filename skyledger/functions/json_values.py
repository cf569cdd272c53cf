"""SQL expressions for strict JSON parsing inside the JVM.

By default, Spark coerces ``"12"`` to a number and ``12`` to a string, accepts single quotes, and
ignores trailing content after the first value. To prevent this, values are parsed as VARIANT,
which preserves their JSON type, and the input is wrapped in an array followed by a sentinel. The
sentinel is the second element only if the input was exactly one value. It is randomly generated
on each run, so the input cannot spoof it.
"""

import secrets

from skyledger.functions.keys import trim_char_padding
from skyledger.model import Column

_END_SENTINEL = f"end_{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'unread')"""

# ISO 8601 timestamps in extended or basic format, with hour precision or finer. Spark can cast
# the common form without normalization.
_COMMON_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?\z"
)
_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)?\z"
)
_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
# Years 1 to 9999, in days since the Unix epoch.
_EPOCH_DAYS_RANGE = "BETWEEN -719162 AND 2932896"


def _with_end_sentinel(text: str) -> str:
    return f"""'[' || {text} || ',{{"{_END_SENTINEL}":true}}]'"""


def is_json(text: str) -> str:
    """Check whether the text is exactly one valid JSON value."""
    items = f"try_parse_json({_with_end_sentinel(text)})"
    return f"(try_variant_get({items}, '$[1].{_END_SENTINEL}', 'variant') IS NOT NULL)"


def parse_object(text: str, fields_ddl: str) -> str:
    """Parse a JSON object's declared fields for use by ``get_parsed_object`` and ``is_object``."""
    schema = (
        f"items array<struct<{fields_ddl}, {_END_SENTINEL}: boolean>>, unread string"
    )
    document = f"""'{{"items":' || {_with_end_sentinel(text)} || '}}'"""
    return f"from_json({document}, '{schema}', {_STRICT_JSON_OPTIONS})"


def get_parsed_object(parsed: str) -> str:
    """Return the struct of parsed fields. Fields that don't match the schema are null."""
    return f"get({parsed}.items, 0)"


def is_object(parsed: str, text: str) -> str:
    """Check whether the text is one complete JSON object, reparsing only after a parse error."""
    is_clean_parse = (
        f"{parsed}.unread IS NULL AND get({parsed}.items, 1).{_END_SENTINEL} <=> TRUE"
    )
    return f"({get_parsed_object(parsed)} IS NOT NULL AND ({is_clean_parse} OR {is_json(text)}))"


def is_absent(field: str) -> str:
    """Check whether a field is missing or JSON null."""
    return f"try_cast({field} AS STRING) IS NULL"


def as_text(field: str) -> str:
    """Return the field's value if it is a JSON string, the only JSON type that casts to BINARY."""
    return f"string(try_cast({field} AS BINARY))"


def field_type(column: Column) -> str:
    """Return the cheapest parse type for a column that still detects malformed values."""
    if column.kind == "timestamp":
        return "string"
    is_strict = column.kind in ("int", "bigint", "double", "boolean")
    return column.spark_type if is_strict and not column.nullable else "variant"


def value(field: str, parsed_type: str, column: Column) -> str:
    """Cast a field to its column's type, giving null if it is malformed or the cast is lossy."""
    cast_expr = f"try_cast({field} AS {column.spark_type})"
    json_type = f"schema_of_variant({field})"
    is_number = f"{json_type} NOT IN ('STRING', 'BOOLEAN')"
    if column.spark_type == "string":
        return trim_char_padding(column, as_text(field))
    if column.spark_type == parsed_type:
        return field
    if column.kind == "timestamp":
        return _parse_timestamp(f"try_cast({field} AS STRING)")
    if column.kind == "date":
        return _parse_date(field)
    type_checks = {
        "decimal": f"{is_number} AND {cast_expr} = try_cast({field} AS DECIMAL(38,18))",
        "double": is_number,
        "int": f"{json_type} = 'BIGINT'",
        "bigint": f"{json_type} = 'BIGINT'",
        "boolean": f"{json_type} = 'BOOLEAN'",
    }
    return f"IF({type_checks[column.kind]}, {cast_expr}, NULL)"


def _parse_timestamp(text: str) -> str:
    extended_format = f"regexp_replace({text}, r'{_ISO_TIMESTAMP_PATTERN}', '$1-$2-$3T$4:$5:$6.$70$8')"
    zero_filled = f"regexp_replace({extended_format}, ':(?=[:.])', ':00')"
    normalized = f"""CASE
        WHEN {text} RLIKE r'{_COMMON_TIMESTAMP_PATTERN}' THEN {text}
        WHEN {text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN {zero_filled} END"""
    return f"try_cast({normalized} AS TIMESTAMP)"


def _parse_date(field: str) -> str:
    """Parse a date from an ISO 8601 string or from epoch days, as sent by CDC tools."""
    epoch_days = f"try_cast({field} AS INT)"
    return f"""CASE
        WHEN {as_text(field)} RLIKE r'{_DATE_PATTERN}' THEN try_cast({field} AS DATE)
        WHEN schema_of_variant({field}) = 'BIGINT' AND {epoch_days} {_EPOCH_DAYS_RANGE}
            THEN date_from_unix_date({epoch_days}) END"""


def is_valid_value(typed_value: str, column: Column) -> str:
    """Check that a ``value`` result is non-null and meets constraints beyond its Spark type."""
    if column.width:
        return f"length({typed_value}) <= {column.width}"
    if column.kind == "double":
        return f"abs({typed_value}) < double('inf')"
    return (
        is_json(typed_value) if column.kind == "json" else f"{typed_value} IS NOT NULL"
    )
