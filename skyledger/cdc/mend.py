"""Reprocess quarantined messages, repairing three known format variations of CDC connectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.cdc import decode
from skyledger.functions import json_values
from skyledger.model import Column, Model

_BASE64_PATTERN = r"\A[A-Za-z0-9+/]+={0,2}\z"
# Redundant leading sign-extension bytes of a hex-encoded two's complement number.
_SIGN_EXTENSION_PATTERN = r"\A(?:00)+(?=[0-7])|\A(?:FF)+(?=[89A-F])"


def decode_with_repairs(messages: DataFrame, model: Model) -> DataFrame:
    """Decode JSON object messages like ``decode``, after applying these repairs:

    1. A message without a ``payload`` field is treated as the payload itself.
    2. A missing payload ``ts_ms`` falls back to ``source.ts_ms``.
    3. Base64 decimals in the after image are decoded (unscaled, big-endian, two's complement).
    """
    wrapped_message = (
        f"""IF({_has_field("payload")}, message, '{{"payload":' || message || '}}')"""
    )
    payloads = decode.parse_payloads(
        messages.withColumn("message", F.expr(wrapped_message)), model
    )
    parsed_source = json_values.parse_object(
        "message", "payload: struct<source: struct<ts_ms: bigint>>"
    )
    source_ts_ms = (
        f"{json_values.get_parsed_object(parsed_source)}.payload.source.ts_ms"
    )
    ts_ms = f"IF({_has_field('payload.ts_ms')}, ts_ms, {source_ts_ms})"
    repaired = payloads.withColumn("ts_ms", F.expr(ts_ms))
    for entity in model:
        for column in (column for column in entity.columns if column.kind == "decimal"):
            is_entity_upsert = (
                f"source_table = '{entity.name}' AND operation <> 'delete'"
            )
            value = f"coalesce(IF({is_entity_upsert}, {_decode_base64_number(column)}, NULL), image.{column.name})"
            image = F.col("image").withField(column.name, F.expr(value))
            repaired = repaired.withColumn("image", image)
    return decode.validate_payloads(repaired, model)


def _has_field(path: str) -> str:
    """Build a predicate that checks whether a message field exists, even if it is JSON null."""
    return (
        f"try_variant_get(try_parse_json(message), '$.{path}', 'variant') IS NOT NULL"
    )


def _decode_base64_number(column: Column) -> str:
    """Build SQL that decodes a Base64 image field of up to eight significant bytes, else null."""
    text = json_values.as_text(f"image.{column.name}")
    hex_digits = f"regexp_replace(hex(try_to_binary({text}, 'base64')), r'{_SIGN_EXTENSION_PATTERN}', '')"
    sign_extended = f"lpad({hex_digits}, 16, IF({hex_digits} < '8', '0', 'F'))"
    scale = column.type.rstrip(")").rpartition(",")[2]
    decimal_value = (
        f"try_cast(conv({sign_extended}, 16, -10) || 'E-{scale}' AS {column.type})"
    )
    is_decodable = f"length({text}) % 4 = 0 AND {text} RLIKE r'{_BASE64_PATTERN}' AND length({hex_digits}) <= 16"
    return f"IF({is_decodable}, CAST({decimal_value} AS VARIANT), NULL)"
