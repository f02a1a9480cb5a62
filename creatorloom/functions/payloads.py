"""Strict parsing of raw JSON response bodies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from creatorloom.functions.expressions import ColumnOrName, apply_sql, let_sql

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_json_object(body: ColumnOrName, fields: str) -> Column:
    """Parse ``body`` to ``struct<fields>``; null unless it is exactly one complete JSON object.

    ``from_json`` alone is too permissive: it returns partial results for a truncated body and
    ignores anything after the first object. Wrapping the body in an envelope makes both syntax
    errors. A type mismatch also marks the record as corrupt but should only null that field, so
    those rare records get a separate syntax check with ``try_parse_json``.
    """
    envelope = F.concat(F.lit('{"bodies":['), body, F.lit('],"closed":true}'))
    schema = f"bodies array<struct<{fields}>>, closed boolean, _corrupt_record string"
    valid_object = """CASE
        WHEN parsed.closed AND size(parsed.bodies) = 1
            AND (parsed._corrupt_record IS NULL OR try_parse_json(envelope) IS NOT NULL)
        THEN get(parsed.bodies, 0)
    END"""
    parsed = f"from_json(envelope, '{schema}', {_STRICT_JSON_OPTIONS})"
    return apply_sql(f"envelope -> {let_sql('parsed', parsed, valid_object)}", envelope)
