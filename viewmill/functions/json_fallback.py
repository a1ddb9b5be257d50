"""Fallback to Python's JSON parser for valid JSON that Spark's parser rejects or alters.

Spark rejects JSON nested over 1,000 levels deep or containing a number of over 1,000 digits, and
rounds decimals to doubles. Functions that run on executors are nested so that they are serialized
by value and do not require this package to be installed there.
"""

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, octet_length, regexp_count
from pyspark.sql.types import StructType, VariantType

# Shorter strings cannot hit Spark's parser limits, even with the nesting added by our wrappers.
SAFE_LENGTH = 990

_LOSSY_NUMBER_PATTERN = r"[\[,:](?<!\d:)\s*+(?:-0|-?\d++[.eE]|-?\d{19})"


def needs_fallback_parser(text: Column) -> Column:
    """Cheaply flag all JSON that Spark may reject or alter, with few false positives."""
    is_deep = regexp_count(text, lit(r"[\[{]")) > SAFE_LENGTH
    size = octet_length(text)
    return (
        text.rlike(_LOSSY_NUMBER_PATTERN)
        | ((size > SAFE_LENGTH) & is_deep)
        | (size > 50_000)
    )


def normalize_json(
    text: Column, schema: str, boolean_keys: Sequence[str] = ()
) -> Column:
    """Rewrite a JSON object with only the keys in ``schema``, serializing values as strings.

    Numbers keep their original formatting, except under ``boolean_keys``, where they become
    booleans. An object declared as a variant remains an object with stringified values. Returns
    ``[]`` for non-object JSON, malformed input unchanged, and null if the nesting exceeds Python's
    recursion limit.
    """
    is_variant = {
        f.name: isinstance(f.dataType, VariantType) for f in StructType.fromDDL(schema)
    }

    def serialize(value: object) -> str:
        if isinstance(value, dict):
            return (
                "{"
                + ",".join(f"{serialize(k)}:{serialize(v)}" for k, v in value.items())
                + "}"
            )
        if isinstance(value, list):
            return "[" + ",".join(map(serialize, value)) + "]"
        return (
            value.decode()
            if isinstance(value, bytes)
            else json.dumps(value, ensure_ascii=False)
        )

    def stringify(value: object) -> str | None:
        return value if value is None or isinstance(value, str) else serialize(value)

    def normalize_field(key: str, value: object) -> object:
        if key in boolean_keys and isinstance(value, bytes):
            return bool(value.lower().split(b"e")[0].strip(b"-0."))
        if is_variant[key] and isinstance(value, dict):
            return {name: stringify(member) for name, member in value.items()}
        return stringify(value)

    def normalize_record(raw_json: str) -> str | None:
        try:
            # Numbers are kept as bytes, and int() rejects NaN and Infinity.
            value = json.loads(
                raw_json,
                parse_int=str.encode,
                parse_float=str.encode,
                parse_constant=int,
            )
            if not isinstance(value, dict):
                return "[]"
            return json.dumps(
                {key: normalize_field(key, value.get(key)) for key in is_variant}
            )
        except ValueError:
            return raw_json
        except RecursionError:
            return None

    @arrow_udf("string")
    def simplify_json(texts: pa.Array) -> pa.Array:
        return pa.array(
            [raw and normalize_record(raw) for raw in texts.to_pylist()], pa.string()
        )

    return simplify_json(text)


def extract_deep_json_paths(text: Column) -> Column:
    """Return distinct (``json_path``, ``json_type``) pairs; null for null or unparseable input."""
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        bytes: "number",
    }

    def collect_paths(raw_json: str) -> list[tuple[str, str]] | None:
        try:
            root = json.loads(
                raw_json,
                parse_int=str.encode,
                parse_float=str.encode,
                parse_constant=int,
            )
        except (ValueError, RecursionError):
            return None
        nodes = [("$", root)]
        for path, value in nodes:
            if isinstance(value, dict):
                nodes.extend((f"{path}.{key}", member) for key, member in value.items())
        return list(
            {(path, type_names.get(type(value), "null")) for path, value in nodes}
        )

    @arrow_udf("array<struct<json_path: string, json_type: string>>")
    def list_members(texts: pa.Array) -> pa.Array:
        entry_type = pa.struct({"json_path": pa.string(), "json_type": pa.string()})
        return pa.array(
            [collect_paths(raw or "") for raw in texts.to_pylist()],
            pa.list_(entry_type),
        )

    return list_members(text)
