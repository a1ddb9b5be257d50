"""Extract typed values from raw JSON. Unparseable input becomes null instead of failing the job.

Spark's parsers stop after the first JSON value and ignore trailing content. To detect it, the input
is parsed as the middle element of an array, between two sentinels. Each sentinel holds a hash of
the input, so the input cannot contain the sentinel itself.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    coalesce,
    concat,
    element_at,
    flatten,
    from_json,
    get,
    get_json_object,
    lit,
    lower,
    map_entries,
    map_from_arrays,
    octet_length,
    regexp_extract,
    replace,
    schema_of_variant,
    size,
    struct,
    substring,
    transform,
    trim,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

_SENTINEL_KEY = "message_digest"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Accepted boolean strings, compared after trimming and lowercasing.
_TRUE_STRINGS = ("true", "t", "yes", "y", "1")
_FALSE_STRINGS = ("false", "f", "no", "n", "0")

_ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?)?)(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse the keys in ``schema`` into a struct; null unless the input is exactly one JSON object.

    Declare each key as ``string`` (non-string values yield their JSON text) or ``variant``, so that
    a type mismatch cannot invalidate the message. Faster than reading each key from a variant.
    """
    wrapper_schema = (
        f"values array<struct<{schema}, {_SENTINEL_KEY} string>>, corrupt string"
    )

    def parse(digest: Column) -> Column:
        def unwrap(parsed: Column) -> Column:
            before, value, after = (get(parsed["values"], index) for index in range(3))
            has_sentinels = (before[_SENTINEL_KEY] == digest) & (
                after[_SENTINEL_KEY] == digest
            )
            return when(parsed["corrupt"].isNull() & has_sentinels, value)

        wrapped = concat(
            lit('{"values":'), _wrap_with_sentinels(text, digest), lit("}")
        )
        return _let(from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS), unwrap)

    return _let(_digest(text), parse)


def parse_json_variant(text: Column) -> Column:
    """Parse a string into a variant; null unless it is exactly one JSON value."""

    def unwrap(parsed: Column) -> Column:
        has_sentinel = try_variant_get(
            parsed, f"$[2].{_SENTINEL_KEY}", "string"
        ) == _digest(text)
        return when(has_sentinel, try_variant_get(parsed, "$[1]", "variant"))

    return _let(try_parse_json(_wrap_with_sentinels(text, _digest(text))), unwrap)


def extract_json_text(variant: Column, path: str) -> Column:
    """Extract the string at ``path`` in a variant. Non-string values yield their JSON text."""
    return try_variant_get(variant, path, "string")


def extract_raw_json_text(
    variant: Column, text: Column, key: str, field: str
) -> Column:
    """Apply :func:`extract_json_text` to a field of the variant parsed from ``key`` in ``text``.

    Variants sort object keys, so objects and arrays, which are rare, are re-read from the raw JSON.
    """
    extracted = extract_json_text(variant, f"$.{field}")
    is_nested = substring(extracted, 1, 1).isin("{", "[")
    return when(is_nested, get_json_object(text, f"$.{key}.{field}")).otherwise(
        extracted
    )


def extract_json_boolean(message: Column, text: Column, key: str) -> Column:
    """Extract ``key`` as a boolean from the :func:`parse_json_object` result for ``text``.

    Accepts JSON booleans, numbers (0 is false, all others are true) and common boolean strings.
    """
    raw_value = message[key]
    normalized = lower(trim(raw_value))
    # Re-parse the JSON only for uncommon values, to distinguish the number 2 from the string "2".
    # Spark's cast also accepts tab-padded strings, so values with control characters are excluded.
    cast_value = try_variant_get(try_parse_json(text), f"$.{key}", "boolean")
    return (
        when(normalized.isin(*_TRUE_STRINGS), True)
        .when(normalized.isin(*_FALSE_STRINGS), False)
        .when(~raw_value.rlike(r"\p{Cntrl}"), cast_value)
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO date or timestamp as ``timestamp_ntz``, ignoring any time zone or offset."""
    return regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def extract_json_paths(text: Column) -> Column:
    """Return distinct (``json_path``, ``json_type``) pairs for the root and all nested fields.

    Arrays are not traversed. Each step expands one level, and the number of opening braces is an
    upper bound on the nesting depth.
    """

    def get_children(parent: Column) -> Column:
        entries = map_entries(
            try_variant_get(parent["value"], "$", "map<string, variant>")
        )
        return transform(
            coalesce(entries, array()),
            lambda entry: struct(
                concat(parent["path"], lit("."), entry["key"]).alias("path"),
                entry["value"].alias("value"),
            ),
        )

    def expand_level(levels: Column, _step: Column) -> Column:
        frontier = element_at(levels, -1)
        expanded = concat(levels, array(flatten(transform(frontier, get_children))))
        return when(size(frontier) > 0, expanded).otherwise(levels)

    def describe_node(node: Column) -> Column:
        return struct(
            node["path"].alias("json_path"),
            _json_type(node["value"]).alias("json_type"),
        )

    root = array(array(struct(lit("$"), parse_json_variant(text))))
    brace_count = octet_length(text) - octet_length(replace(text, lit("{")))
    levels = aggregate(
        array_repeat(lit(0), coalesce(brace_count, lit(0))),
        root.cast("array<array<struct<path: string, value: variant>>>"),
        expand_level,
    )
    return array_distinct(transform(flatten(levels), describe_node))


def _digest(text: Column) -> Column:
    return F.hex(xxhash64(text))


def _wrap_with_sentinels(text: Column, digest: Column) -> Column:
    sentinel = (lit(f'{{"{_SENTINEL_KEY}":"'), digest, lit('"}'))
    return concat(lit("["), *sentinel, lit(","), text, lit(","), *sentinel, lit("]"))


def _json_type(value: Column) -> Column:
    # Keyed by the prefix of Spark's variant type name. All other types are numeric.
    names = {
        "OBJE": "object",
        "ARRA": "array",
        "STRI": "string",
        "BOOL": "boolean",
        "VOID": "null",
    }
    by_prefix = map_from_arrays(lit(list(names)), lit(list(names.values())))
    type_name = try_element_at(by_prefix, substring(schema_of_variant(value), 1, 4))
    return when(value.isNull(), "invalid").otherwise(coalesce(type_name, lit("number")))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it."""
    return transform(array(value), body)[0]
