"""`from_json` for untrusted documents: a type mismatch becomes null without affecting other values.

A *shape* specifies a document's schema. A dict is an object, a one-element list is an array, and a
string is a Spark type, `TEXT` or `TEXT_OR_NUMBER`. Spark's `string` type accepts any JSON value, so
strict text fields are parsed as variants and then validated.
"""

from collections.abc import Callable, Iterator

from velolake.functions.expressions import let

type Shape = str | list[Shape] | dict[str, Shape]

TEXT = "text"
TEXT_OR_NUMBER = "text or number"

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'flawed')"""


def text(variant: str) -> str:
    """Extract a JSON string. Other types return null, because only strings can be cast to binary."""
    return f"string(try_cast({variant} AS binary))"


def text_or_number(variant: str) -> str:
    """Extract a JSON string or number as a string. Other types return null."""
    return f"coalesce({text(variant)}, regexp_substr(try_cast({variant} AS string), '^[-0-9].*'))"


def filled_text(variant: str) -> str:
    """Cast a JSON value to a string, or return null if it is null, false, empty or numeric zero."""
    falsy_literals = """'null', 'false', '0', '0.0', '""', '[]', '{}'"""
    return f"if(to_json({variant}) IN ({falsy_literals}), NULL, try_cast({variant} AS string))"


def object_json(variant: str) -> str:
    """Serialize a JSON object. Any other value, including `[]`, becomes the empty object."""
    return let("json", f"to_json({variant})", "if(startswith(json, '{'), json, '{}')")


def value_digest(variant: str) -> str:
    """Hash a JSON value in canonical form, ignoring key order, whitespace, escapes and number formatting.

    `to_json` normalizes everything except numbers in scientific notation. A missing value is treated as null.
    """
    tokens = r"""regexp_extract_all(json, r'"(?:[^"\\]++|\\.)*+"|[-0-9][-0-9.E]*+|[^-0-9"]++', 0)"""
    decimal = "try_cast(token AS decimal(38, 20))"
    number = f"if(double({decimal}) = double(token), to_json(cast({decimal} AS variant)), token)"
    normalized = f"array_join(transform({tokens}, token -> if(token RLIKE '^[-0-9.]+(E|[.]0$)', {number}, token)), '')"
    canonical = f"if(json RLIKE '[0-9]E|[.]0(?![0-9])', {normalized}, json)"
    return f"unhex(sha2({let('json', _json_text(variant), canonical)}, 256))"


def integer_entries(json_text: str) -> str:
    """Return a JSON object's integer entries as (key, value) structs sorted by key, or null for a non-object."""
    int_value = "if(schema_of_variant(entry.value) = 'BIGINT', try_cast(entry.value AS int), NULL)"
    entries = f"map_entries({parse_object(json_text, 'map<string, variant>')})"
    typed_entries = f"transform({entries}, entry -> named_struct('key', entry.key, 'value', {int_value}))"
    return f"sort_array(filter({typed_entries}, entry -> entry.value IS NOT NULL))"


def parse_object(json_text: str, shape: Shape) -> str:
    """Parse a document using `shape`. Return null unless the input is exactly one JSON object."""
    if not isinstance(shape, dict):
        return (
            f"if({_is_single_object(json_text)}, {_from_json(json_text, shape)}, NULL)"
        )
    read_shape = {**shape, "flawed": "string"}
    parsed = _from_json(json_text, read_shape)
    if _has_object_lists(shape):
        parsed = let(
            "quick",
            parsed,
            f"if(quick.flawed IS NULL, quick, {_reparse_via_variant(json_text, shape)})",
        )
    return f"if({_is_single_object(json_text)}, {let('parsed', parsed, _coerce_text_fields('parsed', shape))}, NULL)"


def parse_large_object(json_text: str, shape: dict[str, Shape]) -> str:
    """Parse like `parse_object`, optimized for large arrays of objects.

    Validating each text field costs more than parsing it, so validation is skipped if a regex scan finds no
    suspect values. A missing object may be returned as null instead of as a struct of null fields.
    """
    read_shape = {**shape, "flawed": "string"}
    validated = let(
        "parsed",
        _from_json(json_text, read_shape),
        _coerce_text_fields("parsed", read_shape),
    )
    fast_path = f"if({_needs_text_validation(json_text, shape)}, {validated}, {_from_json(json_text, read_shape, 'string')})"
    fields = ", ".join(f"'{name}', quick.`{name}`" for name in shape)
    fallback = let(
        "parsed",
        _reparse_via_variant(json_text, shape),
        _coerce_text_fields("parsed", shape),
    )
    parsed = let(
        "quick",
        fast_path,
        f"if(quick.flawed IS NULL, named_struct({fields}), {fallback})",
    )
    return f"if({_is_single_object(json_text)}, {parsed}, NULL)"


_TYPE_VALIDATORS = {TEXT: text, TEXT_OR_NUMBER: text_or_number}
# Prefixes of values for which Spark's `string` type gives the same result as the validators.
_SAFE_VALUE_PATTERNS = {
    TEXT: '"|null',
    TEXT_OR_NUMBER: r'"|null|(?:0|-?[1-9][0-9]{0,17})[\s,}]',
}
_SAFE_LIST_PATTERN = r'null|\[(?:[\s,]|null|"[^"\\]*+")*+\]'


def _json_text(variant: str) -> str:
    return f"coalesce(to_json({variant}), 'null')"


def _is_single_object(json_text: str) -> str:
    """Check that the input is exactly one JSON object.

    `from_json` ignores trailing content, so wrap the input in an array and require the next element to be a
    sentinel holding the input's hash.
    """
    checksum = f"xxhash64({json_text})"
    items = _from_json(
        f"""concat('[', {json_text}, ',{{"_seal":', {checksum}, '}}]')""",
        [{"_seal": "bigint"}],
    )
    return let(
        "items",
        items,
        f"size(items) = 2 AND get(items, 0) IS NOT NULL AND get(items, 1)._seal = {checksum}",
    )


def _from_json(json_text: str, shape: Shape, text_type: str = "variant") -> str:
    schema = _spark_type(
        shape, lambda leaf: text_type if leaf in _TYPE_VALIDATORS else leaf
    )
    return f"from_json({json_text}, '{schema}', {_STRICT_JSON_OPTIONS})"


def _reparse_via_variant(json_text: str, shape: dict[str, Shape]) -> str:
    """Reparse a document that contains a type mismatch.

    One invalid element makes `from_json` drop the whole array, while a cast from variant drops only that
    element. Variants reject duplicate keys, so fall back to parsing level by level in that case.
    """
    read_shape = {**shape, "flawed": "string"}
    sanitized_json = f"to_json(try_cast(try_parse_json({json_text}) AS {_spark_type(shape, lambda leaf: 'variant')}))"
    return f"coalesce({_from_json(sanitized_json, read_shape)}, {_parse_by_level(json_text, read_shape)})"


def _needs_text_validation(json_text: str, shape: Shape) -> str:
    """Check for a text field key whose value fails its safe pattern, or Unicode escapes that could hide such a key."""
    fields_by_pattern: dict[str, list[str]] = {}
    for name, pattern in dict.fromkeys(_text_fields(shape)):
        fields_by_pattern.setdefault(pattern, []).append(name)
    unsafe_pattern = "|".join(
        rf'(?:{"|".join(keys)})"\s*+:\s*+(?!{pattern})'
        for pattern, keys in fields_by_pattern.items()
    )
    return rf"""({json_text} RLIKE r'"(?=\w)(?:{unsafe_pattern})' OR {json_text} RLIKE r'\\u00[3-7]')"""


def _text_fields(
    shape: Shape, name: str = "", in_list: bool = False
) -> Iterator[tuple[str, str]]:
    """Recursively yield the name and safe value pattern of each text field."""
    if isinstance(shape, dict):
        for field, field_shape in shape.items():
            yield from _text_fields(field_shape, field)
    elif isinstance(shape, list):
        yield from _text_fields(shape[0], name, in_list=True)
    elif shape in _TYPE_VALIDATORS:
        yield name, _SAFE_LIST_PATTERN if in_list else _SAFE_VALUE_PATTERNS[shape]


def _has_object_lists(shape: Shape) -> bool:
    return "array<struct" in _spark_type(shape, str)


def _parse_by_level(json_text: str, shape: Shape) -> str:
    """Parse one nesting level with arrays of objects left as strings, then parse each element separately."""
    if isinstance(shape, list):
        items = _from_json(json_text, ["string"])
        return f"transform({items}, item -> if(startswith(item, '{{'), {_parse_by_level('item', shape[0])}, NULL))"
    nested = [
        name for name, field_shape in shape.items() if _has_object_lists(field_shape)
    ]
    values = {name: f"level.`{name}`" for name in shape}
    values |= {name: _parse_by_level(values[name], shape[name]) for name in nested}
    fields = ", ".join(f"'{name}', {value}" for name, value in values.items())
    return let(
        "level",
        _from_json(json_text, shape | dict.fromkeys(nested, "string")),
        f"named_struct({fields})",
    )


def _spark_type(shape: Shape, leaf_type: Callable[[str], str]) -> str:
    if isinstance(shape, dict):
        return f"struct<{', '.join(f'`{name}`: {_spark_type(field_shape, leaf_type)}' for name, field_shape in shape.items())}>"
    if isinstance(shape, list):
        return f"array<{_spark_type(shape[0], leaf_type)}>"
    return leaf_type(shape)


def _coerce_text_fields(value: str, shape: Shape) -> str:
    """Convert the text fields of a parsed value from variants to strings."""
    if isinstance(shape, dict):
        fields = (
            f"'{name}', {_coerce_text_fields(f'{value}.`{name}`', field_shape)}"
            for name, field_shape in shape.items()
        )
        return f"named_struct({', '.join(fields)})"
    if isinstance(shape, list):
        return f"transform({value}, item -> {_coerce_text_fields('item', shape[0])})"
    return _TYPE_VALIDATORS[shape](value) if shape in _TYPE_VALIDATORS else value
