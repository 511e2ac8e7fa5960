"""JSON parsing for unvalidated response bodies: strict about syntax, lenient about types."""

import uuid
from collections.abc import Callable, Iterator
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# The envelope and sentinel keys are random, so a response body cannot close or spoof the envelope around it.
_FOUND, _MARK = (f"{name}_{uuid.uuid4().hex}" for name in ("found", "mark"))

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING = rf'("{_STRING_CONTENT}"\s*:)|("){_STRING_CONTENT}(")'
# Matches the start of a string array element whose content begins like a JSON object.
_QUOTED_OBJECT = (
    r'([\[,]\s*")(?=(?: |\\[ntr]|\\u00[02]\w)*+(?:\{|\\u007[bB])'
    + _STRING_CONTENT
    + r'"\s*[,\]])'
)


def nullable_struct(**field_types: DataType) -> StructType:
    """Build a struct type of nullable fields, to declare the subset of a document's schema that a job reads."""
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def parse_object(json_text: Column | str, schema: StructType) -> Column:
    """Parse a string that contains exactly one JSON object, returning null for any other input.

    A value of the wrong type becomes null without affecting other values. Plain `from_json`
    guarantees neither: it ignores trailing content, returns partial results for malformed
    objects, and drops a whole array if one element has the wrong type. The input is therefore
    wrapped in an envelope that only parses if there is no trailing content, and the few records
    flagged as corrupt are validated and reparsed element by element. Clean records are parsed once.
    """
    wrapped = concat(
        lit(f'{{"{_FOUND}":['), json_text, lit(f',{{"{_MARK}":true}}],"{_MARK}":true}}')
    )
    sentinel_schema = nullable_struct(**{_MARK: BooleanType()})
    payload_field = StructField(
        _FOUND, ArrayType(StructType([*schema, *sentinel_schema]))
    )
    envelope_schema = StructType(
        [payload_field, *sentinel_schema, *nullable_struct(tripped=StringType())]
    )
    first_pass = from_json(
        wrapped,
        envelope_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "tripped"},
    )
    is_well_formed = from_json(wrapped, sentinel_schema, _STRICT_JSON_OPTIONS)[_MARK]

    def unwrap_or_reparse(parsed: Column) -> Column:
        is_single_value = (
            parsed[_MARK]
            & (array_size(parsed[_FOUND]) == 2)
            & get(parsed[_FOUND], 1)[_MARK]
        )
        value = when(parsed["tripped"].isNull(), parsed[_FOUND][0].dropFields(_MARK))
        # Prefix strings that contain serialized objects, or the per-element fallback would parse them as objects.
        escaped = regexp_replace(json_text, _QUOTED_OBJECT, "$1_")
        return when(
            is_single_value,
            value.when(is_well_formed, _parse_by_entry(escaped, schema)),
        )

    return _evaluate_once(first_pass, unwrap_or_reparse)


def blank_string_values(json_text: Column | str) -> Column:
    """Replace every string value in valid JSON with an empty string, preserving the keys."""
    return regexp_replace(json_text, _KEY_OR_STRING, "$1$2$3")


def json_type(value: Column) -> Column:
    """Return the JSON type of a value read as text from `blank_string_values` output, where only strings are empty."""
    return (
        when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once by binding it to a lambda variable, which Catalyst never inlines."""
    return transform(array(expr), func)[0]


def _parse_by_entry(json_text: Column | str, schema: DataType) -> Column:
    """Parse an object with its array elements left as strings, then parse each element separately."""
    array_fields = list(_find_array_fields(schema))

    def parse_elements(elements: Column, element_schema: DataType) -> Column:
        return transform(
            elements, lambda element: _parse_by_entry(element, element_schema)
        )

    def parse_arrays(shallow: Column) -> Column:
        result = shallow
        for path, element_schema in array_fields:
            result = result.withField(
                ".".join(path),
                parse_elements(reduce(getitem, path, shallow), element_schema),
            )
        return result

    shallow = from_json(json_text, _with_string_elements(schema), _STRICT_JSON_OPTIONS)
    return _evaluate_once(shallow, parse_arrays) if array_fields else shallow


def _find_array_fields(
    data_type: DataType, path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Yield the path and element type of each outermost array in a data type."""
    if isinstance(data_type, ArrayType):
        yield path, data_type.elementType
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _find_array_fields(field.dataType, (*path, field.name))


def _with_string_elements(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(StringType())
    if isinstance(data_type, StructType):
        return nullable_struct(
            **{field.name: _with_string_elements(field.dataType) for field in data_type}
        )
    return data_type
