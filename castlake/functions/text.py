"""String expressions for parsing and normalizing catalogue ids and names."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_extract, translate, trim, when


def resource_id(uri: Column, resource_type: str) -> Column:
    """Extract the digits after the first '<resource_type>/' as a string: empty if none, null for a null URI."""
    return regexp_extract(uri, rf"{resource_type}/(\d*)", 1)


def id_to_string(column: str) -> Column:
    """Cast a numeric id to the string form used in member lists. Ids compare as strings, so '007' does not match 7."""
    return col(column).cast("string")


def parse_id(column: str) -> Column:
    """Parse a string id as a bigint, returning null unless it round-trips exactly. Inverse of `id_to_string`."""
    parsed_id = col(column).try_cast("bigint")
    return when(parsed_id.cast("string") == col(column), parsed_id)


def normalize_name(name: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters. Non-ASCII letters keep their case."""
    return translate(trim(name), string.ascii_uppercase, string.ascii_lowercase)


def is_null_or_empty(column: Column) -> Column:
    """Return whether a string is null or empty."""
    return column.isNull() | (column == "")
