"""Column expressions for nested structs, JSON strings and boolean flags."""

import re
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, from_json, get, lit, when, xxhash64
from pyspark.sql.types import StructType

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def safe_name(*parts: str) -> str:
    """Join the parts into a lower-case column name, replacing separators with underscores."""
    return re.sub(r"[\s\-/.]", "_", "_".join(part.strip() for part in parts)).lower()


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON object.

    Spark's JSON readers ignore trailing content after the first value. To detect it, the text is parsed as the first
    element of a two-element array and is valid only if the parser reaches the second: a sentinel checksum that the
    text itself cannot contain.
    """
    checksum = xxhash64(text).cast("string")
    parsed = from_json(
        concat(lit("["), text, lit(',"'), checksum, lit('"]')),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return text.rlike(r"\A\s*\{") & get(parsed, 1).eqNullSafe(checksum)


def leaves(
    struct_col: Column, schema: StructType, path: tuple[str, ...] = ()
) -> Iterator[Column]:
    """Flatten a nested struct into one column per leaf field, named by its path. Arrays and maps are not flattened."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from leaves(
                struct_col[field.name], field.dataType, (*path, field.name)
            )
        else:
            yield struct_col[field.name].alias(safe_name(*path, field.name))


def merge_flags(primary: Column, secondary: Column) -> Column:
    """Merge two variants of a flag: true if ``primary`` is true, otherwise the value of ``secondary``."""
    return when(primary, True).otherwise(secondary)


def last_true_label(flags: Mapping[str, Column]) -> Column:
    """Return the name of the last true flag, or null if none is true."""
    return coalesce(*(when(flag, name) for name, flag in reversed(list(flags.items()))))
