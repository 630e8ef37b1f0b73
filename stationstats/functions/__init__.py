"""Column expressions shared by the operators.

Everything here builds native Spark expressions, so it stays inside whole-stage
code generation; nothing calls back into Python per row.
"""

from stationstats.functions.fields import (
    TRIM_CHARACTERS,
    field,
    is_signed_long_text,
    line_fields,
    signed_long,
    trim_text,
)
from stationstats.functions.numbers import exact_mean, java_double_text, truncated_mean
from stationstats.functions.paths import base_name, file_year

__all__ = [
    "TRIM_CHARACTERS",
    "base_name",
    "exact_mean",
    "field",
    "file_year",
    "is_signed_long_text",
    "java_double_text",
    "line_fields",
    "signed_long",
    "trim_text",
    "truncated_mean",
]
