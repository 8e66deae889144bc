"""Column expressions shared by the operators; all run inside the JVM."""

from telemetra.functions.fields import (
    field, is_decimal_text, is_long_text, java_split, java_trim,
)
from telemetra.functions.readings import is_valid_reading
from telemetra.functions.text import (
    java_double_text, named_fields, record_text, tuple_text,
)
from telemetra.functions.tokens import is_blank, split_tokens

__all__ = [
    "field", "is_blank", "is_decimal_text", "is_long_text", "is_valid_reading",
    "java_double_text", "java_split", "java_trim", "named_fields",
    "record_text", "split_tokens", "tuple_text",
]
