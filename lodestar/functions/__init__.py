"""Column expressions shared by readers and operators (all built-in, JVM-side)."""

from lodestar.functions.text import (
    ascii_fields, comma_fields, host_of, is_decimal_integer, is_decimal_number,
    line_tokens, utf16_key,
)
