"""Column expressions shared by the operators."""

from factorlab.functions.expr import (
    clip, finite_or_null, guard, parse_plain_number, row_mean, safe_div,
    latest_by_struct,
)
