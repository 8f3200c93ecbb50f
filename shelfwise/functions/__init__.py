"""Column expressions shared by the loads and reports."""

from shelfwise.functions.expressions import (
    csv_fields,
    csv_line_is_well_formed,
    exact_ratio,
    integer_field,
    iso_date_field,
    revenue_field,
    time_key,
    unquote_csv_field,
)

__all__ = [
    "csv_fields",
    "csv_line_is_well_formed",
    "exact_ratio",
    "integer_field",
    "iso_date_field",
    "revenue_field",
    "time_key",
    "unquote_csv_field",
]
