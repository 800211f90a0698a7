"""Column helpers with the warehouse's calendar, division, text and rounding semantics."""

from strata.functions.compat import (
    full_name,
    full_name_blanks,
    int_avg,
    int_div,
    month_diff,
    norm_code,
    percent_text,
    year_diff,
    yyyymmdd_to_date,
)
