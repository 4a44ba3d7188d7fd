"""Column expressions shared by the operators."""

from subledger.functions.dates import (
    date_key,
    date_of_key,
    month_of_key,
    parse_event_ts,
    strict_date,
)
from subledger.functions.numeric import exact_ratio, percent
from subledger.functions.text import NA_TOKENS, null_na_tokens
