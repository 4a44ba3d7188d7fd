"""Missing-value tokens of landed CSV exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that the CSV exports use for a missing value (the default
# missing-value tokens of common dataframe CSV readers).  Matching is exact:
# case-sensitive and untrimmed.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def null_na_tokens(c) -> Column:
    """Null out a text value that is exactly one of :data:`NA_TOKENS`."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~c.isin(*NA_TOKENS), c)
