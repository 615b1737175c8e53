"""Column expressions for person and company names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column | str, last: Column | str) -> Column:
    """Concatenate two names with a space. Nulls are treated as empty, and the space is kept."""
    return F.concat(
        F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit(""))
    )


def plain_form(name: Column | str) -> Column:
    """Normalize a name for matching: apply Unicode NFC, lowercase it and remove spaces.

    Spark has no Unicode normalization, so this uses a pandas UDF. Deduplicate the names first.
    """

    @F.pandas_udf("string")
    def normalize_names(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower().str.replace(" ", "", regex=False)

    return normalize_names(name)
