"""Normal form of offence descriptions.

Descriptions arrive in variant spellings of one offence: other case, doubled
or surrounding spaces, an en dash for ``-``, a no-break space.  The normal form
is Unicode NFKC, en and em dashes as ``-``, every run of white space as one
space, no surrounding space, upper case; empty text becomes null.

Spark has no NFKC function, so the normal form is a vectorised pandas UDF.  Jobs
apply it to the distinct raw descriptions only (after a partial aggregation),
never row by row over the log.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _normal_form_function():
    """Build the batch function inside a closure so that it is shipped to Python
    workers by value and runs without this package installed there."""

    def normal_form(values: pd.Series) -> pd.Series:
        import re
        import unicodedata

        space_run = re.compile(r"\s+")

        def one(value):
            text = unicodedata.normalize("NFKC", value)
            # En dash and em dash become a plain hyphen-minus.
            text = text.replace("\u2013", "-").replace("\u2014", "-")
            text = space_run.sub(" ", text).strip().upper()
            return text or None

        forms = {v: one(v) if isinstance(v, str) else None for v in values.unique()}  # few differ in a log
        return pd.Series([forms.get(v) for v in values], index=values.index, dtype=object)

    return normal_form


def normalize_text(value: str | None) -> str | None:
    """The normal form of one description (the same rule the UDF applies)."""
    return _normal_form_function()(pd.Series([value], dtype=object)).iloc[0]


def normalize_description(column: Column) -> Column:
    """Normal form of a description column, evaluated in Arrow batches."""
    return F.pandas_udf(_normal_form_function(), StringType())(column)
