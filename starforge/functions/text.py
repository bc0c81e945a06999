"""Text normalisation for spotting cosmetic name variants.

Spark SQL has no Unicode normalisation function, so NFC runs in an
Arrow-batched pandas UDF. Callers apply it to distinct values only.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


@lru_cache(maxsize=1)
def _normal_name_udf():
    # Defined inside so the function ships to executors by value.
    @pandas_udf("string")
    def normal(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        return names.map(lambda s: None if s is None else " ".join(ud.normalize("NFC", s).split()).lower())
    return normal


def normal_name(col: Column) -> Column:
    """NFC form, trimmed, inner white space collapsed to one space, lower case."""
    return _normal_name_udf()(col)
