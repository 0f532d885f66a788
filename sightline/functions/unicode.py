"""Unicode normalisation, which Spark has no built-in for.

A vectorised pandas UDF (Arrow batches, one call per batch) applies NFC; it is the only
Python on the path and it runs on the distinct names and addresses only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from sightline.functions.text import squash_space


@pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each text; NULL stays NULL."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def normalize_label(c: Column) -> Column:
    """NFC, lower case, every run of white space one space, trimmed."""
    return squash_space(nfc(c))
