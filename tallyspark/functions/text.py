"""Text helpers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _normal_name(value):
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).split())


@pandas_udf(StringType())
def _normal_name_udf(names: pd.Series) -> pd.Series:
    return names.map(_normal_name, na_action="ignore")


def normal_name(c: Column) -> Column:
    """Unicode NFC composition, trimmed, white-space runs collapsed; case kept.

    Spark has no Unicode normalisation built in, so this one step runs as an
    Arrow-batched pandas function.
    """
    return _normal_name_udf(c)


def labelled(name: Column, label: Column) -> Column:
    """'name (label)'; null if either part is null."""
    return F.concat(name, F.lit(" ("), label, F.lit(")"))
