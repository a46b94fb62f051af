"""Variant spellings of the same name, and the one to prefer."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salescope.functions.text import UNICODE_WHITESPACE

_SPACES = re.compile(f"[{UNICODE_WHITESPACE}]+")


@F.pandas_udf(StringType())
def folded(values: pd.Series) -> pd.Series:
    """What variants of a spelling share: composed characters, lower case, single spaces."""
    return values.map(lambda v: _SPACES.sub(" ", unicodedata.normalize("NFC", v).lower()), na_action="ignore")


def spelling_map(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, preferred, clean_rows) for every value of `columns` with a better spelling.

    Of the variants of a spelling, the one on most rows is preferred, and on a tie the
    smallest. Accents tell names apart. Values are counted first, so only distinct ones
    are folded, and a common one crosses the shuffle once a task.
    """
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    values = rows.select(each.alias("v")).where(F.col("v.value").isNotNull()).groupBy(
        "v.column_name", "v.value").agg(F.count(F.lit(1)).alias("clean_rows"))
    variants = Window.partitionBy("column_name", "folded").orderBy(F.desc("clean_rows"), "value")
    best = values.withColumn("folded", folded("value")).withColumn("preferred", F.first("value").over(variants))
    return best.where(F.col("value") != F.col("preferred")).select("column_name", "value", "preferred", "clean_rows")
