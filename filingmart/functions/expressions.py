"""Column expressions: typed parsing of text fields and label normalisation."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingmart import schemas

# normalize_label runs in executors' Python workers; ship it by value so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Field formats of the tab-separated members.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DATE_TEXT = r"^[0-9]{8}$"  # yyyyMMdd
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"


def parse_decimal(text: Column) -> Column:
    """An optionally signed decimal number as DECIMAL(28,4); NULL if it is not one."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(schemas.VALUE_TYPE))


def parse_int(text: Column, long: bool = False) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(T.LongType() if long else T.IntegerType()))


def parse_yyyymmdd(text: Column) -> Column:
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyyMMdd"))


def parse_utc_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.f]`` read as UTC whatever the session time zone."""
    return F.when(text.rlike(TIMESTAMP_TEXT), F.try_to_timestamp(
        F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]xxx")))


PARSERS = {
    T.DecimalType: parse_decimal,
    T.IntegerType: parse_int,
    T.LongType: lambda c: parse_int(c, long=True),
    T.DateType: parse_yyyymmdd,
    T.TimestampType: parse_utc_timestamp,
}


def parser_for(data_type: T.DataType):
    """The text parser for a typed column, or None for text columns."""
    for kind, fn in PARSERS.items():
        if isinstance(data_type, kind):
            return fn
    return None


@F.pandas_udf(T.StringType())
def normalize_label(labels: pd.Series) -> pd.Series:
    """NFKC, runs of white space to one space, trimmed, lower-cased."""
    import unicodedata

    def one(text):
        if text is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", text).split()).lower()

    return labels.map(one)
