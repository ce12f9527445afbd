"""Spark schemas of the stored tables and of the archive members."""

from pyspark.sql import types as T

VALUE_TYPE = T.DecimalType(28, 4)
TOTAL_TYPE = T.DecimalType(38, 4)

NUM_COLUMNS = ["adsh", "tag", "version", "ddate", "qtrs", "uom", "segments",
               "coreg", "value", "footnote"]
PRE_COLUMNS = ["adsh", "report", "line", "stmt", "tag", "version", "plabel"]
SUB_COLUMNS = ["adsh", "cik", "name", "sic"]
FACT_COLUMNS = ["adsh", "tag", "value", "stmt", "plabel"]
QUARTER_COLUMNS = ["src_year", "src_quarter"]

NUM = T.StructType([
    T.StructField("adsh", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("ddate", T.DateType()),
    T.StructField("qtrs", T.IntegerType()),
    T.StructField("uom", T.StringType()),
    T.StructField("segments", T.StringType()),
    T.StructField("coreg", T.StringType()),
    T.StructField("value", VALUE_TYPE),
    T.StructField("footnote", T.StringType()),
])

PRE = T.StructType([
    T.StructField("adsh", T.StringType()),
    T.StructField("report", T.IntegerType()),
    T.StructField("line", T.IntegerType()),
    T.StructField("stmt", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("plabel", T.StringType()),
])

SUB = T.StructType([
    T.StructField("adsh", T.StringType()),
    T.StructField("cik", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("sic", T.IntegerType()),
    T.StructField("form", T.StringType()),
    T.StructField("period", T.DateType()),
    T.StructField("fy", T.IntegerType()),
    T.StructField("fp", T.StringType()),
    T.StructField("filed", T.DateType()),
    T.StructField("accepted", T.TimestampType()),
])

TAG = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("custom", T.IntegerType()),
    T.StructField("abstract", T.IntegerType()),
    T.StructField("datatype", T.StringType()),
    T.StructField("iord", T.StringType()),
    T.StructField("crdr", T.StringType()),
    T.StructField("tlabel", T.StringType()),
    T.StructField("doc", T.StringType()),
])

FACT = T.StructType([
    T.StructField("adsh", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("value", VALUE_TYPE),
    T.StructField("stmt", T.StringType()),
    T.StructField("plabel", T.StringType()),
])


def with_quarter(schema: T.StructType) -> T.StructType:
    """The schema plus the partition columns naming the delivering data set."""
    return T.StructType(list(schema.fields) + [
        T.StructField("src_year", T.IntegerType()),
        T.StructField("src_quarter", T.IntegerType()),
    ])


# The four data members of a quarterly archive and the typed schema each
# one is conformed to.  Columns a member carries beyond these pass through
# as text.
MEMBER_SCHEMAS = {
    "sub.txt": SUB,
    "num.txt": NUM,
    "pre.txt": PRE,
    "tag.txt": TAG,
}
DATA_MEMBERS = ["sub.txt", "num.txt", "pre.txt", "tag.txt"]
MEMBER_TABLES = {"sub.txt": "sub", "num.txt": "num", "pre.txt": "pre", "tag.txt": "tag"}
