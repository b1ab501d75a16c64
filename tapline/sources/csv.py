"""CSV input bound by header name, and headered CSV reports written line by line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.sources.tables import conform_to


#: How tables are written and read as text: NULL is an empty field, empty text a quoted one, and no white space is lost.
TABLE_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a table as a folder of CSV files that ``read_csv_text`` reads back without loss.

    Booleans are written ``True`` and ``False``, times with all their digits.
    """
    text = [F.initcap(F.col(f"`{f.name}`").cast("string")) if isinstance(f.dataType, T.BooleanType) else F.col(f"`{f.name}`").cast("string")
            for f in df.schema.fields]
    df.select(*[t.alias(f.name) for t, f in zip(text, df.schema.fields, strict=True)]).write.options(
        **TABLE_FORMAT, nullValue="", emptyValue='""').csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV file or folder with every field as text and columns named by the header.

    Quoted fields may hold commas, line breaks and doubled quotes. Large files are
    split over tasks unless a field holds a line break, which shows as a line
    with an odd number of quotes.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    broken = not spark.read.text(path).where(quotes % 2 == 1).isEmpty()
    # An unquoted empty field is read as the null value, a quoted one as empty text; the two must differ.
    raw = spark.read.options(**TABLE_FORMAT, nullValue="\0", emptyValue="", inferSchema=False, multiLine=broken).csv(path)
    return raw.select(*[F.col(f"`{c}`").alias(c.strip()) for c in raw.columns])


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headered CSV and bind the schema's columns by header name.

    An explicit CSV schema would bind by position; reading as text and
    selecting by name keeps a reordered or extended file correct. CRLF line ends
    are accepted.
    """
    return conform_to(read_csv_text(spark, path), schema)


def csv_field(c: Column, data_type: T.DataType) -> Column:
    """One CSV field: booleans as True/False, dates ISO, load times with microseconds.

    NULL is an empty field; text holding a comma, quote or line break is
    double-quoted with inner quotes doubled.
    """
    if isinstance(data_type, T.BooleanType):
        text = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    elif isinstance(data_type, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    elif isinstance(data_type, T.StringType):
        text = F.when(
            c.rlike('[",\r\n]'), F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))
        ).otherwise(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def report_lines(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """(line_no, line): the header as line 1, then the rows in ``order_by`` order.

    The numbering window is global, which is fine for summary-sized reports.
    """
    fields = df.schema.fields
    header = ",".join(f.name for f in fields)
    line = F.concat_ws(",", *[csv_field(F.col(f.name), f.dataType) for f in fields])
    numbered = df.select(
        (F.row_number().over(Window.orderBy(*order_by)) + 1).cast("bigint").alias("line_no"), line.alias("line")
    )
    head = df.sparkSession.createDataFrame([(1, header)], "line_no bigint, line string")
    return head.unionByName(numbered)


def write_report(lines: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one text part file holding the lines in order."""
    lines.repartition(1).sortWithinPartitions("line_no").select("line").write.mode("overwrite").option(
        "lineSep", "\n"
    ).text(path)
