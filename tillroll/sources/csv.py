"""CSV scan and sink with spreadsheet-compatible quoting.

Spark's CSV writer trims padding and escapes quotes with a backslash by default;
the options here keep padding, double inner quotes, quote fields holding a
comma, quote or line break, and write NULL as an empty field while an empty
string is written as ``""``.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.missing import nulls_for_missing
from tillroll.operators.joins import sized_broadcast
from tillroll.sources.feeds import ORDER, with_file_order
from tillroll.staging import materialize

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Reading: an unquoted empty field is NULL and a quoted ``""`` is the empty
# string. The reader compares every parsed value with ``nullValue``, so it is
# set to a control character that the writer never produces; the parser itself
# reports unquoted empty fields with that same value.
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

# Lines are counted in pieces of two to this power.
PIECE_BITS = 12


def _records(spark: SparkSession, path: str) -> DataFrame:
    """The records of headed CSV files as text, with ``_ord``, their place in file order.

    Files are read in blocks by many tasks. A quoted field may hold line breaks, so a line
    starts a record only where the quotes before it in the file are even in number: lines and quotes are
    counted per piece of a block first, and each piece then continues from the counts of those before it.
    In most pieces every line is a record and stays in the task that reads it. Only pieces
    with blank lines or line breaks in fields are stored and sorted.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    lines = with_file_order(
        text.withColumns({"block": F.col("_metadata.file_block_start"), "line": F.monotonically_increasing_id()}), F.lit(0)
    ).withColumn("quotes", F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))
    lines = lines.withColumn("piece", F.shiftright("line", PIECE_BITS))
    piece = [ORDER, "block", "piece"]
    earlier = Window.partitionBy(ORDER).orderBy("block", "piece").rowsBetween(Window.unboundedPreceding, -1)
    blank = F.col("value").isin("", "\r")
    counted = lines.groupBy(*piece).agg(
        F.sum("quotes").alias("quotes"),
        F.max((F.col("quotes") % 2 == 1) | blank).alias("uneven"),
        F.min("line").alias("start"),
        F.count("*").alias("records"),
    )
    opened = F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2
    pieces = materialize(
        counted.withColumn("opened", opened).withColumn("uneven", F.col("uneven") | (F.col("opened") == 1)).drop("quotes"), "csv-pieces"
    )
    uneven = pieces.filter("uneven")
    if uneven.isEmpty():
        first = pieces.withColumn("first", F.coalesce(F.sum("records").over(earlier), F.lit(0)))
        return _in_place(_even_lines(lines, first, piece))

    here = Window.partitionBy(*piece).orderBy("line")
    before = F.coalesce(F.sum("quotes").over(here.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = ((F.col("opened") + before) % 2 == 0).alias("starts")
    marked = lines.join(sized_broadcast(uneven.select(*piece, "opened")), piece).select(*piece, "line", "value", "quotes", starts)
    marked = marked.filter(~(F.col("starts") & blank))
    stored = materialize(marked.withColumn("record", F.sum(F.col("starts").cast("long")).over(here)), "csv-lines")

    found = stored.groupBy(*piece).agg(F.max("record").alias("found"))
    records = F.when(F.col("uneven"), F.coalesce("found", F.lit(0))).otherwise(F.col("records"))
    first = pieces.join(found, piece, "left").withColumn("records", records).drop("found")
    first = materialize(first.withColumn("first", F.coalesce(F.sum("records").over(earlier), F.lit(0))), "csv-pieces")
    placed = stored.join(sized_broadcast(first.select(*piece, "first")), piece).withColumn("record", F.col("record") + F.col("first"))
    whole = F.col("starts") & (F.col("quotes") % 2 == 0)
    in_order = F.sort_array(F.collect_list(F.struct("block", "line", "value")))
    broken = placed.filter(~whole).groupBy(ORDER, "record").agg(F.array_join(in_order["value"], "\n").alias("value"))
    gathered = placed.filter(whole).select(ORDER, "record", "value").unionByName(broken)
    return _in_place(_even_lines(lines, first, piece).unionByName(gathered))


def _even_lines(lines: DataFrame, pieces: DataFrame, piece: list[str]) -> DataFrame:
    """The lines of pieces in which each is a record, with its number in the file.

    A line of no known piece is an error: the files, or the blocks in which they are read, changed since they were counted.
    """
    known = lines.join(sized_broadcast(pieces.select(*piece, "uneven", "start", "first")), piece, "left")
    changed = F.raise_error(F.lit("CSV files changed while they were read")).cast("boolean")
    return known.filter(~F.coalesce("uneven", changed)).select(
        ORDER, (F.col("first") + F.col("line") - F.col("start") + 1).alias("record"), "value"
    )


def _in_place(records: DataFrame) -> DataFrame:
    """Records but the header, the first one of a file, with ``_ord``."""
    return records.filter("record > 1").select(
        F.regexp_replace("value", r"\r\z", "").alias("value"), (F.col(ORDER) + F.col("record") - 2).alias(ORDER)
    )


def csv_columns(spark: SparkSession, path: str) -> list[str]:
    """The column names in the header."""
    return spark.read.options(**READ_OPTIONS).csv(path).columns


def csv_scan(
    spark: SparkSession, path: str, schema: T.StructType, null_missing: bool = True, with_order: bool = True
) -> DataFrame:
    """Read headed CSV files with a declared schema, each file by as many tasks as it has blocks.

    Columns go by position. Missing tokens become NULL; padding is kept. ``_ord`` records file
    order as for Parquet. A field that holds a quote must be quoted. A value that does not fit
    its column's type becomes NULL, as feeds are read leniently. The parsed rows are stored, so
    that later passes don't read the text again.
    """
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    options = {**READ_OPTIONS, "mode": "PERMISSIVE"}
    parsed = _records(spark, path).select(F.from_csv("value", ddl, options).alias("row"), ORDER)
    df = materialize(parsed.select("row.*", ORDER), "csv-rows")
    if null_missing:
        df = nulls_for_missing(df)
    return df if with_order else df.drop(ORDER)


#: Parts of Spark's messages about files that are absent or cannot be decoded.
UNREADABLE = ("PATH_NOT_FOUND", "FAILED_READ_FILE", "CANNOT_READ_FILE", "is not a Parquet file")


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def scan_lenient(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read a table with its declared schema; an absent or unreadable file gives
    zero rows with the same columns instead of an error.

    Missing text becomes NULL; everything else is kept as read. The whole table is read
    and stored before it is returned, so a damaged file gives no rows rather than some of them.
    Errors that do not concern the files are raised.
    """
    try:
        if fmt == "csv":
            df = csv_scan(spark, path, schema, null_missing=False, with_order=False)
        else:
            df = spark.read.option("ignoreCorruptFiles", "false").schema(schema).parquet(path)
        return materialize(nulls_for_missing(df), "lenient-scan")
    except (PySparkException, Py4JJavaError) as error:
        if not any(sign in str(error) for sign in UNREADABLE):
            raise
        return _empty(spark, schema)


def csv_sink(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a folder of headed CSV part files.

    The folder is created if absent; a folder that cannot be written raises.
    """
    data = df.drop(ORDER) if ORDER in df.columns else df
    data.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def csv_read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``csv_sink`` back with the same quoting rules."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
