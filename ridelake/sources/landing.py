"""Landed ``;``-delimited trip CSV files: reading, header checks and parsing by header name.

Export files do not share one header: columns come in different orders, may be missing,
may be lower-case, and a file may start with a UTF-8 byte-order mark. Spark's CSV reader
binds one header for a whole read, so the files are read as lines instead, and every data line
is bound to its own file's header. Large files are read in pieces by several tasks; a line's
number follows from its place in its piece and the lines in the pieces before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.columns import in_window, trip_day
from ridelake.schema import BRONZE_ORDER, SOURCE_FILE, TRIP_COLUMNS, DateWindow

# A ';' and the field after it: a quote opens, the next one closes, and what is open at the end runs to it.
FIELD = r';((?:[^;"]++|"[^"]*+(?:"|$))*+)'
QUOTED_FIELD = r'(?s)^"(.*?)"?$'
BYTE_ORDER_MARK = "\ufeff"


def landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the landed files under ``path`` as ``src_file, line_no, line``, numbered from 1.

    When the landing folder is partitioned by a ``src_file`` column (one folder per landed
    file), that value names the file; otherwise the file's path does. Files without any line
    give no rows.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    name = F.col(SOURCE_FILE) if SOURCE_FILE in text.columns else F.col("_metadata.file_path")
    lines = text.select(
        name.alias(SOURCE_FILE),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_size").alias("file_size"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line"),
    )
    pieces = lines.groupBy("file", "start").agg(
        F.min("id").alias("first"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.octet_length("line") + 1).alias("bytes"),
        F.max("file_size").alias("size"),
    )
    # Spark drops a byte-order mark; its three bytes are then missing from the lines of the file.
    pieces = pieces.selectExpr(
        "file",
        "start",
        "first",
        "sum(n) over (partition by file order by start) - n as before",
        "size > sum(bytes) over (partition by file) as has_mark",
    )
    line_no = F.col("before") + F.col("id") - F.col("first") + 1
    marked = F.when(F.col("has_mark") & (F.col("line_no") == 1), F.concat(F.lit(BYTE_ORDER_MARK), "line")).otherwise(F.col("line"))
    return lines.join(pieces, ["file", "start"]).withColumn("line_no", line_no).select(SOURCE_FILE, "line_no", marked.alias("line"))


def _without_cr(line):
    return F.regexp_replace(line, "\r$", "")


def _raw_fields(line):
    return F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(FIELD), F.lit(1))


def split_fields(line) -> "F.Column":
    """Fields of a line: split on ';' outside quotes, outer quotes removed, '""' read as '"'.

    An empty field, quoted or not, is NULL; other values keep their blanks as written.
    """
    def unquote(field):
        inner = F.regexp_replace(F.regexp_extract(field, QUOTED_FIELD, 1), '""', '"')
        value = F.when(field.rlike(QUOTED_FIELD), inner).otherwise(field)
        return F.nullif(value, F.lit(""))

    return F.transform(_raw_fields(line), unquote)


def _headers(lines: DataFrame) -> DataFrame:
    """Per file: the raw first line and its upper-cased column names."""
    first = lines.where(F.col("line_no") == 1)
    raw = F.col("line")
    clean = _without_cr(F.regexp_replace(raw, f"^{BYTE_ORDER_MARK}", ""))
    names = F.transform(split_fields(clean), lambda n: F.upper(F.coalesce(n, F.lit(""))))
    return first.select(SOURCE_FILE, raw.alias("header_line"), names.alias("header"))


def _data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines after the header, trailing carriage return removed."""
    text = _without_cr(F.col("line"))
    return lines.where((F.col("line_no") > 1) & (text != F.lit(""))).select(
        SOURCE_FILE, "line_no", text.alias("text")
    )


def parse_trip_csv(lines: DataFrame) -> DataFrame:
    """Trip rows of landed CSV lines, bound by each file's header, case-insensitively.

    Columns: ``src_file, line_no`` and the seven trip columns as strings. A trip column that
    a file's header lacks is NULL for its rows; missing trailing fields are NULL, extra
    fields are dropped. Files are joined to their headers on ``src_file``; the header side
    has one row per file.
    """
    data = _data_lines(lines).withColumn("fields", split_fields(F.col("text")))
    bound = data.join(_headers(lines).select(SOURCE_FILE, "header"), SOURCE_FILE, "inner")
    columns = [
        F.try_element_at(
            F.col("fields"), F.nullif(F.array_position(F.col("header"), F.lit(c)), F.lit(0)).cast("int")
        ).alias(c)
        for c in TRIP_COLUMNS
    ]
    return bound.select(SOURCE_FILE, "line_no", *columns)


def check_landed_schema(lines: DataFrame) -> DataFrame:
    """Per landed file: missing trip columns, byte-order mark, CRLF, data lines, bad widths.

    ``accepted`` is true when the header names all seven trip columns.
    """
    headers = _headers(lines).select(
        SOURCE_FILE,
        F.filter(F.array(*[F.lit(c) for c in BRONZE_ORDER]), lambda c: ~F.array_contains(F.col("header"), c)).alias(
            "missing_columns"
        ),
        F.col("header_line").startswith(BYTE_ORDER_MARK).alias("has_bom"),
        F.col("header_line").endswith("\r").alias("crlf"),
        F.size("header").alias("width"),
    )
    widths = _data_lines(lines).select(SOURCE_FILE, F.size(_raw_fields(F.col("text"))).alias("n_fields"))
    joined = widths.join(headers.select(SOURCE_FILE, "width"), SOURCE_FILE, "inner")
    counts = joined.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("n_data_lines"), F.count_if(F.col("n_fields") != F.col("width")).alias("n_bad_width")
    )
    return headers.join(counts, SOURCE_FILE, "left").select(
        SOURCE_FILE,
        "missing_columns",
        "has_bom",
        "crlf",
        F.coalesce("n_data_lines", F.lit(0)).cast("long").alias("n_data_lines"),
        F.coalesce("n_bad_width", F.lit(0)).cast("long").alias("n_bad_width"),
        (F.size("missing_columns") == 0).alias("accepted"),
    )


def read_trips_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read landed ``;``-delimited trip files under ``path`` into string columns."""
    return parse_trip_csv(landed_lines(spark, path))


def landed_bronze(lines: DataFrame, window) -> tuple[DataFrame, DataFrame]:
    """Bronze rows (plus ``src_file``) of accepted landed files, and the rejected files.

    A file whose header lacks a trip column is rejected whole; the second frame lists such
    files with their missing columns. Accepted rows keep those whose start day lies in the
    window, with ``DATA_INICIO`` as that day and the other columns raw.
    """
    window = DateWindow.of(window)
    schema = check_landed_schema(lines)
    rejected = schema.where(~F.col("accepted")).select(SOURCE_FILE, "missing_columns")
    accepted = schema.where(F.col("accepted")).select(SOURCE_FILE)
    rows = parse_trip_csv(lines).join(accepted, SOURCE_FILE, "left_semi")
    day = trip_day("DATA_INICIO")
    bronze = rows.where(in_window(day, window)).select(
        day.alias("DATA_INICIO"), *BRONZE_ORDER[1:], SOURCE_FILE
    )
    return bronze, rejected
