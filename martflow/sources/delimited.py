"""Readers for the delimited exports: text folders, order line CSV, pipe tables, datamart CSV.

All readers declare their schema; nothing is inferred, so a scan never makes an
extra pass over the files.  Comma files honour double quotes (a doubled quote
inside a quoted field is one quote).  Pipe files have no quoting, a trailing pipe
and significant spaces, so they are split explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.operators.feed import ORDER_LINE_FIELDS

ORDER_LINE_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in ORDER_LINE_FIELDS[1:]])

# Customer master in the pipe layout, fields in file order.
TBL_CUSTOMER_FIELDS = [
    ("customer_key", "bigint"), ("name", "string"), ("address", "string"), ("nation_key", "int"),
    ("phone", "string"), ("balance", "decimal(12,2)"), ("segment", "string"), ("comment", "string"),
]

# Order master in the pipe layout.
TBL_ORDER_FIELDS = [
    ("order_key", "bigint"), ("customer_key", "bigint"), ("status", "string"), ("total_price", "decimal(12,2)"),
    ("order_date", "date"), ("priority", "string"), ("clerk", "string"), ("ship_priority", "int"), ("comment", "string"),
]

PURCHASE_SCHEMA = T.StructType([
    T.StructField("purchase_date", T.DateType()),
    T.StructField("player_id", T.StringType()),
    T.StructField("purchase_type", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 4)),
])

PLAYER_SESSION_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("player_id", T.StringType()),
    T.StructField("n_purchases", T.IntegerType()),
    T.StructField("session_minutes", T.DoubleType()),
    T.StructField("n_games", T.IntegerType()),
])

EVENT_PURCHASE_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("purchase_date", T.DateType()),
    T.StructField("n_purchases", T.IntegerType()),
    T.StructField("period", T.StringType()),
])

CHARACTER_SESSION_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("character_name", T.StringType()),
    T.StructField("season", T.StringType()),
    T.StructField("win_rate", T.DoubleType()),
])


# Null marker for comma readers: an unquoted empty field reads as null, a quoted
# empty field ("") as the empty string.
NO_NULL_MARKER = "\u0000"


def scan_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file below ``folder``, whatever the file extensions: column ``line``.

    Lines keep their text byte for byte, blank ones included.  Names starting with
    ``_`` or ``.`` are hidden files (job markers, checksums) and are skipped, as
    Hadoop input formats do.
    """
    return (spark.read.option("recursiveFileLookup", "true").text(folder)
            .withColumnRenamed("value", "line"))


def scan_csv(spark: SparkSession, folder: str, encoding: str = "UTF-8", quote: str = '"',
             on_error: str = "keep", header: bool = True) -> DataFrame:
    """Order line CSV files read with the fixed 21-field schema.

    Each file starts with a header line, which is left out; with ``header=False`` the
    first line is an order line like any other.

    An unquoted empty field is null; a quoted empty field is the empty string (the
    null marker is set to a character that never occurs, so ``""`` stays text).
    ``quote=""`` turns quoting off and splits on every comma.  A line without an integer
    row_id or with a field count other than 21 is kept with nulls (``on_error='keep'``),
    left out (``'drop'``) or fails the read (``'fail'``).  Every line is checked whole,
    whatever columns are read later, also when rows are only counted.  Blank lines are
    skipped; field values are validated later, by the queries that use them.
    """
    if on_error not in ("keep", "drop", "fail"):
        raise ValueError(f"on_error must be 'keep', 'drop' or 'fail', got {on_error!r}")
    schema = ORDER_LINE_SCHEMA if on_error == "keep" else T.StructType([*ORDER_LINE_SCHEMA, T.StructField("_malformed", T.StringType())])
    # Without pruning the parser looks at all fields of a line, whatever columns are read.
    lines = (spark.read
             .option("recursiveFileLookup", "true").option("columnPruning", str(on_error == "keep").lower())
             .csv(folder, schema=schema, header=header, sep=",", quote=quote or "\u0000",
                  escape=quote or "\\", encoding=encoding, multiLine=False, nullValue=NO_NULL_MARKER,
                  ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="PERMISSIVE",
                  columnNameOfCorruptRecord="_malformed"))
    if on_error == "keep":
        return lines
    good = F.col("_malformed").isNull() & F.col("row_id").isNotNull()
    if on_error == "fail":
        broken = F.concat(F.lit("malformed order line: "), F.coalesce("_malformed", F.lit("no row_id")))
        good = F.when(good, True).otherwise(F.raise_error(broken).cast("boolean"))
    return lines.where(good).drop("_malformed")


def _pipe_fields(spark: SparkSession, folder: str) -> DataFrame:
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    # Split with limit -1 so empty fields survive; the trailing pipe adds one empty tail.
    return lines.select(F.col("value").alias("line"), F.split(F.col("value"), "\\|", -1).alias("f"))


def _on_error(on_error: str) -> str:
    if on_error not in ("fail", "drop"):
        raise ValueError(f"on_error must be 'fail' or 'drop', got {on_error!r}")
    return on_error


def scan_tbl(spark: SparkSession, folder: str, on_error: str = "fail",
             fields: list[tuple[str, str]] = TBL_CUSTOMER_FIELDS) -> DataFrame:
    """Pipe-separated master files: no header, trailing pipe, spaces kept, typed strictly.

    ``fields`` gives names and types in file order; the default is the customer master,
    ``TBL_ORDER_FIELDS`` the order master.  With ``on_error='fail'`` a line with the wrong
    number of fields or a field that does not fit its type fails the read; with
    ``'drop'`` such lines are left out.  Every line is checked whole, whatever columns
    are read later.
    """
    f = _pipe_fields(spark, folder)
    typed = {name: F.get("f", F.lit(i)) if t == "string" else F.get("f", F.lit(i)).try_cast(t)
             for i, (name, t) in enumerate(fields)}
    good = F.size("f") == len(fields) + 1
    for name, t in fields:
        if t != "string":
            good = good & typed[name].isNotNull()
    if _on_error(on_error) == "fail":
        good = F.when(good, True).otherwise(
            F.raise_error(F.concat(F.lit("malformed pipe line: "), F.col("line"))).cast("boolean"))
    return f.where(good).select(*(value.alias(name) for name, value in typed.items()))


def scan_mixed_records(spark: SparkSession, folder: str, marker: str = "Customer#") -> DataFrame:
    """Split one folder of pipe lines into customer and order records by a text marker.

    A line containing ``marker`` anywhere is a customer record (label: field 1); any
    other line is an order record (label: field 8, the comment).  ``key`` is field 0.
    """
    f = _pipe_fields(spark, folder)
    is_customer = F.col("line").contains(marker)
    return f.select(
        F.when(is_customer, F.lit("customer")).otherwise(F.lit("order")).alias("record_type"),
        F.get(F.col("f"), 0).alias("key"),
        F.when(is_customer, F.get(F.col("f"), 1)).otherwise(F.get(F.col("f"), 8)).alias("label"))


def scan_datamart_csv(spark: SparkSession, folder: str, on_error: str = "fail",
                      columns: T.StructType = CHARACTER_SESSION_SCHEMA) -> DataFrame:
    """Headerless datamart CSV read by position as ``columns``.

    The default layout is that of character sessions; ``PURCHASE_SCHEMA``,
    ``PLAYER_SESSION_SCHEMA`` and ``EVENT_PURCHASE_SCHEMA`` read the other exports.
    With ``on_error='fail'`` a line that is blank, has too few fields or an invalid
    number or date fails the read, so nothing is dropped silently; ``'drop'`` leaves such lines
    out.  Every line is checked whole, whatever columns are read later.
    """
    fail = _on_error(on_error) == "fail"
    schema = T.StructType([*columns, T.StructField("_malformed", T.StringType())])
    options = {"sep": ",", "quote": '"', "escape": '"', "nullValue": NO_NULL_MARKER, "mode": "PERMISSIVE",
               "columnNameOfCorruptRecord": "_malformed", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    rows = lines.select("value", F.from_csv("value", schema.simpleString()[7:-1].replace(":", " "), options).alias("row"))
    good = (F.trim("value") != "") & F.col("row").isNotNull() & F.col("row._malformed").isNull()
    if fail:
        good = F.when(good, True).otherwise(F.raise_error(F.concat(F.lit("malformed datamart line: "), F.col("value"))).cast("boolean"))
    return rows.where(good).select(*(F.col(f"row.{f.name}") for f in columns))


def _qualified(spark: SparkSession, folder: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()


def number_lines(lines: DataFrame, folder: str | None = None) -> DataFrame:
    """(file_name, line_no, line) for rows of Spark's text source, line_no 0-based per file.

    ``lines`` must be a text-source read with ``_metadata.file_path`` and
    ``_metadata.file_block_start`` selected as ``file_path`` and ``block`` and the
    line as ``line``.  Rows of one file block are read in order by one task, so a
    row's place in its block is its id minus the block's first id; a prefix sum over
    the file's blocks (one small row per block) gives the lines before the block.
    No file is ever gathered into one task.  ``file_name`` is relative to ``folder``.
    """
    spark = lines.sparkSession
    ided = lines.withColumn("_id", F.monotonically_increasing_id())
    blocks = ided.groupBy("file_path", "block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # Paths come URL-encoded; a literal '+' must survive the decoding.
    path = F.url_decode(F.replace(F.col("file_path"), F.lit("+"), F.lit("%2B")))
    name = path
    if folder is not None:
        root = _qualified(spark, folder).rstrip("/") + "/"
        name = F.when(path.startswith(root), path.substr(len(root) + 1, 1 << 30)).otherwise(path)
    return (ided.join(blocks, ["file_path", "block"])
            .select(name.alias("file_name"),
                    (F.col("_before") + F.col("_id") - F.col("_first")).cast("int").alias("line_no"),
                    "line"))


def scan_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every export file below ``folder`` as (file_name, line_no, line).

    ``file_name`` is the path below ``folder``; ``line_no`` counts from 0 within the
    file, blank lines included, so line 0 is each file's header.  This is the layout
    the order feed load takes.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").text(folder)
             .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_block_start").alias("block")))
    return number_lines(lines, folder)
