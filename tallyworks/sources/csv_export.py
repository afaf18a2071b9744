"""Reading CSV export files by their header names.

Every file carries its own header, in any column order and possibly without
an optional column, so columns bind by name per file.  The reader stays
distributed however many files and layouts there are:

* lines are read with the text source, which splits large files; with
  ``multi_line`` a record may span lines inside quotes, and a file is read
  whole, since only its start tells which line breaks are quoted;
* each file's header is its first line that is not empty: among the rows of a file's first
  block, the one with the lowest ``monotonically_increasing_id`` (ids follow
  scan order within a partition);
* lines are parsed as wide as the widest header with ``from_csv`` (comma separator, double-quote
  quoting with doubled quotes, outer spaces kept, short rows padded with
  nulls, surplus fields dropped) and each named column is picked by its
  position in that file's header.

A missing path or a zero-byte file fails the read; a header-only file gives
no rows; empty lines are skipped.

Stage what this reader returns (write it as Parquet and read it back) before
cleaning it: the per-field parse is a wide expression, and the cleaning's
filters and median joins would otherwise copy it into every predicate that
Catalyst pushes down, growing the plan far beyond what the driver needs.  Ids must be whole numbers; any other
non-null id fails the job when the rows are computed (``raise_error``).
"""

from __future__ import annotations

from fnmatch import fnmatch

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.text import NULL_TOKENS, null_token
from tallyworks.plans.workspace import cut_lineage

CUSTOMER_EXPORT_COLUMNS = ("customer_id", "name", "email", "region", "signup_date")
ORDER_EXPORT_COLUMNS = ("order_id", "customer_id", "product", "amount", "order_date", "status")

# Expected header columns per export kind: (column, required).
EXPECTED_COLUMNS = {
    "customers": (
        ("customer_id", True),
        ("name", False),
        ("email", False),
        ("region", False),
        ("signup_date", False),
    ),
    "orders": (
        ("order_id", True),
        ("customer_id", True),
        ("product", False),
        ("amount", False),
        ("order_date", False),
        ("status", False),
    ),
}

# A quote opens a quoted stretch, which may hold line breaks, only where a field starts; elsewhere it is text.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"?+)?+[^,\r\n]*+'
# One CSV record; line feeds, returns and both together end it, as they end a line of the line reader.
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"

# Headers, one row per file, are broadcast up to this many files.
_BROADCAST_FILES = 50_000

_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WHOLE_NUMBER = r"^[+-]?\d+(\.0*)?$"


class EmptyInputError(ValueError):
    """An input file has no bytes at all."""


def _fields(line: Column, width: int) -> Column:
    """The first ``width`` fields of a CSV line; missing ones are null, further ones dropped."""
    parsed = F.from_csv(line, ", ".join(f"_f{i} STRING" for i in range(width)), _CSV_OPTIONS)
    return F.array(*[parsed[f"_f{i}"] for i in range(width)])


def check_input_files(spark: SparkSession, path: str, glob: str | None = None) -> None:
    """Fail on a missing path, a folder without a matching file or a zero-byte file (lists files, reads no data)."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [status for top in fs.globStatus(target) or [] for status in fs.listStatus(top.getPath())]
    files = [f for f in found if f.isFile() and not f.getPath().getName().startswith(("_", ".")) and (not glob or fnmatch(f.getPath().getName(), glob))]
    if not files:
        raise FileNotFoundError(f"no input file {glob or ''} at {path}")
    for file in files:
        if file.getLen() == 0:
            raise EmptyInputError(f"input file is empty: {file.getPath()}")


def whole_number(raw: Column, what: str) -> Column:
    """bigint of a whole-number text ('12', '12.0'); fails the job otherwise."""
    s = F.trim(raw)
    value = F.when(s.rlike(_WHOLE_NUMBER), s.try_cast("decimal(38,0)").try_cast("long"))
    message = F.concat(F.lit(f"{what} is not a whole number: '"), raw, F.lit("'"))
    return F.when(raw.isNull(), F.lit(None).cast("long")).when(value.isNotNull(), value).otherwise(
        F.raise_error(message).cast("long")
    )


def _file_lines(spark: SparkSession, path: str, glob: str | None, multi_line: bool) -> DataFrame:
    """``value, _file, file_name, _id``: the lines or records of every file, ``_id`` rising within a file;
    ``_first`` tells whether the row can be a file's header."""
    reader = spark.read.format("text").option("wholetext", multi_line)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    names = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_name").alias("file_name")]
    if not multi_line:
        block = (F.col("_metadata.file_block_start") == 0).alias("_first")
        return reader.load(path).select("value", *names, F.monotonically_increasing_id().alias("_id"), block)
    records = F.posexplode(F.regexp_extract_all("value", F.lit(_RECORD), F.lit(0))).alias("_id", "value")
    return reader.load(path).select(*names, records).withColumn("_first", F.lit(True))


def read_export_files(
    spark: SparkSession,
    path: str,
    columns,
    id_columns,
    glob: str | None = None,
    tokens=NULL_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Rows of every CSV file under ``path``: file_name + ``columns`` by name."""
    check_input_files(spark, path, glob)
    lines = _file_lines(spark, path, glob, multi_line)
    headers = cut_lineage(
        lines.where("_first and value <> ''").groupBy("_file").agg(F.min_by("value", "_id").alias("_header"), F.min("_id").alias("_header_id"))
    )
    files, width = headers.agg(F.count(F.lit(1)), F.max(F.size(F.split("_header", ",")))).first()
    headers = headers.select("_file", "_header_id", _fields(F.col("_header"), width or 1).alias("_names"))
    if files <= _BROADCAST_FILES:
        headers = F.broadcast(headers)
    data = lines.join(headers, "_file").where((F.col("_id") != F.col("_header_id")) & (F.col("value") != ""))
    data = data.withColumn("_values", _fields(F.col("value"), width or 1))

    def pick(name: str) -> Column:
        pos = F.array_position(F.col("_names"), F.lit(name))
        return null_token(F.when(pos > 0, F.element_at(F.col("_values"), pos.cast("int"))), tokens)

    out = [F.col("file_name")]
    for c in columns:
        v = pick(c)
        out.append((whole_number(v, c) if c in id_columns else v).alias(c))
    return data.select(*out)


def read_customer_exports(
    spark: SparkSession, path: str, glob: str | None = "customers_*.csv", multi_line: bool = False, more_columns=()
) -> DataFrame:
    return read_export_files(
        spark, path, (*CUSTOMER_EXPORT_COLUMNS, *more_columns), ("customer_id",), glob, multi_line=multi_line
    )


def read_order_exports(spark: SparkSession, path: str, glob: str | None = "orders_*.csv") -> DataFrame:
    return read_export_files(spark, path, ORDER_EXPORT_COLUMNS, ("order_id", "customer_id"), glob)


def export_kind(file_name: Column) -> Column:
    return (
        F.when(file_name.startswith("customers_"), F.lit("customers"))
        .when(file_name.startswith("orders_"), F.lit("orders"))
    )


def validate_export_headers(export_lines: DataFrame) -> DataFrame:
    """(file_name, column_name, required) for each expected column absent from
    a file's header (line 1, split on commas, names compared exactly)."""
    expected = F.create_map(
        *[
            x
            for kind, cols in EXPECTED_COLUMNS.items()
            for x in (
                F.lit(kind),
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("required")) for c, r in cols]),
            )
        ]
    )
    headers = export_lines.where(F.col("line_no") == 1).select(
        "file_name", F.split(F.col("line"), ",").alias("_names")
    ).distinct()
    wanted = headers.select(
        "file_name", "_names", F.explode(F.element_at(expected, export_kind(F.col("file_name")))).alias("_e")
    )
    return wanted.where(~F.array_contains("_names", F.col("_e.column_name"))).select(
        "file_name", "_e.column_name", "_e.required"
    )
