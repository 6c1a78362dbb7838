"""Reading landed CSV transaction files.

Two entry points:

* :func:`parse_landed_lines` parses a table of landed lines
  ``(file_name, line_number, line)`` with Spark's built-in ``from_csv``.
  Every line is parsed independently on the executors, so the work spreads
  over the cluster however large a single landing file is, and each record
  keeps the file and line it came from.
* :func:`read_csv` reads CSV files the way the nightly job reads its raw
  file: headered, comma-separated, types inferred unless a schema is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Header fields of a landed transaction file, in file order.
LANDED_FIELDS = (
    "transaction_id",
    "transaction_date",
    "product_name",
    "destination_city",
    "demand_quantity",
    "unit_price_usd",
    "available_inventory",
    "ingestion_timestamp",
    "source_system",
    "operation_type",
    "origin_terminal",
    "remarks",
)

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("destination_city", T.StringType()),
        T.StructField("demand_quantity", T.DoubleType()),
        T.StructField("unit_price_usd", T.DoubleType()),
        T.StructField("available_inventory", T.IntegerType()),
        T.StructField("ingestion_timestamp", T.TimestampNTZType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("operation_type", T.StringType()),
        T.StructField("origin_terminal", T.StringType()),
        T.StructField("remarks", T.StringType()),
    ]
)

# Timestamps are read as written, with no time-zone shift (timestamp_ntz).
# Quoting follows RFC 4180: a quoted field may hold commas, a doubled quote
# is one quote, outer quotes are removed, spaces are kept, empty is null.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def parse_landed_lines(
    lines: DataFrame,
    schema: T.StructType = LANDED_SCHEMA,
    file_col: str = "file_name",
    line_number_col: str = "line_number",
    line_col: str = "line",
) -> DataFrame:
    """Typed records from landed CSV lines; header (line 1) and empty lines skipped.

    One output row per record line, repeated records kept, with the file
    name and line number of the line in front.
    """
    records = lines.where((F.col(line_number_col) > 1) & (F.length(F.col(line_col)) > 0))
    parsed = records.select(
        F.col(file_col).alias("file_name"),
        F.col(line_number_col).cast("long").alias("line_number"),
        F.from_csv(F.col(line_col), schema.simpleString(), CSV_OPTIONS).alias("_r"),
    )
    return parsed.select("file_name", "line_number", *[F.col(f"_r.{f.name}").alias(f.name) for f in schema.fields])


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: T.StructType | None = None,
    infer_schema: bool = True,
) -> DataFrame:
    """Read headered, comma-separated files.

    Without a schema every column's type is inferred from its values (an
    extra pass over the files).  An explicit schema is cheaper and safer:
    inference can, for instance, turn ids that look like times into
    timestamps.
    """
    formats = ("dateFormat", "timestampFormat", "timestampNTZFormat")
    reader = spark.read.options(**{k: v for k, v in CSV_OPTIONS.items() if k not in formats})
    reader = reader.option("header", "true").option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema).options(**{k: CSV_OPTIONS[k] for k in formats})
    else:
        reader = reader.option("inferSchema", str(infer_schema).lower())
    return reader.csv(paths)
