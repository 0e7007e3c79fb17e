"""The payment feed as headed CSV files.

Files are RFC 4180 style: a header of the column names, double-quote quoting
with doubled quotes inside values, an empty unquoted field for null, ``""``
for an empty string, ``NaN`` for a NaN double and ISO 8601 UTC text for
``loaded_at``. Reading applies the declared schema and fails fast: a line
that does not fit the schema is an error, never a silently nulled row, and a
missing path is an error, never an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.operators.cleaning import clean_rows
from scorewright.sources.csv_records import read_records
from scorewright.sources.schemas import RAW_COLUMNS, RAW_TRANSACTIONS, REQUEST_FIELDS
from scorewright.workspace import run_dir, write_and_read

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

# What the reader takes for null in place of an unquoted empty field.
NULL_TEXT = "\u0000 no value \u0000"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "nanValue": "NaN",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_feed_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read feed CSV files under ``path`` with the declared schema.

    ``multiline`` allows quoted line breaks inside values; finding the records
    then takes a pass of its own, so it is off unless the files need it.
    """
    # An unquoted empty field is null and a quoted "" is the empty string. The
    # reader maps both to its null text when they are equal, so null is given
    # a text of its own and "" stays "".
    options = {**CSV_OPTIONS, "nullValue": NULL_TEXT, "emptyValue": "", "mode": "FAILFAST"}
    if not multiline:
        return spark.read.schema(RAW_TRANSACTIONS).options(**options).option("enforceSchema", "false").csv(path)
    names, records = read_records(spark, path)
    if names and names != RAW_COLUMNS:
        raise ValueError(f"the header at {path} is {', '.join(names)}")
    return _fields(records, RAW_TRANSACTIONS.simpleString()[7:-1].replace(":", " "), options).select("fields.*")


def _fields(records: DataFrame, schema: str, options: dict[str, str]) -> DataFrame:
    """``place`` and the parsed ``fields`` of each record's text."""
    options = {**options, "header": "false", "multiLine": "true"}
    return records.select("place", F.from_csv("text", schema, options).alias("fields"))


def write_feed_csv(df: DataFrame, path: str) -> None:
    """Write feed rows as headed CSV files in the layout :func:`read_feed_csv` reads."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# Texts that stand for a missing value in exported feeds, beside empty ones.
MISSING_TEXTS = [
    "NA", "N/A", "n/a", "null", "NULL", "None", "NaN", "nan", "-NaN", "-nan", "<NA>", "#NA", "#N/A", "#N/A N/A",
    "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]
# Fields without which no exported line could be used.
REQUIRED_FIELDS = ["CustomerId", "TransactionStartTime", "Amount"]


def _typed(text: Column, name: str, kind: str) -> Column:
    """``text`` as its column's type; text that is no such number fails the read."""
    if kind == "string":
        return text
    number = text.try_cast("double")
    if kind == "integer":
        whole = number.try_cast("int")
        number = F.when(whole == number, whole)
    wrong = F.raise_error(F.concat(F.lit(f"{name} holds no {kind}: "), text))
    return F.when(text.isNull() | number.isNotNull(), number).otherwise(wrong)


def read_feed_export(spark: SparkSession, path: str) -> DataFrame:
    """Feed rows of a CSV export with CamelCase headers and no order column.

    Columns are found by name; all files of an export share one header.
    ``row_seq`` is a record's position among all records, files taken in the
    order of their names. Fields may hold quoted line breaks; large files are
    still read by many tasks. Missing columns are null, but for the required
    ones, whose absence is an error.
    """
    names, records = read_records(spark, path)
    absent = [name for name in REQUIRED_FIELDS if name not in names]
    if absent:
        raise ValueError(f"the export at {path} has no column {', '.join(absent)}")
    schema = ", ".join(f"_{i} string" for i in range(len(names)))
    lines = _fields(records, schema, {"quote": '"', "escape": '"', "mode": "FAILFAST"})
    fields = []
    for name, column, kind in REQUEST_FIELDS:
        text = F.lit(None).cast("string")
        if name in names:
            text = F.col(f"fields._{names.index(name)}")
            text = F.when(~text.isin("", *MISSING_TEXTS), text)
        fields.append(_typed(text, name, kind).alias(column))
    rows = lines.select(F.col("place").alias("row_seq"), *fields)
    rows = rows.withColumn("loaded_at", F.lit(None).cast("timestamp")).select(*RAW_COLUMNS)
    # Written once, so that a field that does not fit fails here and later steps parse no text again.
    return write_and_read(rows, f"{run_dir(spark, 'read_feed_export')}/rows")


def load_feed_export(spark: SparkSession, path: str) -> DataFrame:
    """The usable records of a CSV export, cleaned like the landed feed."""
    return clean_rows(read_feed_export(spark, path)).drop("loaded_at")
