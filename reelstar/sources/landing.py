"""The landing-area CSV dialect, for reading delivered files and exporting tables.

Files are UTF-8, comma separated, with one header line; fields may be enclosed
in double quotes, a quote inside a field is doubled, and quoted line breaks are
allowed.  An unquoted empty field and the token ``\\N`` are NULL, while ``""``
is the empty string.  Dates are written ``yyyy-MM-dd`` and white space is kept.
Fields bind to columns by position.

A landing path may be one file or a directory of part files, so very large
inputs split across many tasks.  Quoted line breaks need ``multi_line=True``,
which reads each file in one task; deliveries without them can turn it off.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reelstar.schemas import TableSpec

NULL_TOKEN = "\\N"
FIELD_COUNT_COLUMN = "_corrupt_record"


def dialect(null_token: str = NULL_TOKEN) -> dict[str, str]:
    return {
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "encoding": "UTF-8",
        "nullValue": null_token,
        "dateFormat": "yyyy-MM-dd",
    }


def read_landing(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    multi_line: bool = True,
    null_token: str = NULL_TOKEN,
) -> DataFrame:
    """Raw text fields of a delivered CSV, plus a column flagging wrong field counts.

    Every field is read as text so the load policy, not the CSV parser, decides
    what a bad value is.  ``_corrupt_record`` holds the raw line of a row with
    too few or too many fields (those rows are padded with NULL or truncated).
    Column pruning is off so that the field count is always checked.
    """
    schema = spec.text_schema.add(FIELD_COUNT_COLUMN, "string")
    return (
        spark.read.options(**dialect(null_token))
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", FIELD_COUNT_COLUMN)
        .option("columnPruning", "false")
        .option("multiLine", "true" if multi_line else "false")
        .schema(schema)
        .csv(path)
    )


def new_null_token() -> str:
    """A NULL token for one export, which no text of the table can equal."""
    return f"{NULL_TOKEN}{uuid.uuid4().hex}"


def write_landing(df: DataFrame, path: str, null_token: str = NULL_TOKEN, mode: str = "overwrite") -> None:
    """Write a table as CSV part files in the landing dialect, replacing ``path`` by default.

    Empty strings are written as ``""`` and NULLs as the NULL token, so the two
    stay apart; leading and trailing white space is written as is.  A text that
    equals the token reads back as NULL: pass :func:`new_null_token` here and to
    :func:`read_landing` where every text must survive.
    """
    (
        df.write.mode(mode)
        .options(**dialect(null_token))
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("quoteAll", "false")
        .csv(path)
    )
