"""Reading the raw ';'-delimited extracts.

Fields bind by position to a fixed all-text schema; the header line of each
file is skipped and its text is not checked. No quoting is honoured: a quote
is ordinary text, and a value holding the separator splits into more fields
(extra fields are dropped, missing ones are NULL; ``malformed_lines`` keeps such
lines whole). An empty field is NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The CSV reader's way to turn quoting off.
NO_QUOTE = "\u0000"
# Columns of the lines that hold more or fewer fields than their file's header.
MALFORMED = "fields INT, expected INT, line STRING"
# A separator that no text holds, to read whole lines by the same rules as fields.
_WHOLE_LINE = "\u0001\u0002\u0001"


def text_schema(columns: tuple[str, ...] | list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_delimited(spark: SparkSession, path: str, columns, sep: str = ";") -> DataFrame:
    """Read every file under ``path`` as positional text columns.

    Splitting is parallel per file block; nothing is inferred, so the job
    never scans the data twice.
    """
    return (
        spark.read.schema(text_schema(columns))
        .option("sep", sep)
        .option("header", True)
        .option("quote", NO_QUOTE)
        .option("escape", NO_QUOTE)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", True)
        .csv(path)
    )


def malformed_lines(spark: SparkSession, path: str, columns, sep: str = ";") -> DataFrame:
    """(fields, expected, line): lines under ``path`` whose number of fields isn't that of ``columns``.

    Header and blank lines are left out, as in ``read_delimited``; quotes mean nothing.
    """
    lines = read_delimited(spark, path, ["line"], sep=_WHOLE_LINE)
    fields = F.size(F.split("line", re.escape(sep), -1))
    return lines.select(fields.alias("fields"), F.lit(len(columns)).alias("expected"), "line").filter("fields != expected")
