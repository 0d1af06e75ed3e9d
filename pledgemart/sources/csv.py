"""Strict CSV parsing.

Spark's CSV reader is permissive: it rounds amounts that have too many digits, drops the comma from
`12,50` and repairs malformed quoting. Monetary values must not be silently coerced, so the reader
is only used to split lines into string fields. Each field is then validated against its declared
type before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, IntegralType, TimestampType

from pledgemart.functions.columns import alias_columns, any_of, first_match
from pledgemart.session import configure_session
from pledgemart.sources.files import Location
from pledgemart.sources.raw import export_path
from pledgemart.sources.schemas import TEXT, Field, RawTable

LOADED = "loaded"
LINES_TABLE = "csv_lines"
LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_text STRING"

# Matches a quoted (inner quotes doubled) or unquoted field. Possessive quantifiers avoid
# backtracking on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"\n]*+)'

# With the default `charToEscapeQuoteEscaping`, the reader drops NUL characters from quoted fields.
_QUOTING = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}


def file_name(table: RawTable) -> str:
    """Return the CSV file name for a table."""
    return f"{table.name}.csv"


def read_lines(spark: SparkSession, data_dir: str, table: RawTable) -> DataFrame:
    """Read a table's CSV file as `line_id` and `line_text`, with IDs increasing in file order.

    The input is either a folder of CSV files or a single table containing the lines of every file.
    """
    lines_path = export_path(data_dir, LINES_TABLE)
    if Location(spark, lines_path).exists():
        lines_df = (
            configure_session(spark).read.schema(LINES_SCHEMA).parquet(lines_path)
        )
        return lines_df.filter(F.col("file_name") == file_name(table)).drop("file_name")
    text_df = configure_session(spark).read.text(f"{data_dir}/{file_name(table)}")
    return text_df.select(F.monotonically_increasing_id(), "value").toDF(
        "line_id", "line_text"
    )


def parse_lines(
    lines_df: DataFrame, table: RawTable, allow_zero_padding: bool = True
) -> DataFrame:
    """Return each data line with its `outcome` and, if that is `loaded`, the table's typed columns.

    Empty lines and headers, including those repeated mid-file, are skipped. The outcome is the first
    match among `malformed` (field count or quoting), `bad_type`, `missing_required` and `loaded`.
    With `allow_zero_padding`, numbers may have leading and trailing zeros that don't change the value.
    """
    line = F.col("line_text")
    string_schema = ", ".join(f"{name} STRING" for name in table.columns)
    fields = F.from_csv(line, string_schema, _QUOTING)
    data_lines_df = lines_df.filter(~line.isin("", ",".join(table.columns)))
    # Use a generator to parse each line once; with a projection, every filter would parse it again.
    split_df = data_lines_df.select("line_id", "line_text", F.inline(F.array(fields)))

    typed_columns = {
        field.name: _parse_field(field, allow_zero_padding) for field in table.fields
    }
    non_string_columns = [field.name for field in table.fields if field.type != TEXT]
    rejection_rules = {
        "malformed": ~_matches(
            line, f"{_FIELD}(?:,{_FIELD}){{{len(table.fields) - 1}}}"
        ),
        "bad_type": any_of(
            F.isnotnull(name) & typed_columns[name].isNull()
            for name in non_string_columns
        ),
        "missing_required": any_of(F.isnull(name) for name in table.required_columns),
    }
    outcome = first_match(rejection_rules, otherwise=LOADED)
    return split_df.select(
        "line_id", "line_text", outcome.alias("outcome"), *alias_columns(typed_columns)
    )


def _parse_field(field: Field, allow_zero_padding: bool) -> Column:
    """Cast a string field to its declared type, returning null unless the format matches exactly."""
    text = value = F.col(field.name)
    padding = "0*" if allow_zero_padding else ""
    match field.type:
        case TimestampType():
            pattern = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
        case BooleanType():
            pattern = "(?i:true|false)"
        case IntegralType():
            pattern = r"-?\d+(?:\.0+)?" if allow_zero_padding else r"-?\d+"
            value = F.substring_index(text, ".", 1)
        case DecimalType(precision=precision, scale=scale):
            pattern = rf"-?{padding}\d{{1,{precision - scale}}}(?:\.\d{{1,{scale}}}{padding})?"
        case _:
            return text
    return F.when(_matches(text, pattern), value.try_cast(field.type.simpleString()))


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
