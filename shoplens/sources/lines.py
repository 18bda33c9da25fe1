"""Parsing delivered event files into the typed event table.

Delivered files are comma-separated text: nine fields per line in the order of
``shoplens.schema.EVENT_COLUMNS``, ``event_time`` written as ``yyyy-MM-dd HH:mm:ss UTC``,
an empty field meaning NULL and a field optionally double-quoted (then it may hold
commas). Header lines and blank lines can appear anywhere.

Lines are split by Spark's own CSV parser (``from_csv``) into nine text fields plus a
corrupt-record marker, which is set when a line does not have exactly nine fields.
Each field is then typed with built-in expressions. Whether a line is malformed is
decided from all nine fields, never from the columns a report happens to select, so
every report over the same lines sees the same rows.

The split runs as ``inline(array(from_csv(line)))``: a generator that Catalyst cannot
push filters through, so each line is parsed exactly once even when a filter on the
parsed fields follows; everything stays in one whole-stage-codegen stage and the work
is spread over the input splits with no shuffle.

Three readings are offered:

``strict``
    A line is valid only with nine fields, a real ``event_time``, 64-bit integer
    ``product_id``, ``category_id`` and ``user_id``, and a ``price`` that fits
    ``decimal(18,2)`` (extra places rounded half up). Malformed lines give no row.
``report``
    As strict, but ``category_id`` is not checked and ``price`` need only be a decimal
    number; this is the rule of the monthly reports, which never read the category id.
``permissive``
    Every line is kept; a field that does not read as its type, or is missing, is NULL
    and fields after the ninth are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.expressions import DECIMAL_PATTERN, price_to_number
from shoplens.schema import EVENT_COLUMNS, EVENT_SCHEMA, HEADER_LINE, PRICE_TYPE

MALFORMED = "_malformed"

# Text layout of the nine fields, plus the marker Spark's CSV parser sets on a wrong
# field count.
_TEXT_DDL = ", ".join(f"`{c}` string" for c in EVENT_COLUMNS) + f", `{MALFORMED}` string"

# Options for splitting one line: no trimming, empty field is NULL, '"' quotes.
_CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": MALFORMED,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "quote": '"',
    "escape": '"',
    "sep": ",",
}

# Accepted spellings: a time to the second followed by ' UTC', and a signed whole number.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

MODES = ("strict", "report", "permissive")


def is_content_line(line: Column) -> Column:
    """True for lines that carry data: neither blank nor a header line."""
    return (F.trim(line) != F.lit("")) & (line != F.lit(HEADER_LINE))


def split_fields(lines: DataFrame, line_column: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``keep`` columns, then the nine text fields and ``_malformed`` of every line."""
    parsed = F.inline(F.array(F.from_csv(F.col(line_column), _TEXT_DDL, _CSV_OPTIONS)))
    return lines.select(*keep, parsed)


def _time(text: Column) -> Column:
    """UTC wall-clock time of ``yyyy-MM-dd HH:mm:ss UTC`` text; NULL unless a real time."""
    return F.when(text.rlike(TIME_PATTERN), F.substring(text, 1, 19).try_cast("timestamp_ntz"))


def _integer(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def _typed(field: str, price_type: T.DecimalType = PRICE_TYPE) -> Column:
    text = F.col(field)
    if field == "event_time":
        return _time(text)
    if field in ("product_id", "category_id", "user_id"):
        return _integer(text)
    if field == "price":
        return price_to_number(text, price_type.simpleString())
    return text


def _reads(field: str, typed: Column, mode: str) -> Column:
    """Whether a field is acceptable: empty (NULL), or reads as its type."""
    text = F.col(field)
    if field == "event_time":
        return typed.isNotNull()
    if field in ("product_id", "user_id") or (field == "category_id" and mode == "strict"):
        return text.isNull() | typed.isNotNull()
    if field == "price":
        if mode == "strict":
            return text.isNull() | typed.isNotNull()
        return text.isNull() | text.rlike(DECIMAL_PATTERN)
    return F.lit(True)


def valid_line(mode: str = "strict") -> Column:
    """Validity of a split line under ``mode`` (columns as made by ``split_fields``)."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    if mode == "permissive":
        return F.lit(True)
    condition = F.col(MALFORMED).isNull()
    for field in EVENT_COLUMNS:
        condition = condition & _reads(field, _typed(field), mode)
    return condition


def parse_event_lines(
    lines: DataFrame,
    mode: str = "strict",
    line_column: str = "line",
    keep: tuple[str, ...] = ("file_name", "line_no"),
    price_type: T.DecimalType = PRICE_TYPE,
) -> DataFrame:
    """Typed events from delivered lines: the ``keep`` columns, then the nine columns.

    Blank and header lines are skipped in every mode; see the module text for what
    each mode does with malformed lines.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    content = lines.where(is_content_line(F.col(line_column)))
    fields = split_fields(content, line_column, keep)
    if mode != "permissive":
        fields = fields.where(valid_line(mode))
    types = {f.name: f.dataType for f in EVENT_SCHEMA.fields} | {"price": price_type}
    typed = [_typed(name, price_type).cast(types[name]).alias(name) for name in EVENT_COLUMNS]
    return fields.select(*keep, *typed)


def rejected_lines(
    lines: DataFrame,
    line_column: str = "line",
    keep: tuple[str, ...] = ("file_name", "line_no"),
    mode: str = "strict",
) -> DataFrame:
    """The content lines that ``parse_event_lines(mode)`` drops, exactly as delivered.

    Together with the parsed rows these are every non-blank, non-header line, each
    exactly once, so malformed input can be quarantined and inspected.
    """
    content = lines.where(is_content_line(F.col(line_column)))
    fields = split_fields(content, line_column, (*keep, line_column))
    return fields.where(~valid_line(mode)).select(*keep, line_column)


def read_events(spark: SparkSession, path: str | list[str], mode: str = "strict") -> DataFrame:
    """Typed events from comma-separated event files (any Hadoop path or glob).

    Files are read as lines, so a line is judged malformed the same way whatever the
    caller selects later; ``file_name`` and ``line_no`` are not kept, since a line's
    position in a split file is not known without reading it whole.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return parse_event_lines(lines, mode=mode, keep=())
