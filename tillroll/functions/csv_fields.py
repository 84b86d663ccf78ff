"""Column expressions for splitting CSV export lines and parsing their fields.

Fields are comma-delimited. Inside a double-quoted field, commas are literal and ``""`` is an escaped
quote; a backslash is not an escape character. Spark's own number parsing is too permissive for
exports (it parses ``2,50`` as 250), so numbers are validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import EXPORT_COLUMNS, INVOICE_LINE

HEADER = ",".join(EXPORT_COLUMNS)

INTEGER_PATTERN = r"\A[+-]?\d+\z"
DECIMAL_PATTERN = r"\A[+-]?\d+(?:\.\d+)?\z"
# Spreadsheets export ID columns with missing values as floats, e.g. 17850.0.
_EXPORTED_ID_PATTERN = r"\A([+-]?\d+)(?:\.0)?\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_VALID_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^",]*+)'


def is_record(line: Column) -> Column:
    """Return false for blank lines and header lines, including headers repeated mid-file."""
    return (F.trim(line) != "") & (line != HEADER)


def has_sound_quotes(line: Column) -> Column:
    """Return false for an unclosed quote, a quote in an unquoted field or text after a field's closing quote."""
    return line.rlike(rf"\A{_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN})*+\z")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. A misplaced quote is treated as literal text."""
    quoted_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
    )
    return F.when(line.contains('"'), quoted_split).otherwise(F.split(line, ","))


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is missing or empty."""
    unquoted = F.replace(
        F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def cast_field(name: str, text: Column | None = None) -> Column:
    """Cast ``text`` (default: column ``name``) to the type of ``name`` in the invoice schema; null if invalid."""
    text = F.col(name) if text is None else text
    numeric_fields = {
        "quantity": F.when(text.rlike(INTEGER_PATTERN), text),
        "unit_price": F.when(text.rlike(DECIMAL_PATTERN), text),
        "customer_id": F.when(
            text.rlike(_EXPORTED_ID_PATTERN), F.substring_index(text, ".", 1)
        ),
    }
    return (
        numeric_fields[name].try_cast(INVOICE_LINE[name].dataType)
        if name in numeric_fields
        else text
    )
