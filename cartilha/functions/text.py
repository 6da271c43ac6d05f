"""Column expressions for parsing raw text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartilha.functions.literals import literal

# Tokens that represent a missing value in source files.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_INTEGER = r"^[+-]?\d+\z"
_NUMBER = r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d+)?\z"
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'


def quoted(column_name: str) -> str:
    """Quote a column name as a SQL identifier, allowing for dots, spaces and backticks."""
    return "`" + column_name.replace("`", "``") + "`"


def named(column_name: str) -> Column:
    """Reference a column by its exact name, treating special characters literally."""
    return F.col(quoted(column_name))


def missing_to_null(text: Column) -> Column:
    """Replace missing-value tokens with null. Whitespace-padded tokens are left unchanged."""
    # With a dozen columns, `isin` generates a method too large for the JVM to compile.
    return F.when(
        ~F.array_contains(literal(MISSING_TOKENS, "array<string>"), text), text
    )


def is_integer(text: Column) -> Column:
    """Check whether `text` consists of digits with an optional sign."""
    return text.rlike(_INTEGER)


def is_number(text: Column) -> Column:
    """Check whether `text` is a decimal number. Unlike a cast, reject `1d`, `inf` and padding."""
    return text.rlike(_NUMBER)


def parse(text: Column, data_type: str) -> Column:
    """Parse `text` as a string, int, bigint or double. Invalid values become null."""
    if data_type == "string":
        return text
    is_valid = is_number(text) if data_type == "double" else is_integer(text)
    return F.when(is_valid, text.try_cast(data_type))


def inferred_type(text: Column) -> Column:
    """Aggregate to the narrowest type name that fits all values. Integers with nulls are doubles."""
    return (
        F.when(F.bool_and(parse(text, "bigint").isNotNull()), "bigint")
        .when(F.bool_and(text.isNull() | is_number(text)), "double")
        .otherwise("string")
    )


def csv_fields(line: Column) -> Column:
    """Split a CSV record into unquoted fields. Unlike `from_csv`, this exposes the field count."""

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
        return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(
            field
        )

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA)
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )
