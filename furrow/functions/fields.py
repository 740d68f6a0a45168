"""Column expressions that split raw text lines into typed fields.

Every helper returns a ``Column`` built from Spark built-ins, so parsing stays
inside whole-stage code generation and never leaves the JVM. Each helper also
has a SQL-text twin where a catalog view needs the same logic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: an optional sign followed by ASCII digits, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# One field of an Excel-style CSV line, preceded by its comma: either a
# double-quoted run in which a doubled quote stands for one quote, or an
# unquoted run without commas. The line gets a leading comma first, so every
# match consumes at least one character and an empty field is never skipped. The
# possessive quantifiers keep the matcher's stack flat, however long a field is.
CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+(?="))*+"|[^,]*)'


def strip_cr(line: Column | str) -> Column:
    """Remove one trailing carriage return, as a line reader would for CRLF files.

    A plain suffix test rather than a regex: parsers inline this expression
    into many derived fields and filters, so it must stay cheap.
    """
    c = _col(line)
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def strict_int(text: Column | str, dtype: str = "int") -> Column:
    """Cast ``text`` to an integer type only when it is a sign and digits.

    ``' 22'``, ``'21.5'`` and ``'twenty'`` give null; values beyond the range of
    ``dtype`` give null instead of failing under ANSI mode.
    """
    c = _col(text)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(dtype))


def split_fields(line: Column | str, sep: str) -> Column:
    """Split on every occurrence of a one-character separator, keeping empty fields."""
    return F.split(_col(line), _regex_literal(sep), -1)


def field(fields: Column, index: int, empty_as_null: bool = True) -> Column:
    """0-based field of a split array; a missing field is null, as is an empty one by default."""
    value = F.get(fields, index)
    return F.nullif(value, F.lit("")) if empty_as_null else value


def csv_fields(line: Column | str) -> Column:
    """Split an Excel-style CSV line into raw fields, quoted fields still quoted."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(CSV_FIELD_PATTERN), 1)


def unquote_csv(raw: Column) -> Column:
    """Remove the enclosing quotes of a quoted CSV field and undouble inner quotes."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(raw)


def csv_field(fields: Column, index: int) -> Column:
    """0-based unquoted CSV field; missing gives null, an empty field stays ``''``."""
    return unquote_csv(F.get(fields, index))


def csv_fields_sql(line_sql: str) -> str:
    """SQL twin of :func:`csv_fields` for catalog views."""
    pattern = CSV_FIELD_PATTERN.replace("\\", "\\\\").replace("'", "\\'")
    return f"regexp_extract_all(concat(',', {line_sql}), '{pattern}', 1)"


def csv_field_sql(fields_sql: str, index: int) -> str:
    """SQL twin of :func:`csv_field`."""
    raw = f"get({fields_sql}, {index})"
    return (
        f"CASE WHEN startswith({raw}, '\"') AND endswith({raw}, '\"') AND length({raw}) >= 2 "
        f"THEN replace(substring({raw}, 2, length({raw}) - 2), '\"\"', '\"') ELSE {raw} END"
    )


def decode_path(path: Column | str) -> Column:
    """A file path as written on disk from its URI form (``%20`` back to a space).

    A literal ``+`` is protected first, since it is not a space in a path.
    """
    return F.url_decode(F.replace(_col(path), F.lit("+"), F.lit("%2B")))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
