"""Text rules for manifest fields: stripping, label parsing and CSV header splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a manifest field: every character Python's
# str.isspace() accepts, which is Unicode white space plus the separators U+001C-U+001F.
WHITESPACE_CLASS = (
    "[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
_STRIP = f"\\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\\z"

# A label is an integer when it is an optional sign followed by ASCII digits only.
_INTEGER = "\\A[+-]?[0-9]+\\z"

# The quoted start of a CSV field, quotes doubled inside; text after the closing quote belongs to
# the field too. Possessive repeats keep the matcher from recursing over long fields.
_QUOTED = '"([^"]*+(?:""[^"]*+)*+)"?'
_CSV_FIELD = f",({_QUOTED}[^,]*+|[^,]*+)"


def strip_field(col: Column) -> Column:
    """Remove leading and trailing white space; a NULL field reads as ''."""
    return F.regexp_replace(F.coalesce(col, F.lit("")), _STRIP, "")


def parse_label(col: Column) -> Column:
    """The integer value of a stripped label, or NULL when it is not a signed 64-bit integer."""
    return F.when(col.rlike(_INTEGER), col.try_cast("bigint"))


def csv_fields(line: Column) -> Column:
    """Split one CSV line into its fields, undoing double-quote quoting. '' gives an empty list."""
    # With a comma before the first field too, no match is empty and none is skipped.
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.concat(
                F.replace(F.regexp_extract(f, f"^{_QUOTED}", 1), F.lit('""'), F.lit('"')),
                F.regexp_replace(f, f"^{_QUOTED}", ""),
            ),
        ).otherwise(f),
    )
    return F.when(line == "", F.array().cast("array<string>")).otherwise(unquoted)


def without_trailing_cr(col: Column) -> Column:
    """Drop one carriage return at the very end of a line."""
    return F.regexp_replace(col, "\\r\\z", "")
