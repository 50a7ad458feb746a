"""Content addresses, record ids and object paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The last extension of a file name: a dot preceded by some character and followed by one or more
# characters that are neither '.' nor '/', up to the end of the name.
_SUFFIX = "[^/](\\.[^./]+)\\z"
DEFAULT_SUFFIX = ".bin"


def sha256_hex(content: Column) -> Column:
    """Lower-case hex SHA-256 of a byte string."""
    return F.sha2(content, 256)


def compact_record_id(batch_id: Column, row_number: Column, filename: Column) -> Column:
    """First 24 hex digits of SHA-256 over ``batch:row:filename``."""
    text = F.concat_ws(":", batch_id, row_number.cast("string"), filename)
    return F.substring(F.sha2(text, 256), 1, 24)


def audit_record_id(batch_id: Column, filename: Column, row_number: Column) -> Column:
    """First 24 hex digits of SHA-256 over ``batch:filename:row``."""
    text = F.concat_ws(":", batch_id, filename, row_number.cast("string"))
    return F.substring(F.sha2(text, 256), 1, 24)


def object_suffix(filename: Column) -> Column:
    """Lower-cased last extension of ``filename`` including its dot, or '.bin' when it has none."""
    ext = F.regexp_extract(filename, _SUFFIX, 1)
    return F.coalesce(F.nullif(F.lower(ext), F.lit("")), F.lit(DEFAULT_SUFFIX))


def object_path(sha256: Column, filename: Column) -> Column:
    """``objects/<first two hex digits>/<hash><suffix>``, the content address of a stored file."""
    return F.concat(
        F.lit("objects/"), F.substring(sha256, 1, 2), F.lit("/"), sha256, object_suffix(filename)
    )


def path_hash(path: Column) -> Column:
    """The 64 hex digits after the last '/' of an object path, before its suffix."""
    return F.substring(F.substring_index(path, "/", -1), 1, 64)


def path_prefix(path: Column) -> Column:
    """The two hex digits after 'objects/'."""
    return F.regexp_extract(path, "\\Aobjects/([^/]*)/", 1)
