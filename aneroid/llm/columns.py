"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitise_text(column: str = "text") -> Column:
    """Replace invalid UTF-8 sequences in the column and convert null to an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column)), F.lit(""))


def sha256_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``text``."""
    return F.unhex(F.sha2(text, 256))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]
