"""String helpers for normalizing join keys and building SQL literals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark substitutes ${variables} even inside literals, unless the brace is escaped.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "{": r"\{"})


def to_sql_literals(*values: str) -> str:
    """Format the values as comma-separated, escaped SQL string literals."""
    return ", ".join(f"'{value.translate(_ESCAPES)}'" for value in values)


def normalize_code(code: str) -> Column:
    """Uppercase a code and trim leading and trailing Unicode whitespace; Spark's ``trim`` only removes spaces."""
    return F.expr(rf"upper(regexp_replace({code}, r'(?U)\A\s+|\s+\z', ''))")
