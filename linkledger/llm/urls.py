"""Extract raw URL components. Each is empty if the URL is null or has no ``://``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkledger.llm.columns import ascii_lower


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host and any port, from the first ``://`` to the next ``/``, ``?`` or ``#``."""
    return ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def extract_address(url: Column) -> Column:
    """Return the host, path and query as one string."""
    return F.concat(extract_host(url), F.regexp_extract(url, "://[^/?#]*([^#]*)", 1))
