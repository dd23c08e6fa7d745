"""Exchange names and the file names derived from them."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by the file-safe form: Unicode letters, Unicode digits, '-' and '_'.
UNSAFE_CHARS = r"[^\p{L}\p{N}_-]"
# Pair and frequency that frame a stored feature file's name.
FEATURE_FILE_PREFIX = "BTC-USDT_features_"
FEATURE_FILE_SUFFIX = "_15min.parquet"


def safe_name(exchange: Column | str) -> Column:
    """Replace every character that is not a letter, digit, '-' or '_' by '_' (one for one)."""
    return F.regexp_replace(exchange, UNSAFE_CHARS, "_")


def feature_file_name(exchange: Column | str) -> Column:
    return F.concat(F.lit(FEATURE_FILE_PREFIX), safe_name(exchange), F.lit(FEATURE_FILE_SUFFIX))


def exchange_of_file(path: Column | str) -> Column:
    """The file-safe exchange name within the path of a stored feature file or of a part of it."""
    inner = f"{re.escape(FEATURE_FILE_PREFIX)}([^/]*){re.escape(FEATURE_FILE_SUFFIX)}"
    return F.nullif(F.regexp_extract(F.url_decode(path), inner, 1), F.lit(""))
