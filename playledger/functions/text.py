"""Text expressions."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_text(*col_names: str) -> Column:
    """Return true if none of the named columns is null or empty."""
    return reduce(and_, (F.col(col_name) != "" for col_name in col_names))


def is_blank(text: Column) -> Column:
    """Return true if the text is empty or contains only whitespace."""
    return ~text.rlike(r"(?U)\S")


def truncate_bytes(col_name: str, max_bytes: int) -> Column:
    """Truncate a string column to at most ``max_bytes`` UTF-8 bytes without splitting a code point.

    Counts the code points that start within the first ``max_bytes + 1`` bytes and keeps all but the last.
    """
    char_count_sql = f"length(make_valid_utf8(CAST(left(CAST(`{col_name}` AS binary), {max_bytes + 1}) AS string)))"
    return F.expr(
        f"IF(octet_length(`{col_name}`) > {max_bytes}, left(`{col_name}`, {char_count_sql} - 1), `{col_name}`)"
    )


def compose_unicode(text: Column) -> Column:
    """Normalize text to Unicode NFC using the ICU library bundled with Spark. ASCII text skips the call."""
    composed = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(F.octet_length(text) > F.length(text), composed).otherwise(text)


def normalized_key(text: Column) -> Column:
    """Return a match key that ignores case, Unicode composition, and leading or trailing spaces and tabs."""
    return F.btrim(F.lower(compose_unicode(text)), F.lit(" \t"))


def parse_user_agent(user_agent: Column) -> tuple[Column, Column]:
    """Parse 'Browser/version (platform; detail)' into browser and platform. Missing or empty parts are 'unknown'."""
    unquoted = F.replace(user_agent, F.lit('"'))
    browser = F.substring_index(unquoted, "/", 1)
    platform = F.regexp_extract(unquoted, r"\(([^;)]*)", 1)
    return _or_unknown(browser), _or_unknown(platform)


def _or_unknown(value: Column) -> Column:
    return F.coalesce(F.nullif(F.trim(value), F.lit("")), F.lit("unknown"))
