"""String helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Logins classified as bots: these suffixes, or exactly these names.  Case-sensitive.
BOT_SUFFIXES = ["[bot]", "-bot", "Bot"]
BOT_LOGINS = ["dependabot", "renovate", "github-actions"]


def actor_class(login: Column) -> Column:
    """'bot' or 'human' by login; a NULL login is human."""
    is_bot = F.lit(False)
    for suffix in BOT_SUFFIXES:
        is_bot = is_bot | login.endswith(suffix)
    is_bot = is_bot | login.isin(BOT_LOGINS)
    return F.when(F.coalesce(is_bot, F.lit(False)), "bot").otherwise("human")


def extract(text: Column, pattern: str, group: int = 1) -> Column:
    """First match of a regex group, NULL (not '') when there is no match."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def extract_long(text: Column, pattern: str, group: int = 1) -> Column:
    return extract(text, pattern, group).try_cast("bigint")


def sorted_list(values: Column, sep: str = ", ") -> Column:
    """Distinct values sorted ascending and joined; for use in an aggregation."""
    return F.array_join(F.array_sort(F.collect_set(values)), sep)


def round_half_away(value: Column, digits: int) -> Column:
    """Round halves away from zero (Spark's ``round`` does, ``bround`` does not)."""
    return F.round(value, digits)


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)
