"""Display names, category path levels and category buckets of the ticket data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.config import TICKET_RULES, TicketRules
from deskpulse.functions.rules import first_match


def person_name(firstname: Column, realname: Column) -> Column:
    """First name, a space and surname; null when either part is null (no trimming)."""
    return F.concat(firstname, F.lit(" "), realname)


def path_level(path: Column, level: int, separator: str = ">") -> Column:
    """Trimmed text of the ``level``-th (1-based) part of a separated path.

    With fewer parts than ``level`` it is the last part, the way a nested
    substring_index reads a path.
    """
    head = F.substring_index(path, separator, level)
    return F.trim(F.substring_index(head, separator, -1))


def category_bucket(cat_1: Column, cat_2: Column, rules: TicketRules = TICKET_RULES) -> Column:
    """Report bucket of a category from its upper-cased first two levels; first rule wins.

    With ``rules.accent_insensitive`` the levels are compared under the
    UNICODE_CI_AI collation, so case and accents are ignored.
    """
    if rules.accent_insensitive:
        levels = {1: F.collate(cat_1, "UNICODE_CI_AI"), 2: F.collate(cat_2, "UNICODE_CI_AI")}
    else:
        levels = {1: F.upper(cat_1), 2: F.upper(cat_2)}
    branches = [(levels[level].contains(pattern), bucket) for level, pattern, bucket in rules.category_rules]
    return first_match(((F.coalesce(cond, F.lit(False)), bucket) for cond, bucket in branches), rules.category_default)


def status_label(status: Column, rules: TicketRules = TICKET_RULES) -> Column:
    """Status label, or the code as text when it has none."""
    return first_match(((status == F.lit(code), label) for code, label in rules.status_labels), status.cast("string"))
