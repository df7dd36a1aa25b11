"""Cleaning and enrichment of raw call detail records.

Every step here is narrow (filter and project), so a scan of raw records runs
as one pipelined stage with no shuffle.  Deduplication by record id is the
only wide step; it is an aggregate with map-side partial aggregation, so a
record id delivered many times is collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.config import CALL_RULES, ENRICHED_COLUMNS, CallRules
from deskpulse.functions.epochs import hms, is_integer_text, parse_integer_text, whole_days

EPOCH_COLUMNS = ("dateTimeOrigination", "dateTimeConnect", "dateTimeDisconnect")


def not_type_row(df: DataFrame, rules: CallRules = CALL_RULES) -> Column:
    """True for rows that are not type-declaration rows; a null record type counts as not."""
    return ~F.col("cdrRecordType").eqNullSafe(rules.type_row_marker)


def drop_type_rows(df: DataFrame, rules: CallRules = CALL_RULES) -> DataFrame:
    """Drop the type-declaration rows a switch writes at the top of each file."""
    return df.filter(not_type_row(df, rules))


def _epochs_valid() -> Column:
    valid = None
    for name in EPOCH_COLUMNS:
        check = is_integer_text(F.col(name))
        valid = check if valid is None else valid & check
    return valid


def clean_records(raw: DataFrame, rules: CallRules = CALL_RULES) -> DataFrame:
    """Non-type rows whose three epoch texts are integers, with the epochs cast to 64-bit."""
    df = drop_type_rows(raw, rules).filter(_epochs_valid())
    return df.withColumns({name: parse_integer_text(F.col(name)) for name in EPOCH_COLUMNS})


def reject_records(raw: DataFrame, rules: CallRules = CALL_RULES) -> DataFrame:
    """Non-type rows with an epoch text that is not an integer, naming the first bad column."""
    df = drop_type_rows(raw, rules).filter(~_epochs_valid())
    bad_column = F.coalesce(*[F.when(~is_integer_text(F.col(n)), F.lit(n)) for n in EPOCH_COLUMNS])
    # A null text is itself a bad value, so pick the value by the column's name, not by coalesce.
    bad_value = F.when(bad_column == EPOCH_COLUMNS[0], F.col(EPOCH_COLUMNS[0])).when(
        bad_column == EPOCH_COLUMNS[1], F.col(EPOCH_COLUMNS[1])
    ).otherwise(F.col(EPOCH_COLUMNS[2]))
    return df.select(
        "pkid",
        "source_file",
        bad_column.alias("bad_column"),
        bad_value.alias("bad_value"),
    )


def with_call_times(clean: DataFrame, rules: CallRules = CALL_RULES) -> DataFrame:
    """Add local dates and times of the three epochs and the talk and ring durations.

    Intermediate values are staged as columns, each computed once, so the
    generated code stays small instead of repeating nested expressions.
    """
    o, c, d = (F.col(n) for n in EPOCH_COLUMNS)
    offset = rules.utc_offset_seconds
    day = F.lit(86400)
    staged = clean.withColumns({
        "_ce": F.when(c == 0, d).otherwise(c),
        "_dd": F.nullif(d, F.lit(0)),
        "Disconnect_Connect": F.when(c == 0, F.lit(0).cast("long")).otherwise(F.try_subtract(d, c)),
    }).withColumns({
        "Dur_timbrado": F.try_subtract(F.col("_ce"), o),
        "_lo": F.try_subtract(F.when(o == 0, d).otherwise(o) if rules.origination_fallback else o, F.lit(offset)),
        "_lc": F.try_subtract(F.col("_ce"), F.lit(offset)),
        "_ld": F.try_subtract(F.col("_dd"), F.lit(offset)),
    })
    staged = staged.withColumns({
        "Disconnect_Connect_days": whole_days(F.col("Disconnect_Connect")),
        "Dur_timbrado_days": whole_days(F.col("Dur_timbrado")),
        "_lo_day": F.floor(F.col("_lo") / day),
        "_lc_day": F.floor(F.col("_lc") / day),
        "_ld_day": F.floor(F.col("_ld") / day),
    })
    within = {}
    for stem in ("Disconnect_Connect", "Dur_timbrado"):
        days = F.col(f"{stem}_days")
        within[f"{stem}_seconds"] = F.when(days.between(0, rules.max_days), F.col(stem) - days * day)
    staged = staged.withColumns(within).withColumns({
        "dateTimeOrigination_date": F.date_from_unix_date(F.col("_lo_day").try_cast("int")),
        "dateTimeOrigination_hour": hms(F.pmod(F.col("_lo"), day)),
        "dateTimeConnect_date": F.date_from_unix_date(F.col("_lc_day").try_cast("int")),
        "dateTimeConnect_hour": hms(F.pmod(F.col("_lc"), day)),
        "dateTimeDisconnect_date": F.date_from_unix_date(F.col("_ld_day").try_cast("int")),
        "dateTimeDisconnect_hour": hms(F.pmod(F.col("_ld"), day)),
        "Disconnect_Connect_time": hms(F.col("Disconnect_Connect_seconds")),
        "Dur_timbrado_time": hms(F.col("Dur_timbrado_seconds")),
    })
    return staged.drop("_ce", "_dd", "_lo", "_lc", "_ld", "_lo_day", "_lc_day", "_ld_day")


def require_clean(raw: DataFrame, rules: CallRules = CALL_RULES) -> None:
    """Raise ValueError when any non-type row has an epoch that is not an integer.

    Runs a job that stops at the first bad row; use it where a bad feed must
    stop the run instead of sending rows to the rejects table.
    """
    bad = reject_records(raw, rules).limit(1).collect()
    if bad:
        row = bad[0]
        raise ValueError(f"call record {row['pkid']!r} in {row['source_file']!r} has {row['bad_column']} = "
                         f"{row['bad_value']!r}, which is not an integer epoch")


def enrich(raw: DataFrame, rules: CallRules = CALL_RULES, keep: tuple[str, ...] = (),
           strict: bool = False) -> DataFrame:
    """Enriched call layout (30 columns) plus pkid, and any ``keep`` columns after it.

    Rows with a bad epoch are left out (``reject_records`` lists them); with
    ``strict`` the first such row raises instead (see ``require_clean``).
    """
    if strict:
        require_clean(raw, rules)
    df = with_call_times(clean_records(raw, rules), rules)
    return df.select(*ENRICHED_COLUMNS, "pkid", *keep)


def first_copies(df: DataFrame, key: str = "pkid", order: tuple[str, ...] = ("landed_at", "source_file"),
                 latest: bool = False) -> DataFrame:
    """One row per ``key``: the copy that is least (or greatest) by ``order``.

    An aggregate of ``min_by``/``max_by`` over a struct of the row, so
    partial aggregation collapses repeated keys on the map side and a key
    delivered very many times never lands in one task as a group.
    """
    others = [c for c in df.columns if c != key]
    row = F.struct(*[F.col(c) for c in others])
    ordering = F.struct(*[F.col(c) for c in order])
    pick = F.max_by(row, ordering) if latest else F.min_by(row, ordering)
    return df.groupBy(key).agg(pick.alias("_row")).select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def deduplicated_enriched(raw: DataFrame, rules: CallRules = CALL_RULES) -> DataFrame:
    """Enriched rows, one per pkid: earliest landed_at, then smallest source_file."""
    return first_copies(enrich(raw, rules, keep=("source_file", "landed_at")))
