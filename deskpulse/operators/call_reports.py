"""The inbound, outbound and IVR call reports over enriched call records.

Agent attribution joins the calls to the roster on the exact device name.
The roster and the extension set are dimension-sized; the joins carry no
broadcast hint, so Spark's planner broadcasts them when their measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution
re-checks at run time), and falls back to a shuffle join beyond it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.config import CALL_RULES, INBOUND_LAYOUT, IVR_LAYOUT, OUTBOUND_LAYOUT, CallRules, Layout
from deskpulse.functions.rules import exact_label, substring_class


def plain_label(label: str) -> str:
    """A report label as a plain column name: runs of other characters become '_'."""
    return re.sub(r"[^0-9A-Za-z]+", "_", label).strip("_")


def layout_projection(df: DataFrame, layout: Layout, published: bool = False) -> DataFrame:
    """Select, order and relabel columns by a layout; plain names unless ``published``."""
    cols = []
    for source, label in layout.pairs:
        name = label if published else plain_label(label)
        cols.append(F.col(f"`{source}`").alias(name))
    return df.select(*cols)


def report_date(day: Column) -> Column:
    """A date rendered day/month/year, as the reports show it."""
    return F.date_format(day, "dd/MM/yyyy")


def answer_status(talk_seconds: Column) -> Column:
    """'A' (unanswered) when the talk seconds are 0, else 'R'; null seconds count as answered."""
    return F.when(talk_seconds == 0, F.lit("A")).otherwise(F.lit("R"))


def route_class(partition: Column, rules: CallRules = CALL_RULES) -> Column:
    """Route class of the final called partition: first substring rule, null partition as configured."""
    return substring_class(partition, rules.route_rules, rules.route_default, rules.route_null)


def is_external(number: Column, rules: CallRules = CALL_RULES) -> Column:
    """True for numbers long enough to be outside parties; false for null."""
    return F.coalesce(F.length(number) >= rules.min_external_length, F.lit(False))


def roster_devices(roster: DataFrame) -> DataFrame:
    """Roster rows keyed for attribution: device, agent name and extension as stored."""
    return roster.select(
        F.col("device_name").alias("_device"),
        F.col("agent_name"),
        F.col("extension").cast("string").alias("extension"),
    ).filter(F.col("_device").isNotNull())


def extension_set(roster: DataFrame, rules: CallRules = CALL_RULES) -> DataFrame:
    """Known extensions: trimmed non-empty roster extensions plus the switchboard numbers, distinct."""
    spark = roster.sparkSession
    trimmed = F.btrim(F.col("extension").cast("string"), F.lit(" \t\n\x0b\f\r"))
    from_roster = roster.select(trimmed.alias("extension")).filter(
        F.col("extension").isNotNull() & (F.col("extension") != "")
    )
    # Built from a one-row range rather than a local list: the planner knows its size,
    # so the extension set stays broadcastable and the call table is never shuffled for it.
    numbers = F.array(*[F.lit(n) for n in rules.switchboard_numbers]).cast("array<string>")
    switchboards = spark.range(1).select(F.explode(numbers).alias("extension"))
    return from_roster.unionByName(switchboards).distinct()


def attribute(calls: DataFrame, roster: DataFrame, device_column: str) -> DataFrame:
    """Pair each call with every roster row of its device; a device listed twice gives two rows."""
    return calls.join(roster_devices(roster), F.col(device_column) == F.col("_device"), "inner").drop("_device")


def ivr_calls(enriched: DataFrame, rules: CallRules = CALL_RULES) -> DataFrame:
    """Outside calls that reached an IVR port, with answer status and channel tag."""
    return (
        enriched.filter(F.coalesce(F.col("destDeviceName").contains(rules.ivr_device_marker), F.lit(False)))
        .filter(is_external(F.col("callingPartyNumber"), rules))
        .withColumns({
            "tipo_resp": answer_status(F.col("Disconnect_Connect_seconds")),
            "Telf_DIED": F.lit(rules.ivr_channel),
        })
    )


def _in_time_order(df: DataFrame) -> DataFrame:
    # Sort on the date and clock columns before the date becomes text; pkid breaks ties.
    return df.orderBy("dateTimeConnect_date", "dateTimeConnect_hour", "pkid")


def _with_report_date(df: DataFrame) -> DataFrame:
    return df.withColumn("dateTimeConnect_date", report_date(F.col("dateTimeConnect_date")))


def ivr_report(enriched: DataFrame, rules: CallRules = CALL_RULES, published: bool = False) -> DataFrame:
    """IVR report, in connect time order."""
    ordered = _in_time_order(ivr_calls(enriched, rules))
    return layout_projection(_with_report_date(ordered), IVR_LAYOUT, published)


def outbound_calls(enriched: DataFrame, roster: DataFrame, rules: CallRules = CALL_RULES) -> DataFrame:
    """Answered calls from roster softphones to outside numbers, with route class."""
    calls = enriched.filter(F.coalesce(F.col("Disconnect_Connect_seconds") != 0, F.lit(True))).filter(
        is_external(F.col("finalCalledPartyNumber"), rules)
    )
    return attribute(calls, roster, "origDeviceName").withColumns({
        "tipo_resp": F.lit("R"),
        "Global": route_class(F.col("finalCalledPartyNumberPartition"), rules),
    })


def outbound_report(enriched: DataFrame, roster: DataFrame, rules: CallRules = CALL_RULES,
                    published: bool = False) -> DataFrame:
    """Outbound report; its row order is not specified."""
    return layout_projection(_with_report_date(outbound_calls(enriched, roster, rules)), OUTBOUND_LAYOUT, published)


def diversion_flag(status: Column) -> Column:
    """'' for unanswered calls, the status itself otherwise."""
    return F.when(status == "A", F.lit("")).otherwise(status)


def diversion_label(status: Column, original_called: Column, rules: CallRules = CALL_RULES) -> Column:
    """'' for unanswered calls; otherwise the switchboard label of the dialled number, or ''."""
    return F.when(status == "A", F.lit("")).otherwise(exact_label(original_called, rules.diversion_labels, ""))


def inbound_calls(enriched: DataFrame, roster: DataFrame, rules: CallRules = CALL_RULES,
                  keep_labels: bool = False) -> DataFrame:
    """Outside calls to roster agents through known extensions, answered or not."""
    known = extension_set(roster, rules)
    calls = (
        enriched.filter(is_external(F.col("callingPartyNumber"), rules))
        .join(known.withColumnRenamed("extension", "finalCalledPartyNumber"), "finalCalledPartyNumber", "left_semi")
        .join(known.withColumnRenamed("extension", "originalCalledPartyNumber"), "originalCalledPartyNumber",
              "left_semi")
    )
    paired = attribute(calls, roster, "destDeviceName").filter(
        F.coalesce(F.trim(F.col("extension")) != "", F.lit(False))
    )
    status = answer_status(F.col("Disconnect_Connect_seconds"))
    desv = (diversion_label(status, F.col("originalCalledPartyNumber"), rules) if keep_labels
            else diversion_flag(status))
    return paired.withColumns({
        "tipo_resp": status,
        "Global": route_class(F.col("finalCalledPartyNumberPartition"), rules),
        "Desv": desv,
    })


def inbound_report(enriched: DataFrame, roster: DataFrame, rules: CallRules = CALL_RULES,
                   published: bool = False, keep_labels: bool = False) -> DataFrame:
    """Inbound report, in connect time order."""
    ordered = _in_time_order(inbound_calls(enriched, roster, rules, keep_labels))
    return layout_projection(_with_report_date(ordered), INBOUND_LAYOUT, published)
