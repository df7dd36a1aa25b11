"""Words that suddenly appear in many more tickets than before, to spot an outage early."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.config import TICKET_RULES, TicketRules
from deskpulse.functions.words import word_list
from deskpulse.operators.tickets import live_tickets


def trending_words(tickets: DataFrame, least_score: float = 3.0, days_before: int = 28,
                   rules: TicketRules = TICKET_RULES) -> DataFrame:
    """One row per day and word that many more tickets had than the days before suggest.

    The share of tickets with the word over the ``days_before`` calendar days
    gives the expected number of the day's tickets; the score is the distance
    from it in standard deviations of a binomial count.  A day without tickets
    in the days before it has no rows.

    Tickets are counted per day and word before anything else, so a word that
    every ticket has is one row a day from there on.
    """
    dated = live_tickets(tickets, rules).filter(F.col("date").isNotNull()).withColumn("day", F.to_date("date"))
    words = dated.select("day", F.explode(F.array_distinct(word_list(F.col("name"), F.col("content")))).alias("word"))
    with_word = words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("tickets"))
    per_day = dated.groupBy("day").agg(F.count(F.lit(1)).alias("day_tickets"))

    def before(count: str, window) -> Column:
        in_order = window.orderBy(F.unix_date("day")).rangeBetween(-days_before, -1)
        return F.coalesce(F.sum(count).over(in_order), F.lit(0))

    # One row per calendar day, whatever the number of tickets.
    totals = per_day.withColumn("all_before", before("day_tickets", Window.partitionBy())).filter(F.col("all_before") > 0)
    counted = with_word.withColumn("word_before", before("tickets", Window.partitionBy("word"))).join(totals, "day")
    share = (F.col("word_before") + 1) / (F.col("all_before") + 2)
    expected = F.col("day_tickets") * share
    score = (F.col("tickets") - expected) / F.sqrt(expected * (1 - share))
    return counted.select("day", "word", "tickets", expected.alias("expected"), score.alias("score")).filter(F.col("score") >= least_score)
