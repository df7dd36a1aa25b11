"""The ticket report and the lookups around it.

The report covers one day (or a short range) of tickets, so the plan narrows
early: the ticket scan is filtered by opening time (pushed into the Parquet
scan), links are semi-joined to the selected tickets and reduced to one
requester per ticket before any lookup, and user names are fetched only for
the user ids the selected tickets mention.  The big tables (links, users) are
never shuffled whole for a one-day report; with adaptive execution the small
selected side is broadcast at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.config import TICKET_RULES, TicketRules
from deskpulse.functions.epochs import ntz_literal
from deskpulse.functions.people import category_bucket, path_level, person_name, status_label
from deskpulse.functions.rules import exact_label

REPORT_COLUMNS = (
    "ID",
    "Titulo",
    "Estado",
    "Fecha_de_apertura",
    "Solicitante_escritor",
    "Solicitante_Solicitante",
    "Notificaciones_Correo_para_el_seguimiento",
    "Asignado_a_Tecnico",
    "Categoria",
    "Ubicacion",
    "Fuente_de_solicitud",
    "Fecha_de_resolucion",
)


def is_live(rules: TicketRules = TICKET_RULES) -> Column:
    """Tickets not deleted and with a known status."""
    return (F.col("is_deleted") == 0) & F.col("status").isin(*rules.live_statuses)


def live_tickets(tickets: DataFrame, rules: TicketRules = TICKET_RULES) -> DataFrame:
    return tickets.filter(is_live(rules))


def _midnight(day: dt.date) -> Column:
    return ntz_literal(day)


def opened_between(tickets: DataFrame, first_day: dt.date, last_day: dt.date, column: str = "date") -> DataFrame:
    """Tickets opened from ``first_day`` to ``last_day``, both included, as a scan-friendly range."""
    start, end = _midnight(first_day), _midnight(last_day + dt.timedelta(days=1))
    return tickets.filter((F.col(column) >= start) & (F.col(column) < end))


def category_dimension(categories: DataFrame, rules: TicketRules = TICKET_RULES) -> DataFrame:
    """First two levels of each category path and its report bucket."""
    path = F.col("completename")
    return categories.select(
        F.col("id"),
        path_level(path, 1).alias("cat_1"),
        path_level(path, 2).alias("cat_2"),
    ).withColumn("bucket", category_bucket(F.col("cat_1"), F.col("cat_2"), rules))


def with_bucket(tickets: DataFrame, categories: DataFrame, rules: TicketRules = TICKET_RULES,
                name: str = "bucket") -> DataFrame:
    """Add the report bucket of each ticket's category; unknown categories get the default bucket."""
    dim = category_dimension(categories, rules).select(F.col("id").alias("_cat_id"), F.col("bucket").alias("_bucket"))
    joined = tickets.join(dim, tickets["itilcategories_id"] == dim["_cat_id"], "left")
    return joined.withColumn(name, F.coalesce(F.col("_bucket"), F.lit(rules.category_default))).drop(
        "_cat_id", "_bucket"
    )


def requester_choice(links: DataFrame, rules: TicketRules = TICKET_RULES) -> DataFrame:
    """One requester link per ticket: the lowest (users_id, alternative_email), nulls first.

    A hash aggregate of the struct minimum, so partial aggregation reduces a
    ticket with very many links on the map side.
    """
    chosen = (
        links.filter(F.col("type") == rules.requester_link_type)
        .groupBy("tickets_id")
        .agg(F.min(F.struct("users_id", "alternative_email")).alias("_r"))
    )
    return chosen.select(
        "tickets_id",
        F.col("_r.users_id").alias("requester_id"),
        F.col("_r.alternative_email").alias("requester_email"),
    )


def requester_list(links: DataFrame, rules: TicketRules = TICKET_RULES) -> DataFrame:
    """Distinct 'user id, space, address' entries of each ticket's requesters, sorted and joined."""
    entry = F.concat(F.col("users_id").cast("string"), F.lit(" "), F.col("alternative_email"))
    grouped = (
        links.filter(F.col("type") == rules.requester_link_type)
        .groupBy("tickets_id")
        .agg(F.array_sort(F.collect_set(entry)).alias("_entries"))
    )
    return grouped.select(
        "tickets_id",
        F.when(F.size("_entries") > 0, F.array_join("_entries", rules.list_separator)).alias("requesters"),
    )


def user_names(users: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """(id, untrimmed display name) of users, restricted to ``ids`` when given."""
    if ids is not None:
        users = users.join(ids.select(F.col("id")).distinct(), "id", "left_semi")
    return users.select("id", person_name(F.col("firstname"), F.col("realname")).alias("name"))


def _lookup(df: DataFrame, names: DataFrame, key: str, out: str) -> DataFrame:
    renamed = names.select(F.col("id").alias(f"_{out}_id"), F.col("name").alias(out))
    return df.join(renamed, df[key] == renamed[f"_{out}_id"], "left").drop(f"_{out}_id")


def ticket_report(
    tickets: DataFrame,
    links: DataFrame,
    users: DataFrame,
    categories: DataFrame,
    locations: DataFrame,
    request_types: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    rules: TicketRules = TICKET_RULES,
) -> DataFrame:
    """One labelled row per live ticket opened in [first_day, last_day], latest change first."""
    selected = opened_between(live_tickets(tickets, rules), first_day, last_day).select(
        "id", "name", "status", "date", "date_mod", "closedate", "users_id_recipient", "users_id_lastupdater",
        "itilcategories_id", "locations_id", "requesttypes_id",
    )
    selected_links = links.join(selected.select(F.col("id").alias("tickets_id")), "tickets_id", "left_semi")
    requesters = requester_choice(selected_links, rules)
    with_requester = selected.join(requesters, selected["id"] == requesters["tickets_id"], "left").drop("tickets_id")

    # The user ids the selected tickets mention, from one pass over them (an explode, not a union of three).
    mentioned = F.array(F.col("users_id_recipient"), F.col("users_id_lastupdater"), F.col("requester_id"))
    needed = with_requester.select(F.explode(mentioned).alias("id"))
    names = user_names(users, needed)
    df = _lookup(with_requester, names, "users_id_recipient", "writer_name")
    df = _lookup(df, names, "users_id_lastupdater", "tech_name")
    df = _lookup(df, names, "requester_id", "requester_name")

    df = with_bucket(df, categories, rules, "Categoria")
    loc = locations.select(F.col("id").alias("_loc_id"), F.col("completename").alias("Ubicacion"))
    req = request_types.select(F.col("id").alias("_req_id"), F.col("name").alias("Fuente_de_solicitud"))
    df = df.join(loc, df["locations_id"] == loc["_loc_id"], "left").join(
        req, df["requesttypes_id"] == req["_req_id"], "left"
    )
    labelled = df.select(
        F.col("id").alias("ID"),
        F.col("name").alias("Titulo"),
        status_label(F.col("status"), rules).alias("Estado"),
        F.col("date").alias("Fecha_de_apertura"),
        F.trim(F.col("writer_name")).alias("Solicitante_escritor"),
        F.when(F.col("requester_id") == 0, F.col("requester_email"))
        .otherwise(F.trim(F.col("requester_name")))
        .alias("Solicitante_Solicitante"),
        F.col("requester_email").alias("Notificaciones_Correo_para_el_seguimiento"),
        F.col("tech_name").alias("Asignado_a_Tecnico"),
        F.col("Categoria"),
        F.col("Ubicacion"),
        F.col("Fuente_de_solicitud"),
        F.col("closedate").alias("Fecha_de_resolucion"),
        F.col("date_mod"),
    )
    return labelled.orderBy(F.desc_nulls_last("date_mod"), F.asc("ID")).select(*REPORT_COLUMNS)


def ticket_actor_roles(links: DataFrame, users: DataFrame, rules: TicketRules = TICKET_RULES) -> DataFrame:
    """Every ticket-user link with its role and the person's display name or address.

    Links without an account (users_id 0) use their address and skip the user
    lookup, so that very common key never reaches the join.
    """
    role = exact_label(F.col("type"), rules.role_labels, None)
    base = links.select(
        F.col("id").alias("link_id"), "tickets_id", "users_id", role.alias("role"), "alternative_email"
    )
    with_account = base.filter(F.col("users_id") != 0)
    names = user_names(users)
    named = with_account.join(names, with_account["users_id"] == names["id"], "left").select(
        "link_id", "tickets_id", "users_id", "role", F.trim(F.col("name")).alias("display_name")
    )
    no_account = base.filter(F.col("users_id") == 0).select(
        "link_id", "tickets_id", "users_id", "role", F.col("alternative_email").alias("display_name")
    )
    return named.unionByName(no_account)


def ticket_children(tickets: DataFrame, tasks: DataFrame, satisfactions: DataFrame) -> DataFrame:
    """Per ticket: task count, logged seconds, distinct task authors and latest survey answer."""
    task_totals = tasks.groupBy("tickets_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum("actiontime").alias("action_seconds"),
        F.count_distinct(F.when(F.col("users_id") != 0, F.col("users_id"))).alias("task_authors"),
    )
    answer_order = F.struct(F.col("date_answered").isNotNull(), F.col("date_answered"), F.col("id"))
    surveys = satisfactions.groupBy("tickets_id").agg(
        F.max_by(F.col("satisfaction"), answer_order).alias("satisfaction")
    ).withColumn("surveyed", F.lit(True))
    base = tickets.select(F.col("id").alias("tickets_id"))
    joined = base.join(task_totals, "tickets_id", "left").join(surveys, "tickets_id", "left")
    return joined.select(
        "tickets_id",
        F.coalesce(F.col("tasks"), F.lit(0)).cast("long").alias("tasks"),
        F.coalesce(F.col("action_seconds"), F.lit(0)).cast("long").alias("action_seconds"),
        F.coalesce(F.col("task_authors"), F.lit(0)).cast("long").alias("task_authors"),
        F.coalesce(F.col("surveyed"), F.lit(False)).alias("surveyed"),
        F.col("satisfaction").cast("int").alias("satisfaction"),
    )


def level_target(levels: DataFrame, prefix: str, rules: TicketRules) -> DataFrame:
    unit = F.col("definition_time")
    return levels.filter(F.col("type") == 0).select(
        F.col("id").alias(f"_{prefix}_id"),
        F.col("name").alias(f"{prefix}_name"),
        F.col("number_time").cast("int").alias(f"{prefix}_number"),
        unit.alias(f"{prefix}_unit"),
        (F.col("number_time").cast("long") * exact_label(unit, rules.unit_seconds, None).cast("long")).alias(
            f"_{prefix}_seconds"
        ),
    )


def ticket_service_levels(tickets: DataFrame, slas: DataFrame, olas: DataFrame,
                          rules: TicketRules = TICKET_RULES) -> DataFrame:
    """Each ticket's time-to-resolve SLA and OLA targets (level type 0 only)."""
    sla = level_target(slas, "sla", rules)
    ola = level_target(olas, "ola", rules)
    base = tickets.select("id", "slas_id_ttr", "olas_id_ttr")
    joined = base.join(sla, (base["slas_id_ttr"] == sla["_sla_id"]) & (base["slas_id_ttr"] != 0), "left").join(
        ola, (base["olas_id_ttr"] == ola["_ola_id"]) & (base["olas_id_ttr"] != 0), "left"
    )
    return joined.select(
        "id", "sla_name", "sla_number", "sla_unit", "ola_name", "ola_number", "ola_unit",
        F.col("_sla_seconds").alias("target_seconds"),
    )
