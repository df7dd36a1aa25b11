"""Rules and constants of the support-desk reports, as frozen dataclasses.

Every value the reports depend on is a parameter with the default the desk
uses today, so a deployment can change a rule without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Local time of the desk: fixed UTC-5, no daylight saving.
UTC_OFFSET_SECONDS = 18000
SECONDS_PER_DAY = 86400


@dataclass(frozen=True)
class CallRules:
    """Rules for turning call detail records into the call reports."""

    # Seconds to subtract from an epoch to get local wall time.
    utc_offset_seconds: int = UTC_OFFSET_SECONDS
    # Durations whose whole-day part lies outside 0..max_days are invalid.
    max_days: int = 500
    # Numbers shorter than this are internal extensions, not outside parties.
    min_external_length: int = 7
    # Marker of the IVR ports in destDeviceName (case-sensitive substring).
    ivr_device_marker: str = "P_EDU"
    # Switchboard numbers added to the roster extensions.
    switchboard_numbers: tuple[str, ...] = ("30890", "30990", "20001")
    # Route class from finalCalledPartyNumberPartition: first substring match.
    route_rules: tuple[tuple[str, str], ...] = (
        ("PTT_CELL_HQ", "CEL"),
        ("PTT_LDN_HQ", "DDN"),
        ("PTT_LOCAL", "LOC"),
    )
    route_default: str = "NA"
    # A null partition is classed as mobile, as the desk's reports always did.
    route_null: str | None = "CEL"
    # Diversion labels by originalCalledPartyNumber (exact match).
    diversion_labels: tuple[tuple[str, str], ...] = (
        ("30990", "CENTRAL P_EDU"),
        ("20001", "CENTRAL 6155800"),
    )
    # Record type marking the type-declaration rows of each file.
    type_row_marker: str = "INTEGER"
    # Value of the constant IVR channel column.
    ivr_channel: str = "IVR"
    # When true, a zero origination epoch takes the disconnect epoch for the origination date and time;
    # the desk's reports never did, so epoch 0 shows as 1969-12-31 19:00:00 by default.
    origination_fallback: bool = False


@dataclass(frozen=True)
class TicketRules:
    """Rules for the ticket report."""

    # Ticket status code -> label.
    status_labels: tuple[tuple[int, str], ...] = (
        (1, "Nuevo"),
        (2, "En curso (asignada)"),
        (3, "En curso (planificado)"),
        (4, "Pendiente"),
        (5, "Resuelto"),
        (6, "Cerrado"),
    )
    # Category bucket: (level 1 or 2, upper-cased substring, bucket), first match wins.
    category_rules: tuple[tuple[int, str, str], ...] = (
        (1, "PERÚEDUCA", "PerúEduca"),
        (1, "CUENTAS WORKSPACE", "CUENTAS GOOGLE WORKSPACE"),
        (1, "OTROS MINISTERIO", "OTROS MINISTERIO"),
        (2, "TECNOLÓGICA", "TABLETAS"),
        (2, "PEDAGÓGICA", "APRENDO EN CASA"),
    )
    category_default: str = "SIN DEFINICION"
    # When true, category rules match ignoring case and accents (UNICODE_CI_AI collation),
    # so 'Perueduca' matches 'PERÚEDUCA'; by default matching is on exact upper-cased code points.
    accent_insensitive: bool = False
    # Link type of requesters in the ticket-user bridge.
    requester_link_type: int = 1
    # Separator of the requester list.
    list_separator: str = "$$##$$"
    # Role labels of the ticket-user bridge link types.
    role_labels: tuple[tuple[int, str], ...] = ((1, "requester"), (2, "assignee"), (3, "observer"))
    # Time units of service level targets, in seconds.
    unit_seconds: tuple[tuple[str, int], ...] = (("minute", 60), ("hour", 3600), ("day", 86400))

    @property
    def live_statuses(self) -> tuple[int, ...]:
        return tuple(code for code, _ in self.status_labels)

    @property
    def bucket_labels(self) -> tuple[str, ...]:
        seen: list[str] = []
        for _, _, bucket in self.category_rules:
            if bucket not in seen:
                seen.append(bucket)
        if self.category_default not in seen:
            seen.append(self.category_default)
        return tuple(seen)


CALL_RULES = CallRules()
TICKET_RULES = TicketRules()


# The 28 record columns of a raw call detail record, in file order.
CDR_RECORD_COLUMNS: tuple[str, ...] = (
    "cdrRecordType",
    "globalCallID_callManagerId",
    "globalCallID_callId",
    "origLegCallIdentifier",
    "dateTimeOrigination",
    "callingPartyNumber",
    "origCause_value",
    "destLegIdentifier",
    "originalCalledPartyNumber",
    "finalCalledPartyNumber",
    "destCause_value",
    "dateTimeConnect",
    "dateTimeDisconnect",
    "lastRedirectDn",
    "pkid",
    "originalCalledPartyNumberPartition",
    "callingPartyNumberPartition",
    "finalCalledPartyNumberPartition",
    "lastRedirectDnPartition",
    "duration",
    "origDeviceName",
    "destDeviceName",
    "comment",
    "huntPilotDN",
    "wasCallQueued",
    "totalWaitTimeInQueue",
    "originalCalledPartyPattern",
    "lastRedirectingPartyPattern",
)

# Columns of the enriched call layout, in order (pkid is appended after them).
ENRICHED_COLUMNS: tuple[str, ...] = (
    "origDeviceName",
    "destDeviceName",
    "callingPartyNumber",
    "dateTimeOrigination",
    "dateTimeConnect",
    "dateTimeDisconnect",
    "originalCalledPartyNumber",
    "lastRedirectDn",
    "originalCalledPartyPattern",
    "lastRedirectingPartyPattern",
    "finalCalledPartyNumber",
    "dateTimeOrigination_date",
    "dateTimeOrigination_hour",
    "dateTimeConnect_date",
    "dateTimeConnect_hour",
    "dateTimeDisconnect_date",
    "dateTimeDisconnect_hour",
    "Disconnect_Connect",
    "Disconnect_Connect_days",
    "Disconnect_Connect_time",
    "Disconnect_Connect_seconds",
    "Dur_timbrado",
    "Dur_timbrado_days",
    "Dur_timbrado_time",
    "Dur_timbrado_seconds",
    "originalCalledPartyNumberPartition",
    "callingPartyNumberPartition",
    "finalCalledPartyNumberPartition",
    "lastRedirectDnPartition",
    "duration",
)


@dataclass(frozen=True)
class Layout:
    """An ordered report layout: (source column, report label) pairs."""

    pairs: tuple[tuple[str, str], ...] = field(default_factory=tuple)

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(label for _, label in self.pairs)


# Report layouts: source column -> published label, in column order.
INBOUND_LAYOUT = Layout((
    ("dateTimeConnect_date", "Fecha"),
    ("dateTimeConnect_hour", "Hora"),
    ("extension", "Anexo"),
    ("agent_name", "Nombre Empleado"),
    ("callingPartyNumber", "Numero"),
    ("Disconnect_Connect_time", "Duracion Real"),
    ("Disconnect_Connect_seconds", "Duracion Llamada"),
    ("Global", "Global"),
    ("tipo_resp", "Tipo Resp Llamada"),
    ("Dur_timbrado_time", "Tiempo Timbrado"),
    ("Desv", "Desv de/Desv a"),
))
OUTBOUND_LAYOUT = Layout((
    ("dateTimeConnect_date", "Fecha"),
    ("dateTimeConnect_hour", "Hora"),
    ("extension", "Anexo"),
    ("agent_name", "Nombre Empleado"),
    ("finalCalledPartyNumber", "Numero"),
    ("Dur_timbrado_time", "Tiempo Timbrado"),
    ("tipo_resp", "Tipo Resp Llamada"),
    ("Disconnect_Connect_time", "Duracion Real"),
    ("Disconnect_Connect_seconds", "Duracion Llamada"),
    ("Global", "Global"),
))
IVR_LAYOUT = Layout((
    ("dateTimeConnect_date", "Fecha"),
    ("dateTimeConnect_hour", "Hora"),
    ("callingPartyNumber", "Num Origen"),
    ("Dur_timbrado_seconds", "DurTimbrado_seg"),
    ("Dur_timbrado_time", "DurTimbrado"),
    ("tipo_resp", "Tipo de Respuesta"),
    ("Disconnect_Connect_seconds", "DuracionLlamada_seg"),
    ("Disconnect_Connect_time", "DuracionLlamada"),
    ("Telf_DIED", "Telf.DIED"),
))

# Names of the three call reports when published together.
CALL_REPORT_NAMES = {"inbound": "LLAM ENTRANTES", "outbound": "LLAM SALIENTES", "ivr": "IVR"}
