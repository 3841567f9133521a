"""Typed columns from the payloads of processed events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from ..functions import jsontext

EVENT_TYPES: tuple[str, ...] = (
    "user_signup", "user_login", "order_created", "order_updated", "payment_received", "payment_failed",
    "system_alert", "error_logged", "analytics_pageview",
)

#: Payload members that become columns, with their types.
MEMBERS: dict[str, str] = {
    "user_id": "string", "email": "string", "plan": "string", "ip": "string", "method": "string", "order_id": "string",
    "amount": "double", "items": "bigint", "status": "string", "payment_id": "string", "currency": "string",
    "error": "string", "severity": "string", "level": "string", "service": "string", "message": "string",
    "page": "string", "session_id": "string",
}

_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'


def _last(members: str, name: str) -> Column:
    """Value of the last member called ``name``."""
    return F.try_element_at(F.filter(members, lambda e: e["key"] == f"'{name}"), F.lit(-1))["value"]


def _typed(value: Column, kind: str) -> Column:
    """The member's value, or NULL if it is of another kind; strings start with an apostrophe here."""
    if kind == "string":
        return F.when(value.startswith("'"), F.substr(value, F.lit(2)))
    if kind == "bigint":
        return F.when(value.rlike(r"^-?[0-9]+\z"), value.try_cast("bigint"))
    number = F.when(value.rlike(r"^-?[0-9]"), value.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def typed_events(processed: DataFrame) -> DataFrame:
    """Events of the known types with their payload's members as columns, and the payload's text in ``data``.

    ``valid`` is false, and all these columns are NULL, if the payload is not a JSON
    object or a member is of another kind than its column. Missing and null members
    give NULL; of a repeated member the last one counts.
    """
    events = processed.filter(F.col("event_type").isin(*EVENT_TYPES)).select("msg_id", "event_type", "arrival_ts", "data")
    # an apostrophe at the start of every string tells "1" from 1 once both are texts of a map
    marked = F.regexp_replace("data", F.lit(_STRING), F.lit("\"'$1\""))
    events = jsontext.with_parsed_object(events, "data", "_object").withColumn("_marked", marked)
    events = events.withColumn("_members", F.map_entries(F.from_json("_marked", MapType(StringType(), StringType()))))
    events = events.withColumn("_last", F.struct(*(_last("_members", name).alias(name) for name in MEMBERS)))
    events = events.withColumn("_typed", F.struct(*(_typed(F.col(f"_last.{name}"), kind).alias(name) for name, kind in MEMBERS.items())))
    valid = F.col("_object").isNotNull()
    for name in MEMBERS:
        valid &= F.col(f"_last.{name}").isNull() | F.col(f"_typed.{name}").isNotNull()
    events = events.withColumn("valid", valid)
    return events.select("msg_id", "event_type", "arrival_ts", "valid", *(F.when(F.col("valid"), F.col(f"_typed.{name}")).alias(name) for name in MEMBERS), "data")
