"""Field names and event types used in the care app's JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keyloom.operators.records import Field, filter_by_field

EVENT_TYPE = "eventType"
ENTITY_ID = "baseEntityId"
EVENT_DATE = "eventDate"
SUBMISSION_ID = "formSubmissionId"

# An event's observations array, and the attribute that holds each observation's field name.
OBSERVATIONS = "obs"
FIELD_NAME = "formSubmissionField"

CONTACT_VISIT = "Contact Visit"
PHYSICAL_EXAM = "Physical Exam"


def observations_field(*attributes: str) -> Field:
    """Build the observations array field with the field name and ``attribute: type`` pairs."""
    fields = ", ".join([f"{FIELD_NAME}: string", *attributes])
    return Field(OBSERVATIONS, f"array<struct<{fields}>>")


def select_events_by_type(
    events: DataFrame, event_type: str, /, **fields: str | Field
) -> DataFrame:
    """Filter events by type and extract each of ``fields`` as a column."""
    return filter_by_field(events, "json", EVENT_TYPE, event_type, **fields)
