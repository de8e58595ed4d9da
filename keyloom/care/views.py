"""Wide views over clients and events.

The views have different schemas, so the jobs that publish them return their contents in long
format: one row per non-null generated cell, and ``(0, null, null)`` for a view row that has none.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from keyloom.care.fields import (
    CONTACT_VISIT,
    ENTITY_ID,
    EVENT_DATE,
    FIELD_NAME,
    OBSERVATIONS,
    PHYSICAL_EXAM,
)
from keyloom.operators.frames import create_small_df
from keyloom.plans.catalog import (
    Published,
    ViewCatalog,
    union_view_cells,
    publish,
    summarize_views,
)
from keyloom.plans.dictionary import build_column_lists
from keyloom.plans.groups import Declared, KeyedArray, SubObject, TopLevel
from keyloom.plans.refresh import refresh_changed_views
from keyloom.plans.specs import FLAT_VIEW, ViewSpec, detailed_view
from keyloom.plans.views import View, plan_views
from keyloom.session import map_concurrently
from keyloom.sources.documents import DocumentTable
from keyloom.sources.tables import CLIENTS, EVENTS

CLIENT_DETAILED_VIEW = detailed_view("identifiers", "attributes")

OBSERVATION_COLUMNS = KeyedArray((OBSERVATIONS,), FIELD_NAME, prefix=OBSERVATIONS)
EVENT_TYPE_VIEWS = ViewSpec(
    "{table}_{type}_view", (TopLevel(), OBSERVATION_COLUMNS), per_type=True
)

# The visit detail fields to expose, with the column prefixes that analysts expect.
CONTACT_VISIT_VIEW = ViewSpec(
    "{table}_{type} detailed_view",
    (
        TopLevel(),
        Declared(("details",), ("Contact", "form_submission_ids")),
        SubObject(("details", "previous_contacts"), "prev_cntcts", in_string=True),
        SubObject(
            ("details", "attention_flag_facts"), "attention_f_facts", in_string=True
        ),
        KeyedArray(
            ("details", "open_test_tasks"), "key", "open_t_tasks", in_string=True
        ),
    ),
).for_type(CONTACT_VISIT)

CLIENT_VIEWS = (FLAT_VIEW, CLIENT_DETAILED_VIEW)
EVENT_VIEWS = (FLAT_VIEW, EVENT_TYPE_VIEWS, CONTACT_VISIT_VIEW)

# Many databases and BI tools truncate column names to this many bytes.
MAX_IDENTIFIER_BYTES = 63


@dataclass(frozen=True)
class CareViews:
    """The full set of views over a client table and an event table."""

    clients: DocumentTable
    events: DocumentTable
    namespace: str | None = None

    def plan(self) -> list[View]:
        """Build all view definitions, with one key discovery scan per table."""
        table_specs = [(self.clients, *CLIENT_VIEWS), (self.events, *EVENT_VIEWS)]
        planned = map_concurrently(
            self.events.spark, lambda args: plan_views(*args), table_specs
        )
        return list({view.name: view for views in planned for view in views}.values())

    def refresh(self) -> list[Published]:
        """Rebuild all views. Key discovery runs first, so if it fails no view is modified."""
        return ViewCatalog(self.events.spark, self.namespace).publish(self.plan())


def client_flat_view(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish ``client_view``, with one string column per top-level key, and return its cells."""
    [clients] = publish(
        CLIENTS.documents(spark, data_dir), FLAT_VIEW, namespace=namespace
    )
    return clients.cells(*CLIENTS.envelope)


def client_detailed_view(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish ``client_detailed_view``, flattening identifiers and attributes; return its cells."""
    clients = CLIENTS.documents(spark, data_dir)
    [published] = publish(clients, CLIENT_DETAILED_VIEW, namespace=namespace)
    return published.cells(*CLIENTS.envelope)


def publish_event_flat_view(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish ``event_view``, with the top-level keys of all event types, and return its cells."""
    [events] = publish(
        EVENTS.documents(spark, data_dir), FLAT_VIEW, namespace=namespace
    )
    return events.cells(*EVENTS.envelope)


def event_type_views(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish one view per event type, with observations as columns, and return their cells."""
    return _unpivot_event_type_views(EVENTS.by_type(spark, data_dir), namespace)


def publish_stored_event_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Store events by type in ``output_dir``, publish views over them, and return their cells.

    The views are named ``stored_event_<type>_view``. Subsequent runs ingest only new event files.
    """
    events = EVENTS.by_type(spark, data_dir, output_dir)
    return _unpivot_event_type_views(replace(events, name="stored_event"), namespace)


def publish_contact_visit_view(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish the contact visit view, parsing the JSON embedded in details; return its cells."""
    events = EVENTS.documents(spark, data_dir)
    [visits] = publish(events, CONTACT_VISIT_VIEW, namespace=namespace)
    return visits.cells("id")


def one_event_type_view(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish only the physical exam view and select the main findings from it."""
    events = EVENTS.documents(spark, data_dir)
    [exams] = publish(
        events, EVENT_TYPE_VIEWS.for_type(PHYSICAL_EXAM), namespace=namespace
    )
    findings = ["weight", "bp_systolic", "bp_diastolic", "pallor", "arm.circumference"]
    return exams.rows().selectExpr(
        *EVENTS.envelope,
        f"{exams.view.cell(ENTITY_ID)} AS entity_id",
        f"{exams.view.cell(EVENT_DATE)} AS event_date",
        *(
            f"{exams.view.cell(OBSERVATIONS, field, 'values')} AS {field.replace('.', '_')}"
            for field in findings
        ),
    )


def refresh_all_care_views(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Rebuild all client and event views and return the row and column counts of each."""
    clients = CLIENTS.documents(spark, data_dir)
    events = EVENTS.by_type(spark, data_dir)
    views = CareViews(clients, events, namespace)
    return summarize_views(spark, views.refresh()).select(
        "view_name", "row_count", "column_count"
    )


def build_view_column_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that each event type's view would have, without publishing anything.

    ``long_names`` counts the names that tools with a 63-byte identifier limit would truncate.
    """
    long_names = f"filter(columns, name -> octet_length(name) > {MAX_IDENTIFIER_BYTES})"
    return build_column_lists(
        EVENTS.documents(spark, data_dir), EVENT_TYPE_VIEWS
    ).selectExpr(
        "view_name",
        "array_join(columns, ', ') AS column_list",
        "size(columns) AS column_count",
        f"size({long_names}) AS long_names",
    )


def republish_event_views(
    events: DocumentTable,
    new_events: DataFrame,
    key_store: str,
    namespace: str | None = None,
) -> DataFrame:
    """Republish the per-type views for which ``new_events`` introduces new keys.

    Returns one row per event type: whether its view was ``created``, ``replaced`` or left
    ``unchanged``, its key counts before and after, and the added keys.
    """
    report = []
    for change in refresh_changed_views(
        events, EVENT_TYPE_VIEWS, new_events, key_store, namespace
    ):
        before = _count_event_keys(change.before) if change.before else Counter()
        after = _count_event_keys(change.after)
        added = sorted((after - before).elements())
        added_keys = ", ".join(added) if added else None
        report.append(
            (
                change.after.doc_type,
                change.action,
                before.total(),
                after.total(),
                added_keys,
            )
        )
    return create_small_df(
        events.spark,
        report,
        "event_type string, action string, keys_before int, keys_after int, added_keys string",
    )


def _unpivot_event_type_views(
    events: DocumentTable, namespace: str | None
) -> DataFrame:
    views = publish(events, EVENT_TYPE_VIEWS, namespace=namespace)
    return union_view_cells(events.spark, views, "event_type string", "id bigint")


def _count_event_keys(view: View) -> Counter[str]:
    """Count columns per key. Two observation columns can share a key if a name contains a dot."""
    return Counter(".".join(column.origin) for column in view.columns)
