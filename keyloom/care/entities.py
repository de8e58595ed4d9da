"""SQL views for looking up and joining clients and events by entity id."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keyloom.care.fields import ENTITY_ID, EVENT_DATE, EVENT_TYPE
from keyloom.care.storage import store_by_entity
from keyloom.operators.records import with_fields
from keyloom.plans.catalog import VIEW_NAMESPACE, Published, publish
from keyloom.plans.specs import FLAT_VIEW
from keyloom.session import map_concurrently
from keyloom.sources.files import resolve_output_folder
from keyloom.sources.staging import stage
from keyloom.sources.tables import CLIENTS, EVENT_FEED, EVENTS, DocumentSource


@dataclass(frozen=True)
class EntityViews:
    """``client_by_entity_view`` and ``event_by_entity_view``, backed by co-bucketed tables.

    ``WHERE entity_id = ...`` prunes either table to one bucket, and ``JOIN ... USING (entity_id)``
    needs no shuffle. ``hot_entities`` lists the skewed keys with too many events for one task.
    """

    clients: Published
    events: Published
    hot_entities: Sequence[str]

    @classmethod
    def publish(
        cls, spark: SparkSession, data_dir: str, folder: str, namespace: str
    ) -> EntityViews:
        """Overwrite both tables in ``folder``, bucketed by entity id, and publish their views."""

        def store_and_publish(source: DocumentSource) -> tuple[Published, list]:
            layout = store_by_entity(spark, data_dir, folder, source)
            documents = layout.documents(
                f"{source.view_stem}_by_entity", source.envelope
            )
            return (
                publish(documents, FLAT_VIEW, namespace=namespace)[0],
                layout.hot_values,
            )

        (clients, _), (events, hot_keys) = map_concurrently(
            spark, store_and_publish, [CLIENTS, EVENTS]
        )
        return cls(
            clients, events, [entity for entity in hot_keys if entity is not None]
        )

    def records(self, entities: DataFrame) -> DataFrame:
        """Return every client-event pair for the given distinct ``entity_id`` values.

        Columns from an unmatched side are null. Hot entities are joined separately: their few
        client rows are staged so that Spark knows their size and can broadcast them.
        """
        client_col = self.clients.view.cell
        event_col = self.events.view.cell
        clients = self.clients.rows().selectExpr(
            "entity_id",
            "id AS client_id",
            f"{client_col('firstName')} AS first_name",
            f"{client_col('birthdate')} AS birthdate",
        )
        events = self.events.rows().selectExpr(
            "entity_id",
            "id AS event_id",
            f"{event_col(EVENT_TYPE)} AS event_type",
            f"{event_col(EVENT_DATE)} AS event_date",
        )
        is_hot = col("entity_id").isin(list(self.hot_entities))
        entity_clients = entities.join(clients, "entity_id", "left")
        records = entity_clients.filter(~is_hot).join(
            events.filter(~is_hot), "entity_id", "left"
        )
        if self.hot_entities:
            hot_records = events.filter(is_hot).join(
                stage(entity_clients.filter(is_hot)), "entity_id"
            )
            records = records.unionByName(hot_records)
        id_columns = "entity_id", "client_id", "event_id"
        return records.select(
            *id_columns, "first_name", "birthdate", "event_type", "event_date"
        )


def query_entity_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = VIEW_NAMESPACE,
) -> DataFrame:
    """Publish the entity views and return client and event records for each entity in the feed."""
    views = EntityViews.publish(
        spark, data_dir, resolve_output_folder(spark, output_dir), namespace
    )
    feed = with_fields(EVENT_FEED.scan(spark, data_dir), "json", entity_id=ENTITY_ID)
    return views.records(feed.select("entity_id").dropna().distinct())
