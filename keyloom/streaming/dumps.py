"""Load event dumps: folders of JSON Lines files with the payload as a string field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from keyloom.care.fields import EVENT_TYPE
from keyloom.care.storage import REJECTION_REASON_SQL
from keyloom.functions.parsing import parse_structure
from keyloom.operators.digests import EXACT_JSON_OPTIONS, with_digest
from keyloom.sources.keyed_table import KeyedTable
from keyloom.sources.staging import held
from keyloom.sources.tables import EVENTS
from keyloom.streaming.runner import MicroBatch, run_batches

_LOADED_SCHEMA = f"digest binary, {EVENTS.schema}, copies bigint, outcome string"
_IS_ACCEPTED = "outcome IN ('ok', 'untyped')"
_OUTCOME = (
    "CASE WHEN is_broken THEN 'unreadable_line'"
    f" WHEN id IS NOT NULL AND {parse_structure('json').child(EVENT_TYPE).text()} IS NOT NULL"
    f" THEN 'ok' ELSE coalesce({REJECTION_REASON_SQL}, 'untyped') END"
)


def write_event_dump(events: DataFrame, dump_dir: str) -> None:
    """Append events to a dump folder."""
    events.write.mode("append").options(**EXACT_JSON_OPTIONS).json(dump_dir)


def load_event_dump(spark: SparkSession, dump_dir: str, folder: str) -> DataFrame:
    """Ingest new dump files and return all distinct rows loaded so far, with counts in ``copies``.

    Rows whose ``outcome`` is ``ok`` or ``untyped`` go to the ``dump_events`` table. The rest go
    to ``dump_quarantine``: ``no_id``, ``no_payload``, ``malformed``, ``not_object``, and
    ``unreadable_line`` for a line that doesn't match the schema (the raw line becomes the payload).
    """
    accepted, quarantine = (
        KeyedTable(spark, f"{folder}/{name}", "digest", ["copies"])
        for name in ("dump_events", "dump_quarantine")
    )
    routes = [(accepted, _IS_ACCEPTED), (quarantine, f"NOT {_IS_ACCEPTED}")]
    for table, _ in routes:
        if not table.exists():
            table.create(StructType.fromDDL(_LOADED_SCHEMA))

    def load_batch(batch: MicroBatch) -> None:
        with held(_deduplicate_with_counts(batch.rows)) as df:
            for table, predicate in routes:
                if not batch.is_in(table):
                    table.update(
                        _add_previous_copy_counts(df.filter(predicate), table),
                        batch.receipt,
                    )

    lines = spark.readStream.schema(f"{EVENTS.schema}, broken_line string").json(
        dump_dir, columnNameOfCorruptRecord="broken_line"
    )
    run_batches(lines, f"{folder}/dump_checkpoint", load_batch)
    return accepted.read().unionByName(quarantine.read()).drop("digest")


def _deduplicate_with_counts(lines: DataFrame) -> DataFrame:
    hashed_df = with_digest(
        lines.selectExpr(
            *EVENTS.envelope,
            "coalesce(broken_line, json) AS json",
            "broken_line IS NOT NULL AS is_broken",
        )
    )
    return (
        hashed_df.groupBy(*hashed_df.columns)
        .count()
        .selectExpr(
            "digest", *EVENTS.columns, "count AS copies", f"{_OUTCOME} AS outcome"
        )
    )


def _add_previous_copy_counts(df: DataFrame, table: KeyedTable) -> DataFrame:
    previous_counts = table.rows_for(df).selectExpr("digest", "copies AS earlier")
    return (
        df.join(previous_counts, "digest", "left")
        .withColumn("copies", expr("copies + coalesce(earlier, 0)"))
        .drop("earlier")
    )
