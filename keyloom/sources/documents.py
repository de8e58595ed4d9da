"""Table definitions for rows with fixed envelope columns and a JSON payload."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType

from keyloom.functions.parsing import may_contain_text
from keyloom.functions.quoting import identifier, literal
from keyloom.functions.variants import Json

DocType = str | int


@dataclass(frozen=True)
class ByColumn:
    """Document type discriminator based on a table column."""

    name: str

    def doc_type(self, document: Json) -> str:
        """Return a SQL expression for the document type."""
        return identifier(self.name)

    def scan_filter(self, payload: str, doc_type: DocType) -> str:
        """Return a SQL predicate that matches ``doc_type`` without parsing the payload."""
        return f"{identifier(self.name)} = {literal(doc_type)}"

    def document_filter(self, document: Json, doc_type: DocType) -> None:
        """Return ``None``, since :meth:`scan_filter` is already exact."""


@dataclass(frozen=True)
class ByField:
    """Document type discriminator based on a top-level JSON field."""

    name: str

    def doc_type(self, document: Json) -> str:
        """Return a SQL expression for the document type."""
        return document.child(self.name).text()

    def scan_filter(self, payload: str, doc_type: DocType) -> str:
        """Return a SQL prefilter for ``doc_type`` on the raw payload. May match other types too."""
        return may_contain_text(payload, str(doc_type))

    def document_filter(self, document: Json, doc_type: DocType) -> str:
        """Return a SQL predicate that matches ``doc_type`` exactly."""
        return f"{self.doc_type(document)} = {literal(doc_type)}"


@dataclass(frozen=True)
class DocumentTable:
    """A source table for view generation.

    Attributes:
        spark: The session in which the table is registered.
        name: The base name for generated views.
        relation: A ``FROM`` clause target: a table, a view or a parenthesized subquery.
        envelope: The columns that every view passes through, in order.
        payload: The column that holds the document as a JSON string.
        split: The document type discriminator, if the table contains multiple types.
        catch_up: A callback that refreshes ``relation`` to include writes from other sessions.
    """

    spark: SparkSession
    name: str
    relation: str
    envelope: Sequence[str]
    payload: str = "json"
    split: ByColumn | ByField | None = None
    catch_up: Callable[[], object] | None = field(default=None, compare=False)

    def __post_init__(self) -> None:
        if not self.envelope:
            raise ValueError(f"Table {self.name} needs at least one envelope column")

    @classmethod
    def from_frame(
        cls,
        df: DataFrame,
        name: str,
        envelope: Sequence[str],
        payload: str = "json",
        split: ByColumn | ByField | None = None,
    ) -> DocumentTable:
        """Create a document table from a DataFrame. Views over it are session-scoped.

        The payload may be a JSON string, a variant, a struct or a map.
        """
        if not isinstance(df.schema[payload].dataType, StringType):
            df = df.withColumn(payload, expr(f"to_json({identifier(payload)})"))
        relation = f"documents_{uuid.uuid4().hex}"
        df.createTempView(relation)
        return cls(df.sparkSession, name, relation, envelope, payload, split)

    def rows(self) -> DataFrame:
        """Return the table's raw rows."""
        return self.spark.sql(f"SELECT * FROM {self.relation}")
