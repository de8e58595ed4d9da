"""Specifications of the views to generate over a table, declared before key discovery."""

from __future__ import annotations

from dataclasses import dataclass, replace

from keyloom.plans.groups import ColumnGroup, SubObject, TopLevel
from keyloom.sources.documents import DocType


@dataclass(frozen=True)
class ViewSpec:
    """Specifies one view over a whole table, or one view per document type.

    Attributes:
        name: The view name template, which may use ``{table}``, ``{split}`` and ``{type}``.
        groups: The column groups that follow the envelope columns.
        per_type: Whether to create one view per type. Rows with a null type are then excluded.
        only: The only type to create a view for, even if it has no rows.
        needs_payload: Whether to skip types whose payloads are all null.
        short_names: Whether to shorten long grouped keys and sort columns by final name.
    """

    name: str
    groups: tuple[ColumnGroup, ...]
    per_type: bool = False
    only: DocType | None = None
    needs_payload: bool = False
    short_names: bool = False

    def __post_init__(self) -> None:
        if self.only is not None and not self.per_type:
            raise ValueError("A view of only one type is a view per type; use for_type")

    def for_type(self, doc_type: DocType | None) -> ViewSpec:
        """Return a per-type copy of this spec for ``doc_type``, or for every type if it is None."""
        return replace(self, per_type=True, only=doc_type)


FLAT_VIEW = ViewSpec("{table}_view", (TopLevel(),))


def detailed_view(*sub_objects: str) -> ViewSpec:
    """Return a flat view spec that also flattens the named top-level objects, in the order given."""
    nested_groups = (
        SubObject((name,), prefix=name) for name in dict.fromkeys(sub_objects)
    )
    return ViewSpec("{table}_detailed_view", (TopLevel(), *nested_groups))
