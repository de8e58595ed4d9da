"""Keyloom turns large tables of JSON documents into wide, queryable tables with Spark."""

from keyloom.operators.records import Field, with_fields
from keyloom.plans.catalog import Published, ViewCatalog, publish
from keyloom.plans.dictionary import column_dictionary
from keyloom.plans.discovery import TooManyKeys, discover
from keyloom.plans.flatten import flatten, flatten_by_type
from keyloom.plans.groups import (
    Declared,
    KeyedArray,
    LeafObject,
    Leaves,
    Overflow,
    SubObject,
    TopLevel,
    WholeDocument,
)
from keyloom.plans.refresh import refresh_changed_views
from keyloom.plans.specs import FLAT_VIEW, ViewSpec, detailed_view
from keyloom.plans.views import View, plan_views
from keyloom.session import build_session
from keyloom.sources.documents import ByColumn, ByField, DocumentTable

__all__ = [
    "FLAT_VIEW",
    "ByColumn",
    "ByField",
    "Declared",
    "DocumentTable",
    "Field",
    "KeyedArray",
    "LeafObject",
    "Leaves",
    "Overflow",
    "Published",
    "SubObject",
    "TooManyKeys",
    "TopLevel",
    "View",
    "ViewCatalog",
    "ViewSpec",
    "WholeDocument",
    "build_session",
    "column_dictionary",
    "detailed_view",
    "discover",
    "flatten",
    "flatten_by_type",
    "plan_views",
    "publish",
    "refresh_changed_views",
    "with_fields",
]
