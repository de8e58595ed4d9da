"""Infer nested, typed schemas from all documents of each document type."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

from keyloom.functions.parsing import parse, parse_structure
from keyloom.functions.quoting import identifier, literal
from keyloom.functions.trees import ANY_MEMBERS, MEMBER, TreeTraversal
from keyloom.functions.variants import Json
from keyloom.operators.unfold import explode_tree
from keyloom.plans.discovery import MAX_KEYS, collect_keys
from keyloom.plans.naming import ColumnNamer
from keyloom.sources.documents import DocType

# The key path to a value, where None denotes an array element.
PathSteps = tuple[str | None, ...]

_IS_INTEGER = (
    f"{MEMBER.cast('bigint')} = {MEMBER.cast('double')}"
    f" AND ({MEMBER.text()} NOT LIKE '%.%' OR schema_of_variant({MEMBER.root}) = 'DOUBLE')"
)
_NARROWEST_TYPE = (
    f"CASE {MEMBER.kind()} WHEN 'number' THEN if({_IS_INTEGER}, 'bigint', 'double')"
    f" ELSE {MEMBER.kind()} END"
)

# Emits every value with its path and narrowest type. Objects and arrays are themselves emitted
# through a NULL sentinel appended to their members.
_ALL_VALUES_WALK = TreeTraversal(
    carried={"steps": "array<string>", "narrowest": "string"},
    root="struct(array(), NULL, NULL)",
    members=f"array_append({ANY_MEMBERS}, NULL)",
    child=(
        "struct(if(_member IS NULL, _node.steps, array_append(_node.steps, _member.key)),"
        f" if(_member IS NULL, _node.narrowest, {_NARROWEST_TYPE}), _member.value)"
    ),
    usual_depth=3,
)

_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
# Matches numbers for which the literal alone determines whether the value is a bigint.
_SHORT_NUMBER = r"-?\d{1,18}+(?:\.\d{1,18}+)?+(?![\d.eE])"
_UP_TO_SCALAR = (
    rf'(?s)\G((?:[^-"\d]++|"{_REST_OF_STRING}\s*+:|(?!{_SHORT_NUMBER})[-+.\deE]++)*+)'
    rf'(?:("){_REST_OF_STRING}|-?\d++(?:\.0++(?!\d)|(\.)\d++)?)'
)
_UP_TO_FALSE = rf'(?s)\G((?:[^"f]++|"{_REST_OF_STRING})*+)false'


@dataclass
class Shape:
    """An inferred schema node: the narrowest types observed at one path, and its child nodes."""

    types: set[str] = field(default_factory=set)
    below: defaultdict[str | None, Shape] = field(
        default_factory=lambda: defaultdict(Shape)
    )

    def read(self, payload: str) -> str:
        """Return SQL that parses ``payload`` into nested columns with this schema."""
        by_key = parse(identifier(payload)).cast(self._spark_type(by_key=True))
        return f"CAST({by_key} AS {self._spark_type(by_key=False)})"

    def places(
        self, schema: DataType, pointer: str = "", names: PathSteps = ()
    ) -> Iterator[tuple]:
        """Yield the JSON Pointer, field names and data type of every descendant node."""
        children = []
        if isinstance(schema, StructType):
            children = [
                (key, f.name, f.dataType) for key, f in zip(self._keys(), schema)
            ]
        elif isinstance(schema, ArrayType) and None in self.below:
            children = [(None, None, schema.elementType)]
        for key, name, data_type in children:
            segment = "*" if key is None else key.replace("~", "~0").replace("/", "~1")
            location = f"{pointer}/{segment}", (*names, name)
            yield *location, data_type.simpleString().partition("<")[0]
            yield from self.below[key].places(data_type, *location)

    def _keys(self) -> list[str]:
        return sorted(self.below.keys() - {None})

    def _spark_type(self, by_key: bool) -> str:
        """Return the DDL type. Fields use raw keys if ``by_key``, else collision-free names."""
        types = self.types - {"null"}
        namer = ColumnNamer((), taken=[""])
        if types == {"object"} and self.below:
            fields = (
                f"{identifier(key if by_key else namer.assign(key))}:"
                f" {self.below[key]._spark_type(by_key)}"
                for key in self._keys()
            )
            return f"struct<{', '.join(fields)}>"
        if types == {"array"}:
            return f"array<{self.below.get(None, Shape())._spark_type(by_key)}>"
        if types in ({"boolean"}, {"bigint"}, {"double"}, {"bigint", "double"}):
            return max(types)
        return "string"


def infer_shapes(
    df: DataFrame, type_col: str, payload: str, max_keys: int = MAX_KEYS
) -> dict[DocType, Shape]:
    """Infer the schema of the well-formed objects in ``payload`` for each value of ``type_col``.

    A single scan reduces every document to its skeleton (see :func:`json_skeleton_sql`), and only
    the distinct skeletons are traversed.
    """
    column = identifier(payload)
    skeletons = df.selectExpr(
        identifier(type_col), f"{json_skeleton_sql(column)} AS {column}"
    ).distinct()
    # Skeletons compress so well that Spark would otherwise run the traversal in only a few tasks.
    skeletons = skeletons.repartition(df.sparkSession.sparkContext.defaultParallelism)
    values_df = all_values(
        skeletons, [type_col], parse_structure(column), with_root=True
    )
    shapes = defaultdict(lambda: Shape({"object"}))
    for doc_type, path, value_type in collect_keys(
        values_df.drop("value").distinct(), max_keys
    ):
        _below(shapes[doc_type], path).types.add(value_type or "object")
    return dict(shapes)


def json_skeleton_sql(text: str) -> str:
    """Return SQL that normalizes scalars in well-formed JSON, preserving keys and narrowest types.

    The placeholder values are ``"11"``, ``11``, ``1.1`` and ``true``. Long numbers and numbers with
    exponents are left unchanged.
    """
    normalized = (
        f"regexp_replace({text}, {literal(_UP_TO_SCALAR)}, {literal(r'$1$2\1$3\1$2')})"
    )
    return f"regexp_replace({normalized}, {literal(_UP_TO_FALSE)}, '$1true')"


def all_values(
    df: DataFrame, keep_cols: Sequence[str], document: Json, with_root: bool = False
) -> DataFrame:
    """Return a row per JSON node: its ``steps``, ``narrowest`` type and, for scalars, ``value``."""
    return explode_tree(df, keep_cols, document, _ALL_VALUES_WALK, with_root=with_root)


def _below(shape: Shape, path: Iterable[str | None]) -> Shape:
    for segment in path:
        shape = shape.below[segment]
    return shape
