"""Map JSON keys to column names. Collision checks are case-insensitive to match Spark."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, regexp_replace, sort_array, struct

from keyloom.functions.quoting import literal

# Prefix for keys that collide with an envelope column.
COLLISION_PREFIX = "json."

# Grouped keys ("group/question") longer than this are truncated in the middle.
MAX_GROUPED_KEY_LENGTH = 59
KEY_HEAD_LENGTH = 9
KEY_TAIL_LENGTH = 49


class ColumnNamer:
    """Assigns unique column names that do not collide with the envelope columns.

    ``taken`` lists previously assigned names, e.g. when adding columns to an existing table.
    """

    def __init__(
        self, envelope: Iterable[str], taken: Iterable[str] = (), shorten: bool = False
    ):
        self._envelope = set(map(fold_case, envelope))
        self._taken = self._envelope | set(map(fold_case, taken))
        self._shorten = shorten

    def assign(self, requested_name: str) -> str:
        """Reserve and return a unique name, suffixing duplicates with ``~2``, ``~3``, and so on."""
        short_name = shorten_key(requested_name) if self._shorten else requested_name
        base = (
            COLLISION_PREFIX + short_name
            if fold_case(short_name) in self._envelope
            else short_name
        )
        name, suffix = base, 1
        while fold_case(name) in self._taken:
            suffix += 1
            name = f"{base}~{suffix}"
        self._taken.add(fold_case(name))
        return name


def with_column_names(
    df: DataFrame, envelope: Iterable[str], shorten: bool
) -> DataFrame:
    """Apply the :class:`ColumnNamer` rules per view to ``(view_name, wanted_name, turn)`` rows.

    Adds ``column_name``, assigned in ``turn`` order, and the ``shortened``, ``prefixed`` and
    ``suffixed`` flags. Names can only collide if they match ignoring case and numeric suffixes, so
    each such group is resolved independently.
    """
    is_long = (
        f"contains(wanted_name, '/') AND length(wanted_name) > {MAX_GROUPED_KEY_LENGTH}"
    )
    truncated = f"concat(left(wanted_name, {KEY_HEAD_LENGTH}), '~', right(wanted_name, {KEY_TAIL_LENGTH}))"
    reserved = f"array({', '.join(literal(fold_case(name)) for name in envelope)})"
    base_names_df = (
        df.selectExpr(
            "*", f"if({shorten} AND {is_long}, {truncated}, wanted_name) AS short"
        )
        .selectExpr(
            "*", f"array_contains({reserved}, {_fold_case_sql('short')}) AS prefixed"
        )
        .selectExpr(
            "*", f"concat(if(prefixed, '{COLLISION_PREFIX}', ''), short) AS stem"
        )
        .selectExpr("*", f"{_fold_case_sql('stem')} AS folded")
    )
    taken = f"concat({reserved}, zip_with(family.folded, given, (stem, end) -> concat(stem, end)))"
    suffixes = (
        f"transform(sequence(1, size({taken})), n -> if(n = 1, '', concat('~', n)))"
    )
    next_suffix = f"filter({suffixes}, end -> array_position({taken}, concat(next.folded, end)) = 0)[0]"
    empty_array = "CAST(array() AS array<string>)"
    assigned = f"aggregate(family, {empty_array}, (given, next) -> array_append(given, {next_suffix}))"
    name_struct = struct("turn", "wanted_name", "short", "prefixed", "stem", "folded")
    return (
        base_names_df.groupBy("view_name", regexp_replace("folded", r"(~\d+)+\z", ""))
        .agg(sort_array(collect_list(name_struct)).alias("family"))
        .selectExpr(
            "view_name", f"inline(arrays_zip(family, {assigned})) AS (member, suffix)"
        )
        .selectExpr(
            "view_name",
            "member.turn",
            "member.wanted_name",
            "concat(member.stem, suffix) AS column_name",
            "member.short != member.wanted_name AS shortened",
            "member.prefixed",
            "suffix != '' AS suffixed",
        )
    )


def shorten_key(key: str) -> str:
    """Replace the middle of a long grouped key with ``~``. Other keys are returned unchanged."""
    if "/" in key and len(key) > MAX_GROUPED_KEY_LENGTH:
        return f"{key[:KEY_HEAD_LENGTH]}~{key[-KEY_TAIL_LENGTH:]}"
    return key


def fold_case(name: str) -> str:
    """Normalize case per character to match Spark's case-insensitive name comparison."""
    return "".join(
        char.upper().lower()[0] if len(char.upper()) == 1 else char.lower()
        for char in name
    )


def _fold_case_sql(name: str) -> str:
    """Return the SQL equivalent of :func:`fold_case`."""
    # The inner `left` prevents Spark from optimizing lower(upper(x)) to lower(x).
    round_trip = "left(lower(left(upper(letter), 1)), 1)"
    folded_char = f"if(length(upper(letter)) = 1, {round_trip}, lower(letter))"
    folded_name = (
        f"array_join(transform(split({name}, ''), letter -> {folded_char}), '')"
    )
    return f"if(length({name}) = octet_length({name}), lower({name}), {folded_name})"
