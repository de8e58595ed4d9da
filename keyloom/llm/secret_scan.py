"""Scanning texts for secrets through a trigram inverted index, with built-in functions only.

Each rule's regular expression gives a Boolean query on trigrams. Intersecting their postings
yields the few documents in which the rule can match, and only there is the expression run. Rules
without such a query are run on every document.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    col,
    expr,
    flatten,
    length,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from keyloom.llm.spans import SPANS_SCHEMA, prefix_sums
from keyloom.llm.tasks import (
    PassthroughColumns,
    column,
    pack_passthrough,
    unpack_passthrough,
)
from keyloom.llm.trigram_queries import MATCH_ALL, TrigramQuery, build_trigram_query
from keyloom.sources.staging import stage


@dataclass(frozen=True)
class SecretRule:
    """A ``kind`` of secret: the leftmost, non-overlapping matches of ``pattern``.

    The pattern must not match the empty string. Matches in which ``confirm`` finds nothing are
    dropped, and what they cover is not searched again.
    """

    kind: str
    pattern: str
    confirm: str | None = None


_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"

BASE_RULES = (
    SecretRule(
        "assign", f"{_ASSIGNMENT}{_VALUE}+", confirm=f"^{_ASSIGNMENT}{_VALUE}{{8}}"
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
# The published formats of common keys and tokens.
RULES = (
    *BASE_RULES,
    SecretRule("private_key", "-----BEGIN (?:[A-Z]+ )?PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github", "gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{40,}"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", "AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", "[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]{3,}@"),
)

_CHUNK_BYTES = 1024


def build_trigram_index(
    documents: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The inverted index ``(trigram, document)``, to store for scans with rules not yet known.

    A trigram is three bytes of the lower-cased text, in hexadecimal, and a document is a hash of
    key and text. Rows are ordered by trigram within each file, so a scan skips most pages.
    """
    return (
        _explode_trigrams(documents, key, text)
        .distinct()
        .sortWithinPartitions("trigram")
    )


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
    keep: PassthroughColumns = ("doc_id",),
) -> DataFrame:
    """Every row's ``spans``, ordered by start and then as the rules are.

    ``postings`` is a stored :func:`trigram_postings` of the same documents. Without it, the
    postings of the rules' trigrams are made on the way. Null and empty texts have no spans. Keys
    may be null or repeated, and repeated rows give repeated results.
    """
    queries = {
        place: build_trigram_query(rule.pattern) for place, rule in enumerate(rules)
    }
    indexed = {place: query for place, query in queries.items() if query != MATCH_ALL}
    rows = documents.select(
        pack_passthrough(keep), _document_hash(key, text), column(text).alias("text")
    )
    if indexed:
        postings = (
            _explode_trigrams(documents, key, text) if postings is None else postings
        )
        rows = rows.join(stage(find_candidates(postings, indexed)), "document", "left")

    found = []
    for place, rule in enumerate(rules):
        may_match = array_contains("rules", place) if place in indexed else lit(True)
        found.append(
            when(may_match & col("text").rlike(rule.pattern), _match_rule(rule, place))
        )
    ordered = sort_array(flatten(array_compact(array(*found))))
    spans = transform(
        ordered, lambda span: struct(span["kind"], span["start"], span["end"])
    )
    return unpack_passthrough(
        rows.select(
            "kept", (spans if rules else array()).cast(SPANS_SCHEMA).alias("spans")
        )
    )


def find_candidates(
    postings: DataFrame, queries: Mapping[int, TrigramQuery]
) -> DataFrame:
    """``(document, rules)``: the numbers of the queries that a document satisfies, if any.

    All posting lists are intersected in one aggregation, as a bit per trigram and document. It
    is reduced before the shuffle and keyed by document, so frequent trigrams cause no skew.
    """
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    names = [trigram.encode().hex().upper() for trigram in trigrams]
    masks = [
        expr(f"bit_or(if(bit DIV 64 = {word}, shiftleft(1L, bit), 0L)) AS mask_{word}")
        for word in range(len(trigrams) // 64 + 1)
    ]

    def holds(query: TrigramQuery | str) -> Column:
        if isinstance(query, str):
            word, bit = divmod(trigrams.index(query), 64)
            return expr(f"getbit(mask_{word}, {bit}) = 1")
        return reduce(
            operator.and_ if query.needs_all else operator.or_, map(holds, query.terms)
        )

    satisfied = array(*(when(holds(query), place) for place, query in queries.items()))
    return (
        postings.filter(col("trigram").isin(names))
        .withColumn("bit", (array_position(lit(names), col("trigram")) - 1).cast("int"))
        .groupBy("document")
        .agg(*masks)
        .select("document", array_compact(satisfied).alias("rules"))
        .filter("size(rules) > 0")
    )


def _document_hash(key: str, text: str) -> Column:
    """Documents that share this hash share their postings, which only adds candidates."""
    return xxhash64(column(key), column(text)).alias("document")


def _explode_trigrams(documents: DataFrame, key: str, text: str) -> DataFrame:
    """A row per position of every text. Texts go by pieces, so that no long array is made."""
    starts = f"sequence(1, greatest(length(bytes) - 2, 1), {_CHUNK_BYTES})"
    pieces = f"transform({starts}, at -> substring(bytes, at, {_CHUNK_BYTES + 2}))"
    return (
        documents.select(
            _document_hash(key, text), lower(column(text)).cast("binary").alias("bytes")
        )
        .selectExpr("document", f"explode_outer({pieces}) AS piece")
        .selectExpr(
            "*", "explode_outer(sequence(1, greatest(length(piece) - 2, 1))) AS at"
        )
        .selectExpr("hex(substring(piece, at, 3)) AS trigram", "document")
    )


def _match_rule(rule: SecretRule, place: int) -> Column:
    """The rule's matches in ``text``. The lengths of matches and gaps add up to their offsets."""
    matches = regexp_extract_all("text", lit(rule.pattern), 0)
    steps = zip_with(
        split("text", rule.pattern),
        matches,
        lambda gap, match: length(gap) + length(match),
    )

    def span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - length(match),
            "place": place,
            "end": end,
            "kind": rule.kind,
        }
        confirmed = match.rlike(rule.confirm) if rule.confirm else match.isNotNull()
        return when(
            confirmed, struct(*(lit(v).alias(name) for name, v in fields.items()))
        )

    return array_compact(zip_with(matches, prefix_sums(steps), span))
