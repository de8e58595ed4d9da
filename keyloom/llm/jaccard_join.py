"""An exact Jaccard self-join on word shingles, as a blocked sparse matrix product.

With a row per document and a column per shingle, the matrix times its transpose gives all pairwise
overlaps. For a similarity threshold ``t``, bounds derived from the set sizes prune nearly all of
that product without losing any matches:

1. A set of ``n`` shingles has no match if more than ``(1 - t) n`` of them are unique to it.
2. Equal-sized sets that differ only in their unique shingles are equivalent and share a row.
3. Matching sets overlap within the rarest ``(1 - t) n + 1`` shingles of each (prefix filter), and
   their sizes differ by at most a factor of ``t`` (length filter).

Rows with a common prefix are grouped into blocks of bounded size, and only block pairs that pass
the prefix and length filters are multiplied. Each product returns a match count and a spanning
tree edge per row, never the matching pairs.

Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from keyloom.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    flag_run_starts,
    segment_sums,
)
from keyloom.llm.sparse_product import find_connected_components, count_overlaps
from keyloom.llm.tasks import column, map_texts, pack_passthrough, unpack_passthrough
from keyloom.llm.words import Words, window_hashes
from keyloom.operators.graph import connected_components
from keyloom.operators.lookup import lookup_join
from keyloom.sources.staging import release, stage, stage_with_metrics

_PROBE_SCHEMA = "set_id long, size long, probes array<long>"
_PRODUCT_SCHEMA = "row long, reach long, root long"
_PRODUCTS_PER_TASK = 4
_MIN_BLOCK_ROWS = 32


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Shingles are ``shingle_words`` words long, with ASCII letters lowercased. A shorter text forms
    a single shingle. A null text, or one without words, has an empty set and matches nothing.
    Blocks are capped at roughly ``block_rows`` rows and ``block_entries`` shingles; these limits
    don't affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    block_rows: int = 2048
    block_entries: int = 2**20

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "A shingle has at least one word, and min_percent is from 1 to 100"
            )

    def components(
        self, documents: DataFrame, key_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``key_col``, ``n_shingles``, ``component_id`` and ``n_links`` for every row.

        ``component_id`` is the smallest key in the row's connected component, including its own,
        and is null only if all of those keys are null. ``n_links`` counts the other rows it
        matches directly. Duplicate rows and keys are treated as separate rows.

        Counting links requires every block product within a cluster of distinct texts, so the cost
        is quadratic in the cluster's block count. :meth:`deduplicate` skips the products of blocks
        that are already connected.
        """
        clustered = self._grouped(documents, key_col, text_col, count_links=True)
        return clustered.select(
            col("key").alias(key_col), "n_shingles", "component_id", "n_links"
        )

    def deduplicate(
        self, documents: DataFrame, key_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Keep the row with the smallest key (nulls last) in each connected component.

        Rows without words are all kept. Ties on both key and text are broken arbitrarily.
        """
        clustered = self._grouped(documents, key_col, text_col, count_links=False)
        duplicates = stage(
            clustered.filter("group_rows > 1 AND n_shingles > 0")
            .selectExpr("identity", "identity = first_identity AS is_first")
            .distinct()
        )
        rows = documents.select(
            pack_passthrough(documents.columns), _document_hash(key_col, text_col)
        )
        flagged = rows.join(duplicates.hint("shuffle_hash"), "identity", "left")
        # Deduplicate on a derived key: reusing the join key would prevent splitting a heavily
        # duplicated row across tasks.
        representatives = flagged.filter("is_first").selectExpr(
            "kept", "~identity AS copy_of"
        )
        deduplicated = representatives.dropDuplicates(["copy_of"]).select("kept")
        return unpack_passthrough(
            flagged.filter("is_first IS NULL").select("kept").union(deduplicated)
        )

    def _grouped(
        self, documents: DataFrame, key_col: str, text_col: str, count_links: bool
    ) -> DataFrame:
        texts = documents.select(
            column(key_col).alias("key"),
            _document_hash(key_col, text_col),
            column(text_col),
        )
        texts = texts.toDF("key", "identity", "text")
        probes = stage(
            map_texts(texts, "text", ["key", "identity"], self._probe, _PROBE_SCHEMA)
        )
        rows = stage(unpack_passthrough(probes.drop("probes")))
        sets = stage(
            rows.groupBy("set_id", "size").agg(
                count("*").alias("copies"),
                F.min(expr("struct(key IS NULL AS no_key, key, identity)")).alias(
                    "first"
                ),
            )
        )
        candidates = stage(self._suspects(probes, sets))
        release(probes)
        members = self._shared_shingles(texts, candidates)
        matrix = self._blocked(members)
        products = (
            self._all_products(matrix) if count_links else self._needed_products(matrix)
        )
        linked_sets = self._linked_sets(members, matrix, products)
        set_results = sets.join(linked_sets, "set_id", "left").selectExpr(
            "set_id",
            "coalesce(group_first, first) AS first",
            "coalesce(group_rows, copies) AS group_rows",
            "coalesce(n_links, copies - 1) AS n_links",
        )
        clustered = stage(
            lookup_join(rows, set_id=set_results).selectExpr(
                "key",
                "identity",
                "size AS n_shingles",
                "if(size = 0, key, first.key) AS component_id",
                "if(size = 0, 0, n_links) AS n_links",
                "first.identity AS first_identity",
                "group_rows",
            )
        )
        release(rows, sets, candidates, members, matrix, products)
        return clustered

    def _suspects(self, probes: DataFrame, sets: DataFrame) -> DataFrame:
        """Return candidate sets that pass the unique-shingle bound, using only their probes."""
        unique_counts = (
            probes.select("set_id", explode("probes").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("highest"))
            .filter("set_id = highest")
            .groupBy("set_id")
            .agg(count("*").alias("unshared"))
        )
        return sets.join(unique_counts, "set_id", "left").filter(
            f"size > 0 AND size - zeroifnull(unshared) >= {self._least_overlap}"
        )

    def _shared_shingles(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return each candidate's ``shared`` shingles, rarest first, and its matrix ``row``."""
        candidate_keys = candidates.select(
            "set_id", "copies", "first", "first.identity"
        )
        representatives = texts.join(
            candidate_keys.hint("shuffle_hash"), "identity"
        ).dropDuplicates(["set_id"])
        passthrough_cols = ["set_id", "copies", "first"]
        sets = stage(
            unpack_passthrough(
                map_texts(
                    representatives,
                    "text",
                    passthrough_cols,
                    self._shingle,
                    "shingles array<long>",
                )
            ).withColumn("size", size("shingles").cast("long"))
        )
        entries = sets.select("set_id", explode("shingles").alias("shingle"))
        frequencies = stage(entries.groupBy("shingle").count().filter("count > 1"))
        rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
        members = stage(
            lookup_join(entries, "inner", shingle=frequencies)
            .groupBy("set_id")
            .agg(rarest_first.alias("shared"))
            .join(sets.drop("shingles"), "set_id")
            .filter(f"size(shared) >= {self._least_overlap}")
            .withColumn("row", xxhash64("size", "shared"))
        )
        release(sets, frequencies)
        return members

    def _blocked(self, members: DataFrame) -> DataFrame:
        """Build the blocked matrix, ``(row, size, shared, weight, leader, part, block)``.

        A row's parent is the smallest row ID whose prefix overlaps its own, and its leader is its
        grandparent. Each leader's rows are hash-partitioned into blocks.
        """
        rows = stage(
            members.groupBy("row", "size").agg(
                first("shared").alias("shared"), F.sum("copies").alias("weight")
            )
        )
        prefixes = rows.select("row", "size", self._prefix_shingles())
        min_row_by_shingle = prefixes.groupBy("shingle").agg(
            F.min("row").alias("followed")
        )
        parents = stage(
            lookup_join(prefixes, shingle=min_row_by_shingle)
            .groupBy("row", "size")
            .agg(F.min("followed").alias("followed"))
        )
        leaders = parents.selectExpr("row AS followed", "followed AS leader")
        with_leaders, metrics = stage_with_metrics(
            lookup_join(parents, followed=leaders), rows=count("*")
        )
        block_counts = with_leaders.groupBy("leader").agg(
            self._parts(members.sparkSession, metrics["rows"])
        )
        assignments = lookup_join(with_leaders, leader=block_counts).selectExpr(
            "row", "leader", "pmod(row, parts) part"
        )
        matrix = stage(
            rows.join(assignments, "row").withColumn(
                "block", xxhash64("leader", "part")
            )
        )
        release(rows, parents, with_leaders)
        return matrix

    def _parts(self, spark: SparkSession, total_rows: int) -> Column:
        """Return the block count needed to cap block size and spread skewed leaders over tasks."""
        row_count = count("*")
        num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        blocks_for_size = greatest(
            row_count / self.block_rows, F.sum("size") / self.block_entries
        )
        target_products = (
            _PRODUCTS_PER_TASK * num_tasks * row_count / max(total_rows, 1)
        )
        blocks_for_skew = least(sqrt(2 * target_products), row_count / _MIN_BLOCK_ROWS)
        return ceil(greatest(blocks_for_size, blocks_for_skew)).alias("parts")

    def _all_products(self, matrix: DataFrame) -> DataFrame:
        postings = self._postings(matrix)
        block_pairs = self._meeting(
            postings, postings, "one.block < other.block OR one.rows > 1"
        )
        return self._multiplied(matrix, block_pairs)

    def _needed_products(self, matrix: DataFrame) -> DataFrame:
        """Compute enough block products to find components, avoiding all pairs in large clusters.

        Each block is first multiplied with itself and the previous block, which connects such a
        cluster. After that, only blocks with overlapping rows from different components remain.
        """
        adjacent_pairs = matrix.selectExpr(
            "block AS one",
            "explode(array(block, xxhash64(leader, greatest(part - 1, 0)))) AS other",
        )
        adjacent_products = self._multiplied(matrix, adjacent_pairs.distinct())
        single_component = expr(
            "if(min(component) = max(component), min(component), NULL) AS component"
        )
        postings = stage(
            self._postings(
                _with_components(matrix, adjacent_products), single_component
            )
        )
        largest_components = (
            postings.groupBy("shingle", "component")
            .agg(count("component").alias("blocks"))
            .groupBy("shingle")
            .agg(F.max(struct("blocks", "component"))["component"].alias("largest"))
        )
        with_largest = lookup_join(postings, shingle=largest_components)
        minority_postings = with_largest.filter("(component = largest) IS NOT TRUE")
        cross_component = (
            "one.block != other.block AND (one.component = other.component) IS NOT TRUE"
        )
        block_pairs = self._meeting(minority_postings, postings, cross_component)
        return adjacent_products.union(self._multiplied(matrix, block_pairs))

    def _postings(self, matrix: DataFrame, *aggregates: Column) -> DataFrame:
        return (
            matrix.select("*", self._prefix_shingles())
            .groupBy("shingle", "block")
            .agg(
                *aggregates,
                count("*").alias("rows"),
                F.min("size").alias("smallest"),
                F.max("size").alias("biggest"),
            )
        )

    def _meeting(self, left: DataFrame, right: DataFrame, condition: str) -> DataFrame:
        """Return block pairs that share a prefix shingle and pass the length filter."""
        return (
            left.alias("one")
            .join(right.alias("other"), "shingle")
            .filter(condition)
            .filter(f"100 * one.biggest >= {self.min_percent} * other.smallest")
            .filter(f"100 * other.biggest >= {self.min_percent} * one.smallest")
            .selectExpr(
                "least(one.block, other.block)", "greatest(one.block, other.block)"
            )
            .toDF("one", "other")
            .distinct()
        )

    def _multiplied(self, matrix: DataFrame, block_pairs: DataFrame) -> DataFrame:
        """Multiply each block pair, returning ``(row, reach, root)`` for rows with matches."""
        pair_members = block_pairs.selectExpr(
            "*", "explode(array_distinct(array(one, other))) AS block"
        )
        rows_by_pair = pair_members.join(
            matrix.drop("leader", "part"), "block"
        ).groupBy("one", "other")
        return stage(
            rows_by_pair.applyInArrow(
                lambda rows: self._multiply(rows), _PRODUCT_SCHEMA
            )
        )

    def _linked_sets(
        self, members: DataFrame, matrix: DataFrame, products: DataFrame
    ) -> DataFrame:
        """Return ``(set_id, n_links, group_first, group_rows)`` for sets that may have matches."""
        is_self_match = (
            f"100 * size(shared) >= {self.min_percent} * (2 * size - size(shared))"
        )
        rows = (
            _with_components(matrix, products)
            .join(
                products.groupBy("row").agg(F.sum("reach").alias("reach")),
                "row",
                "left",
            )
            .selectExpr(
                "row",
                "component",
                "reach",
                f"if({is_self_match}, weight, NULL) AS alike",
            )
            .filter("reach IS NOT NULL OR alike IS NOT NULL")
        )
        linked_sets = stage(lookup_join(members.drop("shared"), "inner", row=rows))
        component_stats = linked_sets.groupBy("component").agg(
            F.min("first").alias("group_first"), F.sum("copies").alias("group_rows")
        )
        return lookup_join(linked_sets, component=component_stats).selectExpr(
            "set_id",
            "zeroifnull(reach) + coalesce(alike, copies) - 1 AS n_links",
            "group_first",
            "group_rows",
        )

    @property
    def _least_overlap(self) -> str:
        return f"((size * {self.min_percent} + 99) DIV 100)"

    def _prefix_shingles(self) -> Column:
        """Explode the shared part of a prefix; unique shingles are the rarest and fill the rest."""
        prefix = expr(f"slice(shared, 1, size(shared) - {self._least_overlap} + 1)")
        return explode(prefix).alias("shingle")

    def _shingle(self, texts: pa.Array) -> Iterable:
        return [to_list_array(*build_shingle_sets(texts, self.shingle_words))]

    def _probe(self, texts: pa.Array) -> Iterable:
        """Return each set's hash, size and probes (its shingles at the low end of the hash range).

        The sample is large enough for a text without matches to exceed the unique-shingle bound.
        """
        shingles, offsets = build_shingle_sets(texts, self.shingle_words)
        sample_fraction = min(1.6 * (100 - self.min_percent) / 100, 1.0)
        is_probe = shingles.view(np.uint64) >> np.uint64(32) < sample_fraction * 2**32
        probes = to_list_array(
            shingles[is_probe], lengths_to_offsets(is_probe)[offsets]
        )
        return segment_sums(shingles, offsets), np.diff(offsets), probes

    def _multiply(self, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("row")
        left, right = (
            rows.filter(pc.equal(rows["block"], rows[block_col]))
            for block_col in ("one", "other")
        )
        (left_ids, left_sizes, left_weights), (
            right_ids,
            right_sizes,
            right_weights,
        ) = (
            [side[name].to_numpy() for name in ("row", "size", "weight")]
            for side in (left, right)
        )
        overlaps = count_overlaps(
            flatten_lists(left["shared"]), flatten_lists(right["shared"])
        )
        threshold = np.int64(self.min_percent)
        is_match = (100 + threshold) * overlaps >= threshold * left_sizes[
            :, None
        ] + threshold * right_sizes

        is_same_block = rows["one"][0] == rows["other"][0]
        if is_same_block:
            np.fill_diagonal(is_match, True)
        left_roots, right_roots = find_connected_components(is_match)
        results = [
            (
                left_ids,
                is_match @ right_weights - left_weights * is_same_block,
                left_roots,
            )
        ]
        if not is_same_block:
            results.append((right_ids, left_weights @ is_match, right_roots))
        row_ids, link_counts, roots = map(np.concatenate, zip(*results))
        has_links = link_counts > 0
        return pa.table(
            {
                "row": row_ids[has_links],
                "reach": link_counts[has_links],
                "root": left_ids[roots[has_links]],
            }
        )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes, and per-text offsets."""
    words = Words(pc.ascii_lower(texts))
    # Zero-pad each text so that one shorter than ``width`` still forms a single shingle.
    starts = lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(starts[-1], np.int64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = window_hashes(padded, width)[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = flag_run_starts(shingles, lengths_to_segment_ids(counts))
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def _document_hash(key_col: str, text_col: str) -> Column:
    return xxhash64(column(key_col), column(key_col).isNull(), column(text_col)).alias(
        "identity"
    )


def _with_components(matrix: DataFrame, products: DataFrame) -> DataFrame:
    edges = products.filter("row != root").selectExpr(
        "greatest(row, root) AS high", "least(row, root) AS low"
    )
    components = connected_components(edges.distinct()).selectExpr(
        "node AS row", "component"
    )
    return matrix.join(components, "row", "left").withColumn(
        "component", coalesce("component", "row")
    )
