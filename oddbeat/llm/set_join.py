"""A size-aware Jaccard set similarity join that returns similar pairs or connected components.

The method follows Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees"
(2018). With elements ordered by ascending frequency, similar sets share two elements of a short
prefix. *Small* sets are indexed by every two-element subset of that prefix, which produces many
short posting lists. *Large* sets are indexed by individual elements. The size boundary between the
two is chosen to minimise the estimated cost.

When computing components, a posting list is not expanded into all its pairs. A few *probes* are
compared with the other members, and the list is resolved once all its members are connected. A
large cluster of near-duplicates therefore costs only a few comparisons per member, and no edge
between components is missed.
"""

from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from oddbeat.llm.components import connected_components, with_component
from oddbeat.llm.tables import broadcast_if_small, stored
from oddbeat.operators.frames import aggregate, union_all

# Approximate cost of shuffling one posting, measured in comparisons within a posting list.
_ENTRY_COST = 32
# Longer lists are mostly near-duplicates, which probes resolve and subsets would not shorten.
_MAX_SCAN_LENGTH = 256
_FIRST_PROBES, _PROBE_GROWTH = 2, 32
_TILE_ELEMENTS = 2**22
# Lowest for the member with the fewest elements rarer than the list's key. Ties are broken by id.
_CENTRALITY = "shiftleft(size - reach, 32) + (set_id & 4294967295)"


class SetJoin:
    """Self-join of materialised ``sets`` with unique ``set_id``, ``size`` and sorted ``shingles``.

    Intermediate tables are written to ``scratch_dir``. ``boundary`` overrides the maximum size of a
    small set and never affects the result.
    """

    def __init__(
        self,
        sets: DataFrame,
        threshold: Fraction,
        scratch_dir: str,
        boundary: int | None = None,
    ):
        self._sets = sets
        self._threshold = threshold
        self._scratch = scratch_dir
        prefixes = self._prefixes()
        self.boundary = choose_size_boundary(prefixes) if boundary is None else boundary
        self._entries = self._list_entries(prefixes)

    def links(self) -> DataFrame:
        """Return each similar pair of set ids ``a`` and ``b`` once, with its ``similarity``."""
        singletons = self._entries.selectExpr(
            "*", "set_id AS component", "true AS is_probe"
        )
        return self._verified(self._candidates(self._stored(singletons)))

    def components(self) -> DataFrame:
        """Return the ``component`` of every ``node`` (a set id) that has at least one edge.

        Each iteration uses more probes per posting list, until no list has unchecked members.
        """
        postings = self._entries.selectExpr("*", "set_id AS component")
        edges, num_probes = [], _FIRST_PROBES
        while True:
            posting_lists = self._open_lists(postings)
            max_unmerged = posting_lists.select(F.max("outsiders")).first()[0] or 0
            if max_unmerged or not edges:
                members = self._with_probes(postings, posting_lists, num_probes)
                edges.append(self._verified(self._candidates(members)))
                components = connected_components(union_all(edges), self._scratch)
            if max_unmerged <= num_probes:
                return components
            pending = members.filter("NOT is_probe").select(*self._entries.columns)
            postings = with_component(pending, components, "set_id")
            num_probes = num_probes * _PROBE_GROWTH

    def _prefixes(self) -> DataFrame:
        """Return each set's count of ``shared`` elements and their ``prefix``, with frequencies.

        Elements unique to one set sort first, so they only shorten the prefix.
        """
        postings = self._sets.selectExpr(
            "set_id", "size", "explode(shingles) AS shingle"
        )
        counts = self._stored(postings.groupBy("shingle").count().filter("count > 1"))
        ordered = aggregate(
            postings.join(broadcast_if_small(counts), "shingle"),
            ["set_id", "size"],
            rarest="sort_array(collect_list(struct(count, shingle)))",
        )
        overlap_slack = f"size(rarest) - {min_overlap('size', self._threshold)}"
        prefix = f"slice(rarest, 1, {overlap_slack} + 2) AS prefix"
        eligible = ordered.filter(f"{overlap_slack} >= 0")
        return self._stored(
            eligible.selectExpr("set_id", "size", "size(rarest) AS shared", prefix)
        )

    def _list_entries(self, prefixes: DataFrame) -> DataFrame:
        """Return one row per set and posting list.

        ``reach`` is an upper bound on the overlap of sets that first co-occur in that list.
        """
        overlap = min_overlap("size", self._threshold)
        boundary = self.boundary
        singles = f"""transform(
            slice(prefix, 1, shared - {overlap} + 1),
            (one, at) -> (one.shingle AS key, shared - at AS reach))"""
        subsets = """flatten(transform(prefix, (second, at) -> transform(
            slice(prefix, 1, at),
            one -> (xxhash64(one.shingle, second.shingle) AS key, shared - at + 1 AS reach))))"""
        # A small set also needs single-element keys to match a large set, or if overlap 1 suffices.
        min_match_size = min_overlap(f"{boundary + 1}L", self._threshold)
        is_scanned = f"size >= {min_match_size} OR {overlap} < 2"
        postings_expr = f"""concat(
            if(size <= {boundary}, {subsets}, array()), if({is_scanned}, {singles}, array()))"""
        return prefixes.selectExpr("set_id", "size", f"inline({postings_expr})")

    def _open_lists(self, postings: DataFrame) -> DataFrame:
        """Return lists that have ``outsiders``: members not in the largest (``main``) component."""
        component_stats = aggregate(
            postings,
            ["key", "component"],
            members="count(*)",
            smallest="min(size)",
            central=f"min({_CENTRALITY})",
        )
        posting_lists = aggregate(
            component_stats,
            ["key"],
            outsiders="sum(members) - max(members)",
            main="max_by(component, shiftleft(members, 24) + (component & 16777215))",
            smallest="min(smallest)",
            central="min(central)",
        )
        return self._stored(posting_lists.filter("outsiders > 0"))

    def _with_probes(
        self, postings: DataFrame, posting_lists: DataFrame, num_probes: int
    ) -> DataFrame:
        """Return the members that could still match, with an ``is_probe`` flag.

        Probes are the most central member and a sample of those outside the largest component.
        """
        uniform_hash = (
            f"shiftrightunsigned(xxhash64(set_id, {num_probes}), 24) / {2**40}"
        )
        is_probe = f"""(component != main AND {uniform_hash} * outsiders < {num_probes})
            OR (outsiders > {num_probes} AND {_CENTRALITY} = central) AS is_probe"""
        can_match = self._may_link("reach", "size + smallest")
        members = postings.join(broadcast_if_small(posting_lists), "key").filter(
            can_match
        )
        return self._stored(members.selectExpr(*postings.columns, is_probe))

    def _candidates(self, members: DataFrame) -> DataFrame:
        """Return candidate pairs of a member ``a`` and a probe ``b``, pruned by overlap bounds."""
        probes = members.filter("is_probe").selectExpr(
            "key", "struct(set_id, size, reach, component) AS probe"
        )
        pairs = (
            members.join(broadcast_if_small(probes), "key")
            .filter(
                "component != probe.component AND (NOT is_probe OR set_id < probe.set_id)"
            )
            .filter(self._may_link("least(reach, probe.reach)", "size + probe.size"))
            .selectExpr(
                "set_id AS a", "probe.set_id AS b", "size + probe.size AS elements"
            )
        )
        return self._stored(pairs.distinct())

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the similarity threshold.

        Pairs are compared in tiles with a bounded element count, assigned by member id. This
        spreads a hot probe's pairs across all tiles, and shuffles each set once per tile that needs
        it rather than once per pair.
        """
        threshold = self._threshold
        spark = candidates.sparkSession
        num_elements = candidates.select(F.sum("elements")).first()[0] or 0
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        tile = f"pmod(a, {max(num_elements // _TILE_ELEMENTS, 4 * num_partitions)}) AS tile"
        endpoints = candidates.selectExpr(tile, "explode(array(a, b)) AS set_id")
        tiles_by_set = aggregate(endpoints, ["set_id"], tiles="collect_set(tile)")
        replicas = self._sets.join(tiles_by_set, "set_id").selectExpr(
            "explode(tiles) AS tile", "set_id", "shingles"
        )

        def verify_pairs(pairs: pa.Table, tile_sets: pa.Table) -> pa.Table:
            arrays = tile_sets["shingles"].to_numpy()
            sets = dict(zip(tile_sets["set_id"].to_pylist(), arrays, strict=True))
            ids = zip(pairs["a"].to_pylist(), pairs["b"].to_pylist(), strict=True)
            overlap = np.array(
                [_intersection_size(sets[a], sets[b]) for a, b in ids], np.int64
            )
            union = pairs["elements"].to_numpy() - overlap
            scored = pairs.select(["a", "b"]).append_column(
                "similarity", [overlap / union]
            )
            return scored.filter(
                threshold.denominator * overlap >= threshold.numerator * union
            )

        tiles = (
            candidates.selectExpr(tile, "*")
            .groupBy("tile")
            .cogroup(replicas.groupBy("tile"))
        )
        return self._stored(
            tiles.applyInArrow(verify_pairs, "a long, b long, similarity double")
        )

    def _may_link(self, overlap: str, size_sum: str) -> str:
        numerator, denominator = self._threshold.as_integer_ratio()
        return f"{numerator + denominator}L * {overlap} >= {numerator}L * ({size_sum})"

    def _stored(self, df: DataFrame) -> DataFrame:
        return stored(df, self._scratch)


def min_overlap(size: str, threshold: Fraction) -> str:
    """Return SQL for the minimum overlap that a set of this size needs to meet ``threshold``."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"(({size} * {numerator} + {denominator - 1}) div {denominator})"


def choose_size_boundary(prefixes: DataFrame) -> int:
    """Return the set size up to which subset indexing costs less overall than scanning lists."""
    subset_cost = f"{_ENTRY_COST / 2}d * size(prefix) * (size(prefix) - 1)"
    scan_cost = f"""aggregate(slice(prefix, 1, size(prefix) - 1), 0d,
        (cost, one) -> cost + {_ENTRY_COST} + least(one.count, {_MAX_SCAN_LENGTH}))"""
    binned = prefixes.withColumn("size_class", expr("floor(4 * log2(size))"))
    costs = aggregate(
        binned,
        ["size_class"],
        size="max(size)",
        extra=f"sum({subset_cost} - {scan_cost})",
    )
    by_size = sorted(costs.collect())
    cumulative_costs = accumulate(row.extra for row in by_size)
    return min(
        [(0, 0), *zip(cumulative_costs, (row.size for row in by_size), strict=True)]
    )[1]


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
