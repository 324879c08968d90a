"""Near-duplicate document detection using exact Jaccard similarity over word shingles."""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_sort, struct, xxhash64

from oddbeat.errors import SettingError
from oddbeat.llm.columns import quoted_col
from oddbeat.llm.components import with_component
from oddbeat.llm.set_join import SetJoin, min_overlap
from oddbeat.llm.shingles import with_shingles
from oddbeat.llm.tables import broadcast_if_small, scratch_folder, stored
from oddbeat.llm.wide_join import join_wide
from oddbeat.operators.frames import aggregate

# Prefilter sample size, as a multiple of the most unshared shingles a set can have and still match.
_PREFILTER_MARGIN = 1.5


class SimilarityGraph(NamedTuple):
    """Similarity join result: each document's representative, and edges between representatives.

    ``members`` has ``doc_id``, ``n_shingles`` and ``representative_id``, the smallest id with the
    same shingle set. ``pairs`` has ``left_id``, ``right_id`` and ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_components(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``row_key`` for each document.

    Each document is represented by the distinct ``width``-word shingles of its full text; a shorter
    text forms a single shingle. Two documents match if their Jaccard similarity is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and ``row_key``
    is a hash of id and text. No matches are lost to sampling or caps. See :class:`SetJoin` for
    ``boundary``.

    Null texts and texts without words never match. Every row is treated as a document, even if its
    id is duplicated or null; ``component_id`` is null only if all ids in the component are null.
    Other columns are ignored. Empty input returns an empty result.
    """
    with scratch_folder(docs.sparkSession) as scratch:
        members, set_join = _prepare_set_join(
            docs, width, threshold, boundary, id_col, text_col, scratch
        )
        return _assign_component_ids(
            with_component(members, set_join.components(), "set_id"),
            "component",
            scratch,
        )


def build_jaccard_graph(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SimilarityGraph:
    """Build the full graph underlying :func:`jaccard_components`, with the same edge-case handling.

    Documents with identical shingle sets share a representative instead of being paired. Near
    duplicates are paired, so the output is quadratic in the size of their groups.
    """
    with scratch_folder(docs.sparkSession) as scratch:
        members, set_join = _prepare_set_join(
            docs, width, threshold, boundary, id_col, text_col, scratch
        )
        representatives = stored(
            aggregate(members, ["set_id"], first="min(doc_id)"), scratch
        )
        pairs = set_join.links()
        for join_key, side in (("a", "left"), ("b", "right")):
            pairs = pairs.join(
                broadcast_if_small(representatives.toDF(join_key, side)), join_key
            )
        ids = array_sort(array("left", "right"))
        assignments = _assign_component_ids(members, "set_id", scratch).drop("row_key")
        return SimilarityGraph(
            assignments.withColumnRenamed("component_id", "representative_id"),
            stored(
                pairs.select(
                    ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"
                )
            ),
        )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Texts without words are never near duplicates. Rows with the same id and text are deduplicated
    to one row. Distinct texts that tie for a group's smallest id are all kept.
    """
    components = jaccard_components(
        docs, width=width, threshold=threshold, id_col=id_col, text_col=text_col
    )
    join_keys = ["doc_id", "row_key"]
    key_stats = aggregate(
        components, join_keys, leads="any(doc_id <=> component_id)", copies="count(*)"
    )
    duplicate_keys = stored(key_stats.filter("NOT leads OR copies > 1").drop("copies"))
    rows = docs.select(*_identity(id_col, text_col), struct("*").alias("row"))
    deduped = join_wide(rows, duplicate_keys, join_keys, keep_unmatched=True).filter(
        "leads IS NULL"
    )
    if not (repeated_representatives := duplicate_keys.filter("leads")).isEmpty():
        deduped = deduped.union(
            join_wide(rows, repeated_representatives, join_keys).dropDuplicates(
                join_keys
            )
        )
    return deduped.select("row.*")


def _identity(id_col: str, text_col: str) -> tuple[Column, Column]:
    row_key = xxhash64(quoted_col(id_col), quoted_col(text_col))
    return quoted_col(id_col).alias("doc_id"), row_key.alias("row_key")


def _prepare_set_join(
    docs: DataFrame,
    width: int,
    threshold: float,
    boundary: int | None,
    id_col: str,
    text_col: str,
    scratch: str,
) -> tuple[DataFrame, SetJoin]:
    """Return each document's ``set_id`` and ``size``, and the similarity join of candidate sets."""
    if width < 1 or not 0 < threshold <= 1:
        raise SettingError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        *_identity(id_col, text_col), quoted_col(text_col).alias("text")
    )
    sampled_shingles = with_shingles(
        texts, "text", width, _PREFILTER_MARGIN * (1 - threshold)
    )
    members = stored(sampled_shingles.drop("text"), scratch)
    candidates = join_wide(
        texts,
        stored(_find_candidate_sets(members, exact_threshold), scratch),
        ["row_key"],
    )
    sets = with_shingles(candidates, "text", width).select("set_id", "size", "shingles")
    distinct_sets = stored(sets.dropDuplicates(["set_id"]), scratch)
    return members, SetJoin(distinct_sets, exact_threshold, scratch, boundary)


def _assign_component_ids(
    members: DataFrame, group_col: str, scratch: str
) -> DataFrame:
    groups = aggregate(
        members.filter("size > 0"), [group_col], first="min(doc_id)", n="count(*)"
    )
    joined = members.join(
        broadcast_if_small(stored(groups.filter("n > 1"), scratch)), group_col, "left"
    )
    component_id = "coalesce(first, doc_id) AS component_id"
    return stored(
        joined.selectExpr("doc_id", "size AS n_shingles", component_id, "row_key")
    )


def _find_candidate_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one document's ``row_key`` for each distinct shingle set that could match another.

    A set cannot match if too many of its shingles are unique to it. Counting those in a sample of
    the hash range gives a lower bound, so a small shuffle prunes most sets with no false negatives.
    """
    postings = members.selectExpr("set_id", "explode(shingles) AS shingle")
    set_id_ranges = aggregate(
        postings, ["shingle"], set_id="min(set_id)", last="max(set_id)"
    )
    unshared_counts = aggregate(
        set_id_ranges.filter("set_id = last"), ["set_id"], lone="count(*)"
    )
    sets = aggregate(members, ["set_id"], size="min(size)", row_key="min(row_key)")
    is_candidate = (
        f"size > 0 AND size - coalesce(lone, 0) >= {min_overlap('size', threshold)}"
    )
    return (
        sets.join(unshared_counts, "set_id", "left")
        .filter(is_candidate)
        .select("row_key")
    )
