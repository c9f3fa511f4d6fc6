"""An exact set-similarity join between a site's listings, based on their shared posts.

Comparing all pairs of a site's listings is too expensive, so this uses prefix filtering
(Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007): with each listing's posts
sorted by ascending frequency, two listings can meet the threshold only if their prefixes intersect.
Listings with identical post sets are deduplicated before the search and expanded afterwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from waymark.operators.joins import join_lookup
from waymark.operators.numbering import number_rows
from waymark.operators.visibility import ITEM_KEY
from waymark.storage.scratch import materialize

_LISTING_KEY = ["site_id", "listing"]
_PAIR_KEY = ["site_id", "small", "large"]

# Keeps floating-point error from shortening a prefix that is exactly long enough.
_EPSILON = 1e-9


def find_overlapping_pairs(
    links: DataFrame, min_overlap: float, min_posts: int
) -> DataFrame:
    """Return the listing pairs in `term_posts` with Jaccard similarity at least `min_overlap`."""
    if not 0 < min_overlap <= 1:
        raise ValueError("min_overlap must lie above 0 and be at most 1")
    members = materialize(
        links.selectExpr("site_id", "struct(taxonomy, term_id) AS listing", "post_id"),
        "members",
    )
    listings = _with_representative(members, min_posts)
    representatives = listings.where("listing = representative").select(_LISTING_KEY)
    deduped_members = join_lookup(
        members, representatives, _LISTING_KEY, ["post_id"], "left_semi"
    )
    similar = _find_similar_pairs(materialize(deduped_members, "members"), min_overlap)
    identical = listings.where("listing <> representative").selectExpr(
        "site_id",
        "representative AS small",
        "representative AS large",
        "size AS n_shared",
        "1D AS overlap",
    )

    pairs = materialize(similar.unionByName(identical.distinct()), "pairs")
    for side, alias in (("small", "one"), ("large", "other")):
        mapping = listings.selectExpr(
            "site_id", f"representative AS {side}", f"listing AS {alias}"
        )
        pairs = join_lookup(mapping, pairs, ["site_id", side], [alias])
    return pairs.where("small <> large OR one < other").selectExpr(
        "site_id",
        "least(one, other).taxonomy AS taxonomy_a",
        "least(one, other).term_id AS term_a",
        "greatest(one, other).taxonomy AS taxonomy_b",
        "greatest(one, other).term_id AS term_b",
        "n_shared",
        "overlap",
    )


def _with_representative(members: DataFrame, min_posts: int) -> DataFrame:
    """Return each listing with at least `min_posts` posts, with its `size` and `representative`.

    The representative is the minimum listing key among those with the same post set. Sets are
    compared by a 128-bit fingerprint, which supports partial aggregation before the shuffle.
    """
    fingerprint_key = ["site_id", "size", "print_low", "print_high"]
    fingerprints = materialize(
        members.groupBy(_LISTING_KEY)
        .agg(
            expr("count(*) AS size"),
            expr("bit_xor(xxhash64(1, post_id)) AS print_low"),
            expr("bit_xor(xxhash64(2, post_id)) AS print_high"),
        )
        .where(col("size") >= min_posts),
        "fingerprints",
    )
    representatives = fingerprints.groupBy(fingerprint_key).agg(
        expr("min(listing) AS representative"), expr("count(*) AS n_twins")
    )
    duplicate_groups = materialize(representatives.where("n_twins > 1"), "twins")
    return fingerprints.join(duplicate_groups, fingerprint_key, "left").selectExpr(
        *_LISTING_KEY, "size", "coalesce(representative, listing) AS representative"
    )


def _find_similar_pairs(members: DataFrame, min_overlap: float) -> DataFrame:
    """Return `n_shared` and `overlap` for each (`small`, `large`) pair that meets `min_overlap`."""
    post_counts = materialize(members.groupBy(ITEM_KEY).count(), "popularity")
    ranked = number_rows(
        members.join(post_counts, ITEM_KEY), _LISTING_KEY, ["count", "post_id"], "rank"
    )

    def select_prefix(side: str, min_shared_fraction: float) -> DataFrame:
        min_shared_sql = f"ceil(group_size * {min_shared_fraction * (1 - _EPSILON)}D)"
        return ranked.where(f"rank <= group_size - {min_shared_sql} + 1").selectExpr(
            *ITEM_KEY, f"listing AS {side}", f"group_size AS {side}_size"
        )

    candidates = (
        select_prefix("small", 2 * min_overlap / (1 + min_overlap))
        .join(select_prefix("large", min_overlap), ITEM_KEY)
        .where("small_size < large_size OR small_size = large_size AND small < large")
        .where(f"small_size / large_size >= {min_overlap}D")
        .select(*_PAIR_KEY, "small_size", "large_size")
        .distinct()
    )
    small_members = members.withColumnRenamed("listing", "small")
    large_members = members.withColumnRenamed("listing", "large")
    return (
        join_lookup(small_members, candidates, ["site_id", "small"], ["post_id"])
        .join(large_members, ["site_id", "large", "post_id"], "left_semi")
        .groupBy(*_PAIR_KEY, "small_size", "large_size")
        .agg(expr("count(*) AS n_shared"))
        .selectExpr("*", "n_shared / (small_size + large_size - n_shared) AS overlap")
        .where(col("overlap") >= min_overlap)
        .drop("small_size", "large_size")
    )
