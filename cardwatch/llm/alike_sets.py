"""Groups of alike sets, such as the shingles of near copies, without comparing all pairs of a crowded bucket.

Sets that share a bucket are candidates. Each is compared with one set of its bucket, the
pivot. If two sets are alike and one of them isn't like the pivot, they differ from the pivot
in some of the same tokens: the more they differ, the more of them. So only sets that share
one of their rarest differences are compared further, and these are few even among
thousands of near copies.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.storage import stored
from cardwatch.operators.components import connected_components

#: Differences up to this number travel with a candidate, so that most pairs are decided when they meet.
CARRIED = 128


def rare_tokens(sets: DataFrame, owner: Sequence[str]) -> DataFrame:
    """(owner, token): those of the ``keep`` rarest tokens of each set that another set has too, given (owner, tokens, keep).

    Two sets of which each must have a token in common with the other's ``keep`` rarest, meet in one of these tokens.
    """
    each = sets.select(*owner, F.explode("tokens").alias("token"))
    counts = each.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    common = each.join(counts, "token").groupBy(*owner).agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("common"))
    common = common.join(sets.select(*owner, "keep", F.size("tokens").alias("size")), [*owner])
    # Tokens that no other set has are the rarest, and are left out.
    left = F.col("keep") - F.col("size") + F.size("common")
    return common.where(left > 0).select(*owner, F.explode(F.slice("common", F.lit(1), left.cast("int"))["token"]).alias("token"))


def _alike(sizes: Column, differences: Column, percent: int) -> Column:
    """Whether sets with together ``sizes`` tokens and so many ``differences`` have a Jaccard similarity of ``percent`` or more."""
    return (100 - percent) * sizes >= (100 + percent) * differences


def _differences(x: str, y: str) -> Column:
    return F.concat(F.array_except(x, y), F.array_except(y, x))


def stars_of(members: DataFrame) -> DataFrame:
    """(pivot, id, together): the member that meets most others is a bucket's pivot; ``together`` counts a pivot's partners."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    placed = members.join(sizes, "bucket")
    ranked = stored(placed.join(placed.groupBy("id").agg(F.sum("n").alias("met")), "id").select("bucket", "id", "met"), "buckets")
    pivots = ranked.groupBy("bucket").agg(F.max(F.struct("met", "id"))["id"].alias("pivot"))
    stars = stored(ranked.join(pivots, "bucket").where("id <> pivot").select("pivot", "id").distinct(), "stars")
    return stars.join(stars.groupBy("pivot").agg(F.count("*").alias("together")), "pivot")


def group_alike(members: DataFrame, load: Callable[[DataFrame], DataFrame], *, percent: int) -> DataFrame:
    """(id, root) of sets alike to another one or connected with it; ``root`` is the smallest id of the group.

    ``members`` (bucket, id) has no row twice. ``load`` takes ids (id) and returns their
    sets (id, tokens). Sets that share no bucket aren't compared.
    """
    stars = stars_of(members)
    ids = stars.select("id").unionByName(stars.select(F.col("pivot").alias("id"))).distinct()
    sets = stored(load(ids), "sets")
    pivots = sets.select(F.col("id").alias("pivot"), F.col("tokens").alias("other"))
    share = (100 - percent) / (100 + percent)
    met = stars.join(sets, "id").join(pivots, "pivot").withColumns(
        {"differ": _differences("tokens", "other"), "size": F.size("tokens"), "pivot_size": F.size("other")}
    )
    linked = _alike(F.col("size") + F.col("pivot_size"), F.size("differ"), percent)
    # So many differences at least does a partner have in common with this set, if they are alike and not both like the pivot.
    reach = F.when(linked, F.col("pivot_size")).otherwise(-F.col("pivot_size"))
    least = F.greatest(F.lit(1), F.ceil((F.size("differ") + share * (reach - F.col("size"))) / 2 - 1e-6))
    compared = stored(
        met.select("pivot", "id", "size", linked.alias("linked"), (F.size("differ") - least + 1).alias("keep"), F.when(F.col("together") > 1, F.col("differ")).alias("tokens")),
        "compared",
    )
    links = compared.where("linked").select(F.col("id").alias("a"), F.col("pivot").alias("b"))
    groups = stored(connected_components(links), "groups")

    undecided = compared.groupBy("pivot").agg(F.bool_and("linked").alias("done"), F.count("*").alias("n")).where("n > 1 and not done")
    further = compared.join(undecided.select("pivot"), "pivot").join(groups, "id", "left").withColumns(
        {"root": F.coalesce("root", "id"), "tokens": F.transform("tokens", lambda t: F.xxhash64("pivot", t))}
    )
    further = stored(further, "compared")
    carried = F.when(F.size("tokens") <= CARRIED, F.col("tokens")).alias("tokens")
    known = further.select("pivot", "id", "size", "linked", "root", F.size("tokens").alias("apart"), carried)
    keys = stored(rare_tokens(further, ["pivot", "id"]).join(known, ["pivot", "id"]), "differences")

    left = keys.where("not linked").select("token", *[F.col(c).alias(f"a_{c}") for c in ("id", "size", "root", "apart", "tokens")])
    right = keys.select("token", *[F.col(c).alias(f"b_{c}") for c in ("id", "size", "root", "apart", "tokens", "linked")])
    both = F.col("a_size") + F.col("b_size")
    apart = F.col("a_apart") + F.col("b_apart") - 2 * F.size(F.array_intersect("a_tokens", "b_tokens"))
    possible = F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * percent
    known_apart = F.col("a_tokens").isNotNull() & F.col("b_tokens").isNotNull() & ~_alike(both, apart, percent)
    pairs = left.join(right, "token").where("a_root <> b_root and (b_linked or a_id < b_id)").where(possible).where(~known_apart)
    pairs = pairs.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")).distinct()
    x = sets.select(F.col("id").alias("a"), F.col("tokens").alias("x"))
    y = sets.select(F.col("id").alias("b"), F.col("tokens").alias("y"))
    more = pairs.join(x, "a").join(y, "b").where(_alike(F.size("x") + F.size("y"), F.size(_differences("x", "y")), percent))
    return connected_components(more.select("a", "b").unionByName(groups.select(F.col("id").alias("a"), F.col("root").alias("b"))))
