"""A hash tree over a table, with a proof for every row that it is part of the tree.

Rows become leaves, ordered within groups such as languages.  Every eight
neighbouring digests are hashed into one of the next level until a group has a
single digest, its subroot; the subroots are hashed likewise into one root.

A proof lists, level by level, the digests left and right of the way from a
leaf to the root.  Ways are found by pointer jumping: every node first knows
the step to its parent; each self-join then appends the steps of the ancestor
that a node points to and points to that one's ancestor, so the distance
doubles and a tree of height h needs about log2(h) joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.numbering import consecutive_ids
from reelhouse.session import ensure_checkpoint_dir

WIDTH = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FEW_GROUPS = 10_000  # up to so many groups, their one-row-each tables are broadcast

STEPS = "array<struct<before:string,after:string>>"
NODE = ["tree", "level", "place"]


def row_digest(*fields: Column) -> Column:
    """SHA-256 over the fields, each as its number of UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256
    )


def folded(leaf: Column, steps: Column) -> Column:
    """The root that ``leaf`` leads to when it is hashed with the digests of a proof."""
    return F.aggregate(steps, leaf, lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))


def proof_digest(steps: Column) -> Column:
    """SHA-256 over all digests of a proof, in its order."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _with_groups(rows: DataFrame, groups: DataFrame, n_groups: int, on) -> DataFrame:
    return rows.join(F.broadcast(groups) if n_groups <= FEW_GROUPS else groups, on)


def _runs(nodes: DataFrame, *carried: str) -> DataFrame:
    """Every ``WIDTH`` neighbouring nodes of a tree as one node of the next level; a lone node stays as it is."""
    members = F.array_sort(F.collect_list(F.struct("place", "digest", *carried)))
    runs = nodes.groupBy(
        "tree", F.floor(F.col("place") / WIDTH).alias("place"), "size"
    ).agg(members.alias("members"))
    joint = F.when(F.col("size") == 1, F.col("members")[0]["digest"]).otherwise(F.sha2(F.array_join("members.digest", ""), 256))
    return runs.select(
        "tree", "place", F.ceil(F.col("size") / WIDTH).alias("size"), F.col("size").alias("below"), joint.alias("digest"), "members"
    )


def _step(position: Column) -> Column:
    """The digests before and after the member at ``position`` of a run."""
    digests = F.col("members.digest")
    return F.struct(
        F.array_join(F.slice(digests, F.lit(1), position), "").alias("before"),
        F.array_join(F.slice(digests, position + 2, F.lit(WIDTH)), "").alias("after"),
    )


def _with_ways(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, place, size of the tree's level, digest, ...) with the ``steps`` to their tree's root and that ``top``."""
    size = nodes.agg(F.max("size")).first()[0] or 0
    links, lower, level = None, nodes.select("tree", "place", "size", "digest"), 0
    while size > 1:
        runs = _runs(lower.where("size > 1")).checkpoint()
        link = runs.select("tree", "place", "digest", "members", F.posexplode("members").alias("nth", "member")).select(
            "tree", F.lit(level).alias("level"), F.col("member.place").alias("place"),
            F.lit(level + 1).alias("up_level"), F.col("place").alias("up_place"),
            F.array(_step(F.col("nth"))).alias("steps"), F.col("digest").alias("top"),
        )
        links = link if links is None else links.union(link)
        lower, level, size = runs.select("tree", "place", "size", "digest"), level + 1, -(-size // WIDTH)
    if links is None:
        return nodes.withColumns({"steps": F.array().cast(STEPS), "top": F.col("digest")})
    reach = 1
    while reach < level:
        further = links.select(
            "tree", F.col("level").alias("up_level"), F.col("place").alias("up_place"), F.col("up_level").alias("_level"),
            F.col("up_place").alias("_place"), F.col("steps").alias("_steps"), F.col("top").alias("_top"),
        )
        links = links.join(further, ["tree", "up_level", "up_place"], "left").select(
            *NODE, F.coalesce("_level", "up_level").alias("up_level"), F.coalesce("_place", "up_place").alias("up_place"),
            F.concat("steps", F.coalesce("_steps", F.array().cast(STEPS))).alias("steps"), F.coalesce("_top", "top").alias("top"),
        ).checkpoint()
        reach *= 2
    ways = links.where("level = 0").select("tree", "place", "steps", "top")
    return nodes.join(ways, ["tree", "place"], "left").withColumns(
        {"steps": F.coalesce("steps", F.array().cast(STEPS)), "top": F.coalesce("top", "digest")}
    )


def with_proofs(
    docs: DataFrame,
    fields: tuple[str, ...] = FIELDS,
    group_col: str = "lang",
    id_col: str = "doc_id",
    carried: dict[str, Column] | None = None,
) -> DataFrame:
    """Every row's id, ``leaf``, ``subroot``, ``root``, proof ``steps`` and the ``carried`` expressions over its columns.

    Leaves ascend by id within their group and groups by name, a null first.
    Rows that share an id are ordered by their leaf; equal rows have equal
    leaves, so the roots do not depend on the order of the table.  An empty
    table gives no rows.  Columns that are not named play no part.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    extra = carried or {}
    leaves = docs.select(
        F.col(id_col).alias("id"), F.col(group_col).alias("group"), row_digest(*map(F.col, fields)).alias("digest"),
        *[c.alias(name) for name, c in extra.items()],
    ).checkpoint()
    order = [F.col("group").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("digest").asc()]
    numbered = consecutive_ids(leaves, order, "number")
    # A tree is named by the number of its first leaf.
    sizes = numbered.groupBy("group").agg(F.min("number").alias("tree"), F.count(F.lit(1)).alias("size"))
    trees = consecutive_ids(sizes, [F.col("tree").asc()], "nth").checkpoint()
    n_trees = trees.count()
    placed = _with_groups(
        numbered, trees.select(F.col("group").alias("_group"), "tree", "size"), n_trees, F.col("group").eqNullSafe(F.col("_group"))
    )
    runs = _runs(placed.withColumn("place", F.col("number") - F.col("tree")), "id", *extra).checkpoint()
    grouped = _with_ways(runs).withColumnsRenamed({"top": "subroot", "steps": "group_steps"})

    subroots = grouped.where("place = 0").select("tree", F.col("subroot").alias("digest"))
    joint = trees.select("tree", "nth").join(subroots, "tree").select(
        F.lit(0).alias("tree"), (F.col("nth") - 1).alias("place"), F.lit(n_trees).alias("size"), "digest", F.col("tree").alias("_tree")
    ).checkpoint()
    roots = _with_ways(joint).select(F.col("_tree").alias("tree"), F.col("steps").alias("root_steps"), F.col("top").alias("root"))

    own = F.when(F.col("below") > 1, F.array(_step(F.col("_nth")))).otherwise(F.array().cast(STEPS))
    return _with_groups(grouped, roots, n_trees, "tree").select(
        "*", F.posexplode("members").alias("_nth", "_member")
    ).select(
        F.col("_member.id").alias(id_col), F.col("_member.digest").alias("leaf"), "subroot", "root",
        F.concat(own, "group_steps", "root_steps").alias("steps"), *[F.col(f"_member.{name}").alias(name) for name in extra],
    )
