"""A Merkle manifest of a table: one root digest for all rows, and for each row the proof that it belongs to it.

The rows of a group, in the order of their keys, are the leaves of a tree: every ``FANOUT`` consecutive
nodes are hashed into their parent, and the last parent may have fewer, until one node is left. The
groups' roots are the leaves of a last tree. Digests are SHA-256 as lowercase hex text.

An aggregation spreads the nodes below an ancestor into columns, one for each slot, from which the
levels between are hashed; ``LEVELS`` levels take one shuffle. On the way down, the columns beside a
node's own slot are its siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adsight.llm.texts import stored

FANOUT = 2
LEVELS = 4
SLOTS = FANOUT**LEVELS


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: every value as ``<UTF-8 bytes>:<text>``, or ``-`` if it is null, in one text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda x: F.concat(x["left"], x["right"])), ""), 256)


def _in_order(leaves: DataFrame) -> DataFrame:
    """``at``, the place of each leaf in its group, and ``height``, the levels above the group's leaves."""
    placed = leaves.repartitionByRange("group", "key", "digest").sortWithinPartitions("group", "key", "digest")
    placed = stored(placed.withColumn("place", F.monotonically_increasing_id()).withColumn("slice", F.shiftright("place", 33)))
    slices = placed.groupBy("group", "slice").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    whole = Window.partitionBy("group")
    size = F.sum("n").over(whole)
    slices = slices.select(
        "group", "slice", (F.sum("n").over(whole.orderBy("slice")) - F.col("n") - F.col("first")).alias("shift"),
        sum((size > FANOUT**h).cast("int") for h in range(62)).alias("height"),
    )
    return placed.join(slices, ["group", "slice"]).withColumn("at", F.col("place") + F.col("shift"))


def _ancestors(nodes: DataFrame, level: int) -> DataFrame:
    """The nodes ``LEVELS`` above: ``below`` holds the digests of all levels from ``nodes`` up, ``rows`` what the nodes carried."""
    spread = [F.expr(f"first(if(at % {SLOTS} = {i}, struct(digest, row), null), true) as slot{i}") for i in range(SLOTS)]
    found = nodes.groupBy("group", "height", F.expr(f"at div {SLOTS} as at")).agg(*spread)
    found = found.selectExpr("group", "height", "at", _listed("slot{}.row", SLOTS, "rows"), *[f"slot{i}.digest as n0_{i}" for i in range(SLOTS)])
    for up in range(1, LEVELS + 1):
        parents = []
        for i in range(SLOTS // FANOUT**up):
            children = [f"n{up - 1}_{i * FANOUT + k}" for k in range(FANOUT)]
            together = ", ".join(f"coalesce({c}, '')" for c in children)
            # Above its root, a group's only node stays as it is.
            parents.append(f"if(height >= {level + up} and {children[0]} is not null, sha2(concat({together}), 256), {children[0]}) as n{up}_{i}")
        found = found.selectExpr("*", *parents)
    below = ", ".join(_listed(f"n{up}_{{}}", SLOTS // FANOUT**up, f"n{up}") for up in range(LEVELS))
    return stored(found.selectExpr("group", "height", "at", "rows", f"struct({below}) as below", f"n{LEVELS}_0 as digest"))


def _listed(column: str, count: int, name: str) -> str:
    return f"array({', '.join(column.format(i) for i in range(count))}) as {name}"


def _descendants(ancestors: DataFrame, level: int) -> DataFrame:
    """The nodes that ``ancestors`` were made of, with the siblings on their way up before those of the ancestor."""
    each = ancestors.selectExpr("group", "height", "at", "top", "proof", "below", "posexplode(arrays_zip(rows, below.n0)) as (slot, node)")
    steps = []
    for up in range(LEVELS):
        place = f"slot div {FANOUT**up}"
        own = f"cast({place} % {FANOUT} as int)"
        left = f"array_join(slice(below.n{up}, cast({place} as int) - {own} + 1, {own}), '')"
        right = f"array_join(slice(below.n{up}, cast({place} as int) + 2, {FANOUT - 1} - {own}), '')"
        steps.append(f"if(height > {level + up}, struct({left} as left, {right} as right), null)")
    each = each.where("node.n0 is not null")
    return each.selectExpr("group", f"at * {SLOTS} + slot as at", "node.rows as row", "top", f"concat(array_compact(array({', '.join(steps)})), proof) as proof")


def _tree(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``group``, ``row``, ``top`` and ``proof`` for leaves with the columns ``group``, ``key``, ``digest`` and ``row``; and the top of each group."""
    nodes = _in_order(leaves)
    highest = nodes.agg(F.max("height")).first()[0] or 0
    tables = []
    for level in range(0, max(highest, 1), LEVELS):
        tables.append(_ancestors(nodes, level))
        nodes = tables[-1].select("group", "height", "at", "digest", F.lit(None).cast("string").alias("row"))
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    found = _descendants(tables[-1].withColumns({"top": F.col("digest"), "proof": nothing}), (len(tables) - 1) * LEVELS)
    for step in reversed(range(len(tables) - 1)):
        found = _descendants(tables[step].join(found.select("group", "at", "top", "proof"), ["group", "at"]), step * LEVELS)
    return found, tables[-1].select("group", "digest")


def manifest(rows: DataFrame, key: str = "doc_id", group: str = "lang", digest: str = "leaf") -> DataFrame:
    """Add ``subroot`` (its group's), ``root`` and ``proof`` to every row, in a tree over the column ``digest``.

    ``proof`` lists, from the leaf up, the digests to the ``left`` and ``right`` of the node in its run;
    both are empty for a node without siblings. Groups are ordered bytewise, null first. Rows without a
    key come first in their group, and rows that share one are ordered by their digests. Columns named
    like the new ones are replaced. An empty table gives an empty one.
    """
    names = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    # A null group gets the only empty name.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = stored(rows.select(name.alias("group"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.struct(*names).alias("row")))
    found, tops = _tree(leaves)
    upper, _ = _tree(tops.select(F.lit("").alias("group"), F.col("group").alias("key"), "digest", F.col("group").alias("row")))
    upper = stored(upper.select(F.col("row").alias("group"), F.col("top").alias("root"), F.col("proof").alias("upper")))
    whole = found.join(upper, "group")
    return whole.select(*[F.col("row")[c].alias(c) for c in names], F.col("top").alias("subroot"), "root", F.concat("proof", "upper").alias("proof"))
