"""A signed-off manifest of a dataset: one root hash for all rows, and a proof for each row.

Each row is a leaf of a hash tree. Leaves stand in order within their tree (for example, one
tree for each source), and every `FAN` neighbours have the hash of their digests as parent.
A tree's last node is its root; the roots of all trees, in order, make one more tree, whose
root signs the whole dataset. Who knows only that root can check a single row: hashing the
row's digest with its siblings, level by level, must give the root again.

A tree is built in aligned blocks of `FAN ** LEVELS` nodes. A block keeps each of its levels
as one string of hexadecimal digests, so that fixed-width substrings are the children of a
parent, and the substrings that flank a node are its siblings. The blocks' own roots are the
nodes of the next, much smaller round. Proofs are then handed down round by round. Hence no
task ever holds more than a block, however large a tree is.

Defined results: every row comes back with its own place, also repeated rows. Rows with the
same order value stand in order of their digests, null values first. A null tree name is a
tree of its own and comes first. A tree of one leaf has this leaf as root. An empty table
gives no rows. Input columns named like an output column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.operators.numbering import number_rows
from tracelake.session import materialize

FAN = 3
LEVELS = 5
BLOCK = FAN**LEVELS
STRETCH = 4096
WIDTH = 64  # hexadecimal digits of a SHA-256 digest
OUTPUT = ["subroot", "root", "proof"]


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of the values: '-' for null, else the length in bytes, ':' and the value as text."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, at: F.sha2(F.concat(at["left"], node, at["right"]), 256))


def siblings(proof: Column) -> Column:
    """All sibling digests of a proof in one text, from the lowest level up and from left to right."""
    return F.array_join(F.transform(proof, lambda at: F.concat(at["left"], at["right"])), "")


def _digests(level: Column, first: Column, count: Column | int) -> Column:
    """`count` digests of a level, from position `first` on; fewer at its end."""
    return F.substring(level, (first * WIDTH + 1).cast("int"), (F.lit(count) * WIDTH).cast("int"))


def _parents(level: Column) -> Column:
    last = F.ceil(F.length(level) / (WIDTH * FAN)).cast("int") - 1
    return F.array_join(F.transform(F.sequence(F.lit(0), last), lambda k: F.sha2(_digests(level, k * FAN, FAN), 256)), "")


def _beside(level: Column, at: Column) -> Column:
    """The digests that share a parent with position `at`, before and after it."""
    nth = at % FAN
    return F.struct(_digests(level, at - nth, nth).alias("left"), _digests(level, at + 1, F.lit(FAN - 1) - nth).alias("right"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of `nodes` (tree, size, at, node, row) with all their levels; `size` counts the tree's nodes."""
    members = nodes.groupBy("tree", "size", F.expr(f"at div {BLOCK}").alias("at")).agg(
        F.sort_array(F.collect_list(F.struct((F.col("at") % BLOCK).cast("int").alias("nth"), "node", "row"))).alias("members")
    )
    # A tree that ends in this block stops at its root; in all others, even a last lone node climbs on.
    height = F.size(F.filter(F.array(*[F.lit(FAN**k) for k in range(LEVELS)]), lambda width: width < F.col("size")))
    steps = F.slice(F.sequence(F.lit(1), F.lit(LEVELS)), F.lit(1), height)
    lowest = F.array(F.array_join(F.transform("members", lambda m: m["node"]), ""))
    levels = F.aggregate(steps, lowest, lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1)))))
    return members.withColumn("levels", levels).withColumn("node", F.element_at("levels", -1))


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """Rounds of blocks, the last with a single block for each tree."""
    rounds = [materialize(_blocks(nodes))]
    while not rounds[-1].where(F.col("size") > BLOCK).isEmpty():
        above = rounds[-1].select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), "at", "node", F.lit(None).cast("int").alias("row"))
        rounds.append(materialize(_blocks(above)))
    return rounds


def _hand_down(rounds: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """The rows of the lowest round with their proofs; `proofs` has one for the root of each tree."""
    for blocks in reversed(rounds):
        steps = F.slice(F.sequence(F.lit(0), F.lit(LEVELS - 1)), F.lit(1), F.size("levels") - 1)

        def proof(nth: Column, steps: Column = steps) -> Column:
            own = F.transform(steps, lambda k: _beside(F.get("levels", k), F.floor(nth / F.pow(F.lit(FAN), k)).cast("int")))
            return F.concat(own, F.col("proof"))

        nodes = F.transform("members", lambda m: F.struct(
            (F.col("at") * BLOCK + m["nth"]).alias("at"), m["node"].alias("node"), m["row"].alias("row"), proof(m["nth"]).alias("proof")))
        joined = blocks.drop("node").join(proofs, ["tree", "at"])
        proofs = joined.select("tree", "subroot", "root", F.explode(nodes).alias("own")).select("tree", "subroot", "root", "own.*")
    return proofs


def _placed(rows: DataFrame) -> DataFrame:
    """Rows (tree, order, node, row) with `at`, their position in the tree, and the tree's `size`."""
    # Stored first, as sampling the order for ranges would hash all rows a second time.
    numbered = number_rows(materialize(rows), [F.col("tree"), F.col("order").asc_nulls_first(), F.col("node")], "number")
    trees = numbered.groupBy("tree").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size"))
    # Joined by stretches of rows, as a single tree may hold most of them.
    stretches = F.explode(F.expr(f"sequence(first div {STRETCH}, (first + size - 1) div {STRETCH})"))
    numbered = numbered.withColumn("stretch", F.expr(f"number div {STRETCH}"))
    return numbered.join(trees.withColumn("stretch", stretches), ["tree", "stretch"]).select("tree", "size", (F.col("number") - F.col("first")).alias("at"), "node", "row")


def prove_rows(rows: DataFrame, leaf: str = "leaf", tree: str = "source", order: str = "doc_id") -> DataFrame:
    """`rows` with the root of their tree (`subroot`), the `root` of all trees and their `proof`.

    `leaf` holds the rows' digests. All columns travel with the tree, so leave out long ones.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in OUTPUT])
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))  # sorts null first
    leaves = _grow(_placed(rows.select(name.alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("node"), kept.alias("row"))))
    roots = leaves[-1].select("tree", "node")
    trees = _grow(_placed(roots.select(F.lit("").alias("tree"), F.col("tree").alias("order"), "node", F.col("tree").alias("row"))))
    none = F.array().cast("array<struct<left:string,right:string>>")
    top = trees[-1].select("tree", "at", F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"), none.alias("proof"))
    subroots = _hand_down(trees, top).select(F.col("row").alias("tree"), F.lit(0).cast("bigint").alias("at"), F.col("node").alias("subroot"), "root", "proof")
    return _hand_down(leaves, subroots).select("row.*", *OUTPUT)
