"""A manifest of a dataset as a hash tree, and the check of another copy against it.

Every row is a leaf.  The leaves of a group (such as a source), in order of their ids, form
a tree: every ``FAN`` consecutive nodes have the digest of their digests as parent.  The
roots of the groups form one more tree, whose root stands for the whole dataset.

Trees never change.  A row that differs in another copy makes a new version of the tree,
which copies only the ancestors of that leaf and shares all other nodes.  So any number of
changed rows can be traced without storing a tree for each.

Trees are cut into aligned blocks of ``FAN ** HEIGHT`` nodes, which tasks build
independently; the roots of the blocks are the leaves of the levels above.  Versions
that leave their block go on where the row is, with the path of their block.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import quoted, store
from sluice.operators.ordinals import ordinals

FAN = 3
HEIGHT = 7
"""Levels in a block: 2,187 leaves are small for a task and leave few blocks to join above."""
PATH = "array<struct<left: string, right: string>>"


def field_text(value: Column) -> Column:
    """A value so that its end can be told: ``-`` for null, else its UTF-8 length, ``:`` and itself."""
    value = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def row_digest(values: list[Column]) -> Column:
    """The digest of a row, from the values of its columns in order."""
    return F.sha2(F.concat(*[field_text(v) for v in values]), 256)


def _parent(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _levels(table: pa.Table, height: int) -> list[list[str]]:
    """The levels of one block.  The only block of a tree ends at the root, the others at full height."""
    levels, block = [table["digest"].to_pylist()], table["block"][0].as_py()
    while len(levels) <= height if block else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_parent(below[i:i + FAN]) for i in range(0, len(below), FAN)])
    return levels


def _path(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    """What stands left and right of a node and of each of its ancestors in their runs."""
    steps = []
    for level in levels[:-1]:
        first = at // FAN * FAN
        steps.append(("".join(level[first:at]), "".join(level[at + 1:first + FAN])))
        at //= FAN
    return steps


def new_version(leaf: str, path: list[tuple[str, str]]) -> str:
    """The root of the version with another leaf: copies its ancestors, shares all other nodes."""
    for left, right in path:
        leaf = _parent([left, leaf, right])
    return leaf


def _block_root(height: int, table: pa.Table) -> pa.Table:
    root = _levels(table.sort_by("at"), height)[-1]
    return pa.table({"tree": table["tree"][:1], "at": table["block"][:1], "digest": root})


PATH_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def _block_paths(height: int, table: pa.Table, above: pa.Table) -> pa.Table:
    """The path of each node of a block up to the root, and that root."""
    table = table.sort_by("at")
    levels = _levels(table, height)
    rest = [(x["left"], x["right"]) for x in above["path"][0].as_py()]
    paths = [[{"left": a, "right": b} for a, b in _path(levels, i) + rest] for i in range(len(levels[0]))]
    return pa.table({"tree": table["tree"], "at": table["at"], "root": pa.array([above["root"][0].as_py()] * len(paths)),
                     "path": pa.array(paths, PATH_TYPE)})


def _block_rows(height: int, table: pa.Table, above: pa.Table) -> pa.Table:
    """Proofs and new versions of the rows of a block."""
    table = table.sort_by("at")
    levels = _levels(table, height)
    rest = [(x["left"], x["right"]) for x in above["path"][0].as_py()]
    proofs, roots = [], []
    for i, found in enumerate(table["found"].to_pylist()):
        path = _path(levels, i) + rest
        proofs.append("".join(a + b for a, b in path))
        roots.append(new_version(found, path))
    same = lambda name: pa.array([above[name][0].as_py()] * len(proofs))
    return pa.table({"id": table["id"], "tree": table["tree"], "leaf": table["digest"], "subroot": same("subroot"),
                     "root": same("root"), "proof": proofs, "found_root": roots})


def _by_block(nodes: DataFrame, height: int):
    return nodes.withColumn("block", F.floor(F.col("at") / FAN ** height)).groupBy("tree", "block")


def _block_roots(nodes: DataFrame, height: int) -> DataFrame:
    """The roots of the blocks of each tree, as nodes of a smaller tree."""
    blocks = _by_block(nodes.select("tree", "at", "digest"), height)
    return store(blocks.applyInArrow(lambda table: _block_root(height, table), "tree string, at long, digest string"), "manifest-blocks")


def _paths(nodes: DataFrame, height: int) -> DataFrame:
    """``tree, at, root, path`` of every node of every tree; ``at`` counts from 0."""
    if not nodes.where("at > 0").take(1):
        return nodes.select("tree", "at", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    above = _paths(_block_roots(nodes, height), height).withColumnRenamed("at", "block")
    return store(_by_block(nodes, height).cogroup(above.groupBy("tree", "block"))
                 .applyInArrow(lambda table, above: _block_paths(height, table, above), f"tree string, at long, root string, path {PATH}"), "manifest-paths")


def check_manifest(docs: DataFrame, columns: list[str], found: dict[str, Column] | None = None,
                   id_col: str = "doc_id", group_col: str = "source", height: int = HEIGHT) -> DataFrame:
    """``id, group, leaf, subroot, root, proof, found_root`` for every row of ``docs``.

    ``columns`` are hashed in their order.  ``found`` gives, for some of them, the values that
    another copy has; ``found_root`` is the root that follows from a row's values there
    and equals ``root`` exactly when they are the same.  ``proof`` joins the digests beside the row's
    path, from the leaf up and from left to right; who holds it and the root can check the row alone.

    Groups are ordered by name, null first.  Rows that repeat an id are ordered by their
    digests, null ids come first.  An empty table gives no rows.
    """
    values = [F.col(quoted(c)) for c in columns]
    others = [(found or {}).get(c, v) for c, v in zip(columns, values)]
    group = F.col(quoted(group_col)).cast("string")
    leaves = store(docs.select(F.col(quoted(id_col)).alias("id"), F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"),
                               row_digest(values).alias("digest"), row_digest(others).alias("found")), "manifest-leaves")
    leaves = store(ordinals(leaves, ["tree"], ["id", "digest"], "at"), "manifest-order")

    groups = _paths(_block_roots(leaves, height), height)
    roots = ordinals(groups.where("at = 0").select(F.col("tree").alias("of"), F.col("root").alias("digest")), [], ["of"], "at")
    roots = store(roots.withColumn("tree", F.lit("")), "manifest-groups")
    whole = roots.select("of", "at", F.col("digest").alias("subroot")).join(
        _paths(roots.select("tree", "at", "digest"), height).select("at", F.col("root").alias("top"), F.col("path").alias("rest")), "at")
    above = groups.join(whole.drop("at"), F.col("tree") == F.col("of")).select(
        "tree", F.col("at").alias("block"), "subroot", F.col("top").alias("root"), F.concat("path", "rest").alias("path"))
    id_type = leaves.schema["id"].dataType.simpleString()
    rows = _by_block(leaves, height).cogroup(above.groupBy("tree", "block")).applyInArrow(
        lambda table, above: _block_rows(height, table, above), f"id {id_type}, tree string, leaf string, subroot string, root string, proof string, found_root string")
    return rows.select("id", F.when(F.col("tree") != "", F.expr("substr(tree, 2)")).alias("group"), "leaf", "subroot", "root",
                       "proof", "found_root")
