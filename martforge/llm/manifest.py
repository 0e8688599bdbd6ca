"""A Merkle tree over a table, so that any row can be proved to belong to it.

Every row is hashed to a leaf. The leaves of a group, in key order, are hashed
in runs of three until one node is left, the group's subroot; the subroots, in
the order of their groups, are hashed alike up to the root. A row's proof is
the siblings on its way up: with them and the row alone, the root can be
recomputed.

Nodes are numbered over all tasks first. Stretches of 3^5 neighbours then meet
in one window partition, however large their group is, and five levels are
hashed there without another shuffle. On each level the node's first row holds
its digest, so its siblings lie at fixed lags and leads, masked by its slot and
the length of its run. What is left of each stretch goes through the same
steps, until one node remains.

Results: NULL fields have a mark of their own; rows with a NULL group form the
first group; equal keys are ordered by their rows' digests, so repeated rows
are leaves like any other; an empty table gives an empty manifest. Digests are
lowercase hexadecimal text, and texts of any length are hashed whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.store import Scratch

RUN = 3
LEVELS = 5  # hashed in one pass
STRETCH = RUN ** LEVELS
_PATH = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def row_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row: each field as its UTF-8 size, a colon and its text, or ``-`` for NULL."""
    texts = [field.cast("string") for field in fields]
    return digest(*(
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of its path."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def path_digest(path: Column) -> Column:
    """One digest for all siblings of a path, from the lowest level up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _numbered(rows: DataFrame, order: Sequence[str], scratch: Scratch) -> DataFrame:
    """Adds each row's ``place`` in its group (from 0) and the group's number of ``nodes``."""
    keys = ["tree_group", *order]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # the id holds the task above bit 33 and the row's number in the task below
    stored = scratch.store(ordered.withColumn("row", F.monotonically_increasing_id()))
    stored = stored.withColumn("task", F.shiftright("row", 33))
    tasks = stored.groupBy("tree_group", "task").agg(F.count("*").alias("here"), F.min("row").alias("first"))
    group = Window.partitionBy("tree_group")
    earlier = F.sum("here").over(group.orderBy("task").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tasks = tasks.select(
        "tree_group", "task", (earlier - F.col("here") - F.col("first")).alias("shift"),
        F.sum("here").over(group).alias("nodes"))
    return stored.join(tasks, ["tree_group", "task"]).withColumn(
        "place", F.col("row") + F.col("shift")).drop("task", "row", "shift")


def _level(level: int) -> tuple[int, Column, Column, Column]:
    """Rows from one node to the next, whether a row stands for a node, its slot, and if the level exists."""
    step = RUN ** level
    stands = F.col("place") % step == 0
    slot = F.floor(F.col("place") / step) % RUN
    return step, stands, slot, F.col("nodes") > step


def _in_stretch(value: Column) -> Column:
    return value.over(Window.partitionBy("tree_group", "stretch").orderBy("place"))


def _climb(nodes: DataFrame) -> DataFrame:
    """Adds the siblings on each of the next levels, and ``top`` to the first row of each stretch."""
    nodes = nodes.withColumn("stretch", F.floor(F.col("place") / STRETCH)).withColumn("top", F.col("node"))
    for level in range(LEVELS):
        step, stands, slot, exists = _level(level)
        run = F.least(F.lit(RUN), F.ceil(F.col("nodes") / step) - (F.floor(F.col("place") / step) - slot))
        around = {
            f"{side}{k}": _in_stretch(shift("top", k * step))
            for side, shift in (("lag", F.lag), ("lead", F.lead)) for k in range(1, RUN)}
        nodes = nodes.withColumns(around)
        before = F.concat(*(F.when(slot >= k, F.col(f"lag{k}")).otherwise("") for k in reversed(range(1, RUN))))
        after = F.concat(*(F.when(slot + k < run, F.col(f"lead{k}")).otherwise("") for k in range(1, RUN)))
        nodes = nodes.withColumn(
            f"siblings{level}", F.when(stands & exists, F.struct(before.alias("before"), after.alias("after"))),
        ).drop(*around)
        parent = digest(F.col("top"), F.col(f"siblings{level}.after"))
        first = F.col("place") % (step * RUN) == 0
        nodes = nodes.withColumn("top", F.when(first & exists, parent).when(first, F.col("top")))
    return nodes


def _descend(climbed: DataFrame) -> DataFrame:
    """Adds ``path``: the siblings of every row from its own level up to its stretch's top."""
    rows = climbed.withColumn("path", F.array().cast(_PATH))
    for level in reversed(range(LEVELS)):
        step, stands, slot, exists = _level(level)
        above = {f"path{k}": _in_stretch(F.lag("path", k * step)) for k in range(1, RUN)}
        rows = rows.withColumns(above)
        inherited = F.col("path")
        for k in range(1, RUN):
            inherited = F.when(slot == k, F.col(f"path{k}")).otherwise(inherited)
        own = F.when(exists, F.array(f"siblings{level}")).otherwise(F.array().cast(_PATH))
        rows = rows.withColumn("path", F.when(stands, F.concat(own, inherited))).drop(*above, f"siblings{level}")
    return rows.drop("top")


def _tree(nodes: DataFrame, scratch: Scratch) -> tuple[list[DataFrame], DataFrame]:
    """Climb until every group has one node; returns each pass and the last nodes."""
    passes = []
    while True:
        passes.append(_climb(nodes))
        nodes = scratch.store(passes[-1].where(F.col("place") % STRETCH == 0).select(
            "tree_group", F.col("stretch").alias("place"),
            F.ceil(F.col("nodes") / STRETCH).alias("nodes"), F.col("top").alias("node")))
        if nodes.where("nodes > 1").isEmpty():
            return passes, nodes


def _with_paths(passes: list[DataFrame], above: DataFrame) -> DataFrame:
    """Join the paths of each pass to those of the pass above it, down to the first rows."""
    for climbed in reversed(passes):
        above = above.withColumnsRenamed({"place": "stretch", "path": "path_above"})
        above = _descend(climbed).join(above, ["tree_group", "stretch"]).withColumn(
            "path", F.concat("path", "path_above")).drop("stretch", "path_above", "nodes", "node")
    return above


def build_manifest(rows: DataFrame, key: str, group: str, leaf: str, carry: Sequence[str] = ()) -> DataFrame:
    """The tree's ``subroot``, ``root`` and sibling ``path`` of every row.

    ``leaf`` names the column with each row's digest. Returns ``key``, ``leaf``,
    the columns in ``carry`` and these three.
    """
    scratch = Scratch(rows.sparkSession, "manifest")
    # a text that sorts as the group does, NULL first, and is never NULL itself
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = {f"carried{i}": column for i, column in enumerate([key, *carry])}
    leaves = scratch.store(rows.select(
        name.alias("tree_group"), F.col(leaf).alias("leaf"), *(F.col(c).alias(k) for k, c in kept.items())))
    lower, subroots = _tree(
        _numbered(leaves, ["carried0", "leaf"], scratch).withColumn("node", F.col("leaf")), scratch)

    groups = subroots.select(F.lit("").alias("tree_group"), F.col("tree_group").alias("name"), "node")
    upper, roots = _tree(_numbered(groups, ["name"], scratch).withColumn("subroot", F.col("node")), scratch)
    root = roots.select("tree_group", "place", F.col("node").alias("root"), F.array().cast(_PATH).alias("path"))
    tops = _with_paths(upper, root).select(
        F.col("name").alias("tree_group"), F.lit(0).cast("long").alias("place"), "subroot", "root", "path")
    return _with_paths(lower, scratch.store(tops)).select(
        F.col("carried0").alias(key), F.col("leaf"),
        *(F.col(k).alias(c) for k, c in list(kept.items())[1:]), "subroot", "root", "path")


def verify_received_texts(documents: DataFrame, received: str = "received_text") -> DataFrame:
    """Check received copies of the documents' texts against the manifest of the originals.

    The tree covers ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``,
    grouped by ``source``. For every document the copy in the column
    ``received`` takes the text's place in its leaf, and ``folded_root`` is
    where that leaf leads with the original siblings; the copy is ``verified``
    if that is the root. ``proof_sha256`` is a digest of the siblings.
    """
    def leaf_with(text: str) -> Column:
        return row_digest([F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)])

    leaves = documents.select(
        "doc_id", "source", leaf_with("text").alias("leaf"), leaf_with(received).alias("received_leaf"))
    proved = build_manifest(leaves, "doc_id", "source", "leaf", carry=["received_leaf"])
    return proved.select(
        "doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
        fold(F.col("received_leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
