"""Merkle manifest of a dataset: a digest for every row, and for every row a proof that leads to one root.

The rows of each source form a tree in which every three neighbours hash to their parent, and the sources' own
digests form one more tree above them.  A row's proof is the list of its ancestors' siblings, so a row can be checked
without the others.

Proofs are built by pointer jumping.  Every node starts with a pointer to its parent and with its own siblings.  A join of
the nodes with themselves then moves each pointer to where its target points, and puts the two lists together.  The
distance doubles each time, so a tree of height h takes about log2(h) joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbook.llm.common import read_table, stored

RUN = 3
#: The tree above the sources.  Names of source trees are empty or begin with "=".
TOP = "^"
#: Pointers' targets that are sent to every task at most; each has less than 3 KB.
SMALL = 8_000


def row_digest(*columns: Column) -> Column:
    """SHA-256 of values in order, each written as its number of UTF-8 bytes, a colon and itself, or as ``-`` when null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def leaf_digest(text: Column | None = None) -> Column:
    """Digest of a document row, with another text if given."""
    return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.col("text") if text is None else text)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, a row's number from 0 within its ``tree``, and ``height``, the tree's number of levels above the leaves.

    Rows are sorted by ranges, so a large tree spreads over many tasks.  Only their counts are added up in order.
    """
    sorted_rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    at = stored(sorted_rows.withColumn("at", F.monotonically_increasing_id())).withColumn("task", F.shiftright("at", 33))
    sizes = at.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    members = F.sum("n").over(Window.partitionBy("tree"))
    powers = F.array(*[F.lit(RUN ** h) for h in range(39)])
    sizes = sizes.select("tree", "task", (F.col("first") - F.coalesce(F.sum("n").over(before), F.lit(0))).alias("start"),
                         F.size(F.filter(powers, lambda p: p < members)).alias("height"))
    return at.join(sizes, ["tree", "task"]).withColumn("place", F.col("at") - F.col("start")).drop("at", "task", "start")


def tree_nodes(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes below the roots of all trees, and the roots, of leaves ``tree, place, height, digest``.

    Nodes have ``tree, level, place``, their siblings' digests ``before`` and ``after`` them, and their parent's level and place.
    """
    level, number, runs, roots = leaves.select("tree", "place", "height", "digest"), 0, [], []
    tallest = leaves.agg(F.max("height")).first()[0] or 0
    for number in range(tallest + 1):
        roots.append(level.where(F.col("height") == number))
        if number < tallest:
            nodes = F.array_sort(F.collect_list(F.struct("place", "digest")))
            run = stored(level.where(F.col("height") > number).groupBy("tree", "height", F.expr(f"place div {RUN}").alias("up")).agg(nodes.alias("run")))
            runs.append(run.withColumn("level", F.lit(number)))
            level = run.select("tree", F.col("up").alias("place"), "height", F.sha2(F.array_join("run.digest", ""), 256).alias("digest"))
    below = _union(runs).selectExpr("tree", "level", "up", f"""inline(transform(run, (x, i) -> struct(x.place AS place,
        unhex(array_join(slice(run, 1, i).digest, '')) AS before, unhex(array_join(slice(run, i + 2, {RUN}).digest, '')) AS after)))
        """) if runs else None
    return below, stored(_union(roots))


def _union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for table in tables[1:]:
        out = out.unionAll(table)
    return out


NODE = ["tree", "level", "place"]
TARGET = ["to_tree", "to_level", "to_place"]


def _first_steps(below: DataFrame | None, roots: DataFrame) -> DataFrame:
    """Every node with a pointer one step up and its own siblings; ``roots`` point to where they are told to."""
    linked = roots.selectExpr("tree", "height AS level", "0L AS place", *TARGET, "cast(array() AS array<struct<before: binary, after: binary>>) AS path", "subroot")
    if below is None:
        return linked
    return below.selectExpr(*NODE, "tree AS to_tree", "level + 1 AS to_level", "up AS to_place", "array(struct(before, after)) AS path",
                            "cast(null AS string) AS subroot").unionAll(linked)


def _jump(nodes: DataFrame, step: int) -> DataFrame:
    """Move pointers from ``step`` to twice as many steps up, for the nodes that later jumps start from.

    Up to 3^step nodes share a target.  When that is many, the targets are few, and go to every task.
    """
    lower = nodes.where((F.col("tree") == TOP) | (F.col("level") % (2 * step) == 0))
    wanted = lower.select(*TARGET).distinct().toDF(*NODE)
    upper = stored(nodes.join(wanted, NODE, "left_semi"))
    if upper.count() <= SMALL:
        upper = F.broadcast(upper)
    upper = upper.toDF(*TARGET, "tree_2", "level_2", "place_2", "path_2", "subroot_2")
    return stored(lower.join(upper, TARGET).selectExpr(
        *NODE, "tree_2 AS to_tree", "level_2 AS to_level", "place_2 AS to_place", "concat(path, path_2) AS path",
        "coalesce(subroot, subroot_2) AS subroot"))


def with_proofs(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows with a ``source`` and a ``leaf`` digest.

    Within a source, rows are in the order of the given columns, and rows equal in these by ``leaf``; null sources come
    first.  ``path`` holds, for each level from the leaf to the root, the joined digests of the siblings ``before``
    and ``after`` the row's ancestor.  Repeated rows each are a leaf.  An empty table has no root and gives no rows.
    """
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")))
    rows = stored(numbered(named, [*order, "leaf"]))
    below, roots = tree_nodes(rows.withColumnRenamed("leaf", "digest"))
    top = stored(numbered(roots.select(F.col("tree").alias("source_tree"), F.col("height").alias("source_height"), "digest", F.lit(TOP).alias("tree")),
                          ["source_tree"]))
    top_below, top_root = tree_nodes(top)
    root = top_root.first()
    if root is None:
        return leaves.selectExpr("*", "'' AS subroot", "'' AS root", "cast(array() AS array<struct<before: binary, after: binary>>) AS path")
    sources = top.selectExpr("source_tree AS tree", "source_height AS height", "tree AS to_tree", "0 AS to_level", "place AS to_place", "digest AS subroot")
    summit = top_root.selectExpr("tree", "height", "tree AS to_tree", "height AS to_level", "0L AS to_place", "cast(null AS string) AS subroot")
    nodes = stored(_first_steps(below, sources).unionAll(_first_steps(top_below, summit)))
    steps, step = sources.agg(F.max("height")).first()[0] + 1 + root["height"], 1
    while step < steps:
        nodes, step = _jump(nodes, step), 2 * step
    proofs = nodes.where((F.col("tree") != TOP) & (F.col("level") == 0)).select("tree", "place", "subroot", "path")
    return rows.join(proofs, ["tree", "place"]).select(*leaves.columns, "subroot", F.lit(root["digest"]).alias("root"), "path")


def folded_root(leaf: str, path: str = "path") -> Column:
    """The root that a leaf digest and a proof lead to."""
    return F.expr(f"aggregate({path}, {leaf}, (node, p) -> sha2(concat(lower(hex(p.before)), node, lower(hex(p.after))), 256))")


def proof_digest(path: str = "path") -> Column:
    """SHA-256 of all digests of a proof, from the leaf's siblings to those below the root."""
    return F.expr(f"sha2(array_join(transform({path}, p -> concat(lower(hex(p.before)), lower(hex(p.after)))), ''), 256)")


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digest and proof of every document, and whether the proof still holds when texts of even checksums lose their line ends.

    A null text has no line ends to lose; a null doc_id has no checksum.
    """
    docs = read_table(spark, sf_dir, "documents")
    changed = F.when(F.expr("crc32(cast(doc_id AS string)) % 2 = 0 AND contains(text, '\\n')"),
                     leaf_digest(F.replace("text", F.lit("\n"), F.lit(""))))
    leaves = docs.select("doc_id", "source", leaf_digest().alias("leaf"), changed.alias("changed"))
    rows = with_proofs(stored(leaves), ["doc_id"])
    return rows.select("doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"),
                       folded_root("coalesce(changed, leaf)").alias("folded_root")).withColumn("verified", F.expr("folded_root = root"))
