"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

Rows are leaves.  Within each group they stand in order; every ``fanout``
consecutive nodes become one parent until a single node, the group's *subroot*,
is left.  Subroots, in the order of their groups, form the *root* in the same way.

Every node is labelled with the interval ``[lo, hi)`` of leaf ranks below it.  A
node's parent is the node one level up whose interval contains its own, and both
fall into the same bucket of ranks, so parents are found by plain equi-joins.  A
node's siblings are what its parent's interval holds besides its own.  No group
of rows grows beyond ``fanout``, whatever the size of the table or of a group.

Defined results for odd input: NULL values have a mark of their own in digests;
a NULL group comes first, a NULL place in the order too; rows that share a place
are ordered by digest; equal rows are leaves of their own.  An empty table has
neither nodes nor proofs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.components import stored
from farebox.sources.tables import read_table

FANOUT = 8
#: Columns of a document that its leaf covers, in this order.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_NODE = ("tree", "size", "lo", "hi", "digest")


def _digest(*parts) -> Column:
    return F.sha2(F.concat(*parts), 256)


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row's values: each as byte count, ``:`` and text, or ``-`` for NULL."""
    texts = [value.cast("string") for value in values]
    return _digest(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts])


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows(tree, place, digest, row)`` with each row's rank in its tree as ``lo``, and the tree's ``size``.

    Rows are sorted across tasks.  Ranks follow from each task's row counts, so
    no task has to see a whole tree.
    """
    order = ["tree", "place", "digest"]
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = dealt.withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id() % (1 << 33))
    dealt = stored(dealt.drop("place"), "manifest-leaves")
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    starts = parts.select(
        "tree",
        "part",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"),
    )
    ranked = dealt.join(starts, ["tree", "part"]).withColumn("lo", F.col("at") + F.col("shift"))
    return ranked.select("tree", "size", "lo", (F.col("lo") + 1).alias("hi"), "digest", "row")


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """Nodes of all trees, level by level from the leaves up; parents list their ``children``."""
    levels = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    width = 1
    while width < largest:
        child = F.struct("lo", "hi", "digest")
        above = (
            levels[-1]
            .where(F.col("size") > width)
            .groupBy("tree", "size", F.expr(f"lo div {width * fanout}").alias("bucket"))
            .agg(F.sort_array(F.collect_list(child)).alias("children"))
            .select(
                "tree",
                "size",
                F.col("children")[0]["lo"].alias("lo"),
                F.element_at("children", -1)["hi"].alias("hi"),
                _digest(F.array_join("children.digest", "")).alias("digest"),
                "children",
            )
        )
        levels.append(stored(above, "manifest-nodes"))
        width *= fanout
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The one node of each tree that covers all its leaves."""
    tops = [level.where("lo = 0 and hi = size").select(*_NODE) for level in levels]
    out = tops[0]
    for top in tops[1:]:
        out = out.unionByName(top)
    return out


def _with_paths(levels: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """Leaves with the siblings on their way up: ``path``, one ``(left, right)`` pair per level.

    ``above`` holds for each ``tree`` its ``size``, its ``subroot`` and the path from there on.
    """
    children = "array<struct<lo:bigint,hi:bigint,digest:string>>"
    side = lambda keep: F.array_join(F.transform(F.filter("children", keep), lambda c: c["digest"]), "")
    nodes = None
    for k in reversed(range(len(levels))):
        width = fanout**k
        ends_here = (F.col("size") <= width) & (F.col("size") > width // fanout)
        parents = above.where(ends_here).select("tree", F.lit(0).alias("bucket"), F.lit(None).cast(children).alias("children"), "subroot", "path")
        if nodes is not None:
            bucket = F.expr(f"lo div {width * fanout}").alias("bucket")
            parents = parents.unionByName(nodes.select("tree", bucket, "children", "subroot", "path"))
        own = levels[k].withColumn("bucket", F.expr(f"lo div {width * fanout}"))
        if k:
            own = own.withColumnRenamed("children", "below")
        step = F.struct(side(lambda c: c["hi"] <= F.col("lo")).alias("left"), side(lambda c: c["lo"] >= F.col("hi")).alias("right"))
        nodes = own.join(parents, ["tree", "bucket"]).withColumn(
            "path", F.when(F.col("children").isNull(), F.col("path")).otherwise(F.concat(F.array(step), "path"))
        )
        nodes = nodes.drop("children", "bucket")
        if k:
            nodes = nodes.withColumnRenamed("below", "children")
    return nodes


def _trees(rows: DataFrame, digest: str, group: str, order: str) -> DataFrame:
    # A group's name in the tree sorts as its value does, NULL first, and is never NULL.
    return rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("place"),
        F.col(digest).alias("digest"),
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
    )


def merkle_nodes(rows: DataFrame, digest: str, group: str, order: str, fanout: int = FANOUT) -> DataFrame:
    """The manifest itself: every node of every group as ``tree, level, lo, hi, digest``."""
    out = None
    for k, level in enumerate(_levels(_ranked(_trees(rows, digest, group, order)), fanout)):
        nodes = level.select("tree", F.lit(k).alias("level"), "lo", "hi", "digest")
        out = nodes if out is None else out.unionByName(nodes)
    return out


def merkle_proofs(rows: DataFrame, digest: str, group: str, order: str, fanout: int = FANOUT) -> DataFrame:
    """Each row, whole, as ``row``, with its ``subroot``, the ``root`` and its ``path`` of siblings.

    ``digest`` names the column with the rows' digests.  ``path`` runs from the
    leaf to the root: per level the joined digests that stand ``left`` and
    ``right`` of the node.
    """
    levels = _levels(_ranked(_trees(rows, digest, group, order)), fanout)
    tops = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest", F.struct("tree", "size").alias("row"))
    upper = _levels(_ranked(tops), fanout)
    roots = _tops(upper).select("tree", "size", F.col("digest").alias("subroot"))
    start = roots.withColumn("path", F.array().cast("array<struct<left:string,right:string>>"))
    above = _with_paths(upper, start, fanout).select(
        "row.tree", "row.size", F.struct(F.col("digest").alias("own"), F.col("subroot").alias("root")).alias("subroot"), "path"
    )
    return _with_paths(levels, above, fanout).select(
        "row", F.col("subroot.own").alias("subroot"), F.col("subroot.root").alias("root"), "path"
    )


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda digest, step: _digest(step["left"], digest, step["right"]))


def proof_digest(path: Column) -> Column:
    """One digest over all siblings of a path, from the leaf to the root and from left to right."""
    return _digest(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))


def document_manifest(spark, data_dir: str) -> DataFrame:
    """Proofs for every row of ``documents``, tried on the rows and, for a third of them, on altered ones.

    An altered row has the letters A-Z of its text in lower case, which its proof has to notice.
    """
    documents = read_table(spark, data_dir, "documents")
    upper = "".join(map(chr, range(65, 91)))
    lowered = [F.translate("text", upper, upper.lower()) if c == "text" else F.col(c) for c in COLUMNS]
    altered = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 0
    rows = documents.select(
        "doc_id",
        "lang",
        row_digest([F.col(c) for c in COLUMNS]).alias("leaf"),
        F.when(altered, row_digest(lowered)).alias("altered_leaf"),
    )
    proofs = merkle_proofs(rows, "leaf", "lang", "doc_id")
    folded = fold(F.coalesce("row.altered_leaf", "row.leaf"), F.col("path"))
    return proofs.select(
        "row.doc_id", "row.leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
