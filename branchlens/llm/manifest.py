"""A Merkle manifest of a table: one root digest, and for every row a proof that leads to it.

Rows are leaves. The leaves of each group (a source, say) form a tree of runs of three, and
the groups' own roots form one more such tree. Every node but the root is stored as a row
that names its parent and holds the digests of its siblings. A recursive query then climbs
from all leaves at once: each step looks up the node that a leaf has reached, folds the
siblings into its digest, and goes on from the parent. Whoever holds the root alone can so
tell which rows still are what they were.

Most nodes have few leaves below them and are joined by shuffling. The few nodes under which
more than one in ``BUSY_SHARE`` of all leaves lie would each draw that many rows into one
task; their number is bounded, so the rest of the climb has them broadcast.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.operators.ids import dense_ids, dense_ids_sorted
from branchlens.operators.joins import lookup_join
from branchlens.session import scratch_path

#: So many neighbouring nodes share a parent.
RUN = 3
#: Nodes with more than this part of all leaves below them are broadcast: a few times as many at most.
BUSY_SHARE = 20_000
#: Levels of up to so many nodes are written by one task.
SMALL_LEVEL = 20_000
#: A node's number is its level times this, plus its place. No tree of runs of three has 40 levels.
_LEVEL = 1 << 48
_TOP_LEVEL = 40


class Manifest(NamedTuple):
    """``leaves``: leaf_no, the rows' columns, subroot. ``nodes``: node, parent, before, after, weight."""

    leaves: DataFrame
    nodes: DataFrame
    root: str | None
    rows: int


def digest_of(*fields: str | Column) -> Column:
    """SHA-256 of the fields in order, as binary: '-' for a null, else UTF-8 length, ':' and the value as text."""
    parts = []
    for field in fields:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def as_text(digest: str | Column) -> Column:
    """Binary digests as lower-case hexadecimal text."""
    return F.lower(F.hex(digest))


def _stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _parents(rows: DataFrame) -> DataFrame:
    """The nodes one level above the stored ``rows``."""
    return rows.where("first").select(
        F.col("parent").alias("node"), "tree", F.col("above").alias("place"), F.col("parent_width").alias("width"),
        F.col("parent_digest").alias("digest"), F.col("parent_weight").alias("weight"))


def _grow(spark: SparkSession, nodes: DataFrame, widest: int, total: int, level: int, path: str) -> tuple[DataFrame | None, DataFrame]:
    """Builds all levels above ``nodes`` and returns the stored node rows and each tree's root.

    ``nodes`` has node, tree (a number below all places of later trees), place (0 to width - 1
    in its tree), width, digest and weight; ``widest`` is the largest width.
    """
    paths, stored, roots = [], None, nodes.where("width = 1")
    while widest > 1:
        level, widest, total = level + 1, -(-widest // RUN), -(-total // RUN)
        run = F.array_sort(F.collect_list(F.struct("place", "node", "digest", "weight")))
        runs = nodes.where("width > 1").groupBy("tree", "width", F.floor(F.col("place") / RUN).alias("above")).agg(run.alias("run"))
        joined = F.array_join(F.transform("run", lambda n: as_text(n["digest"])), "")
        runs = runs.withColumn("parent_digest", F.unhex(F.sha2(joined, 256))).withColumn(
            "parent_weight", F.aggregate("run", F.lit(0).cast("long"), lambda sum_, n: sum_ + n["weight"]))

        def siblings(earlier: bool) -> Column:
            chosen = F.filter("run", lambda n: n["place"] < F.col("child.place") if earlier else n["place"] > F.col("child.place"))
            return F.unhex(F.array_join(F.transform(chosen, lambda n: F.hex(n["digest"])), ""))

        rows = runs.withColumn("child", F.explode("run")).select(
            F.col("child.node").alias("node"), (F.lit(level * _LEVEL) + F.col("tree") + F.col("above")).alias("parent"),
            siblings(True).alias("before"), siblings(False).alias("after"), F.col("child.weight").alias("weight"),
            "parent_digest", "parent_weight", "tree", "above", F.ceil(F.col("width") / RUN).alias("parent_width"),
            (F.col("child.place") % RUN == 0).alias("first"))
        paths.append(f"{path}/level-{level:02d}")
        nodes = _parents(_stored(rows.coalesce(1) if total <= SMALL_LEVEL else rows, paths[-1]))
    if paths:
        # One scan of all levels: every step of the climb plans and compiles it anew.
        stored = spark.read.schema(rows.schema).parquet(*paths)
        roots = roots.unionAll(_parents(stored).where("width = 1"))
    return stored, roots


def build_manifest(rows: DataFrame, group: str, order: str, digest: str) -> Manifest:
    """Builds the tree over ``rows``, which stay as they are and get leaf_no, node and subroot.

    Within a group, leaves ascend by ``order`` (nulls first, ties by digest); groups ascend
    by name, null first and then by their UTF-8 bytes. ``digest`` names a binary column. An
    empty table has no root. Columns named leaf_no, node or subroot are replaced.
    """
    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, "manifest")
    rows = _stored(rows.drop("leaf_no", "node", "subroot"), f"{path}/rows")
    # The last key spreads rows that are equal throughout.
    leaves = dense_ids_sorted(rows, [F.col(group), F.col(order), F.col(digest), F.monotonically_increasing_id()], "leaf_no")
    leaves = leaves.withColumn("leaf_no", F.col("leaf_no") - 1).withColumn("_group", F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("-")))
    groups = leaves.groupBy("_group").agg(F.min("leaf_no").alias("_start"), F.count("*").alias("_width"))
    groups = _stored(dense_ids(groups, ["_start"], "_group_no"), f"{path}/groups")
    n_groups, widest, total = groups.agg(F.count("*"), F.max("_width"), F.sum("_width")).first()
    if not n_groups:
        no_root = F.lit(None).cast("string")
        return Manifest(leaves.drop("_group").withColumn("node", F.col("leaf_no")).withColumn("subroot", no_root), None, None, 0)
    leaves = lookup_join(leaves, groups, ["_group"], "inner", salt_source="leaf_no")
    bottom = leaves.select(
        F.col("leaf_no").alias("node"), F.col("_start").alias("tree"), (F.col("leaf_no") - F.col("_start")).alias("place"),
        F.col("_width").alias("width"), F.col(digest).alias("digest"), F.lit(1).cast("long").alias("weight"))
    nodes, subroots = _grow(spark, bottom, widest, total, 0, f"{path}/nodes")
    named = subroots.join(groups.withColumnRenamed("_start", "tree"), "tree").select(
        "node", "digest", "weight", (F.col("_group_no") - 1).alias("place"), "_group")
    named = _stored(named, f"{path}/subroots")
    top = named.select("node", F.lit(0).cast("long").alias("tree"), "place", F.lit(n_groups).cast("long").alias("width"), "digest", "weight")
    above, root = _grow(spark, top, n_groups, n_groups, _TOP_LEVEL, f"{path}/nodes")
    parts = [n for n in (nodes, above) if n is not None]
    known = parts[0].unionAll(parts[-1]) if len(parts) == 2 else parts[0] if parts else None
    if known is not None:
        known = known.select("node", "parent", "before", "after", "weight", "parent_weight")
    leaves = lookup_join(leaves, named.select("_group", as_text("digest").alias("subroot")), ["_group"], "inner", salt_source="leaf_no")
    leaves = leaves.withColumn("node", F.col("leaf_no")).drop("_group", "_start", "_width", "_group_no")
    return Manifest(leaves, known, root.select(as_text("digest")).first()[0], total)


_CLIMB = """
WITH RECURSIVE climb (leaf_no, step, node, digest, siblings, weight) AS (
    SELECT leaf_no, step, node, digest, siblings, weight FROM {reached}
    UNION ALL
    SELECT /*+ {hint}(n) */ c.leaf_no, c.step + 1, n.parent,
        unhex(sha2(lower(concat(hex(n.before), hex(c.digest), hex(n.after))), 256)),
        concat(n.before, n.after), n.parent_weight
    FROM climb c JOIN {nodes} n ON n.node = c.node
)
SELECT * FROM climb
"""


def _climb(reached: DataFrame, nodes: DataFrame, hint: str, path: str) -> DataFrame:
    """Stores what the recursive query finds; its usual limit of rows does not fit whole tables."""
    spark, name = reached.sparkSession, "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        return _stored(spark.sql(_CLIMB.replace("{hint}", hint), reached=reached, nodes=nodes), path)
    finally:
        spark.conf.set(name, before)


def check_rows(manifest: Manifest, claimed: str) -> DataFrame:
    """Folds the binary digests in the column ``claimed`` of the leaves up to a root each.

    Returns the leaves with ``proof`` (the siblings' digests on the way, left to right and
    upwards, as one text), ``folded_root`` and ``verified``: whether that is the manifest's root.
    """
    path = scratch_path(manifest.leaves.sparkSession, "proofs")
    leaves = manifest.leaves
    start = leaves.select("leaf_no", F.lit(0).alias("step"), "node", F.col(claimed).alias("digest"),
                          F.lit(b"").alias("siblings"), F.lit(1).cast("long").alias("weight"))
    if manifest.nodes is None:
        steps = start
    else:
        most, climbed = manifest.rows // BUSY_SHARE, []
        if most:
            climbed.append(_climb(start, manifest.nodes.where(F.col("weight") <= most), "MERGE", f"{path}/low"))
            start = climbed[0].where(F.col("weight") > most)
            climbed[0] = climbed[0].where(F.col("weight") <= most)
        climbed.append(_climb(start, manifest.nodes.where(F.col("weight") > most), "BROADCAST", f"{path}/high"))
        steps = climbed[0].unionAll(climbed[-1]) if most else climbed[0]
    way = F.array_sort(F.collect_list(F.struct("step", "siblings", "digest")))
    proofs = steps.groupBy("leaf_no").agg(way.alias("way")).select(
        "leaf_no", F.array_join(F.transform("way", lambda s: as_text(s["siblings"])), "").alias("proof"),
        as_text(F.element_at("way", -1)["digest"]).alias("folded_root"))
    return leaves.drop("proof", "folded_root", "verified").join(proofs, "leaf_no").withColumn("verified", F.col("folded_root") == F.lit(manifest.root))
