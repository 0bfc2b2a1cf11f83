"""A manifest that fixes every row of a dataset: one digest tree per group of rows, and one over the groups.

Each two neighbours of a level give their parent, until one node is left. The tree is
stored as node rows. A row links to its ancestor ten levels up and holds the
siblings on the way there, so the way from a row to the root of a billion
takes three links, and the upper rows are a thousandth of the leaves. A
recursive query climbs from every row at once, folding its digest with the siblings that it
passes; a row is as it was if it arrives at the known root.

All work is done by Spark's own functions. Rows are numbered by sorted
partitions and blocks of 1,024 neighbours, so a group of any size is shared by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.storage import stored
from vigil.operators.joins import broadcast_if_small

LEVELS = 10  # between a stored node and the ancestor that it links to
BLOCK = 1 << LEVELS
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def field_digest(*fields: str | Column) -> Column:
    """SHA-256 (32 bytes) of fields written as ``<bytes>:<value>``, a null one as ``-``."""
    def written(field: str | Column) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(written, fields)), 256))


def digest_text(digest: str | Column) -> Column:
    """A digest, or several in a row, as lowercase hexadecimal text."""
    return F.lower(F.hex(digest))


def _parent(left: Column, right: Column) -> Column:
    """Digest of two neighbours' texts; a last node without a neighbour has a parent of its own."""
    return F.unhex(F.sha2(F.concat(digest_text(left), F.coalesce(digest_text(right), F.lit(""))), 256))


@dataclass(frozen=True)
class Manifest:
    """Stored trees: ``leaves`` (one row per dataset row), ``nodes`` above them, ``groups`` (tree, subroot), and the root."""

    leaves: DataFrame
    nodes: DataFrame
    groups: DataFrame
    root: bytes | None


def build_manifest(rows: DataFrame, folder: str) -> Manifest:
    """Trees over ``rows`` (id, group, digest, seen), written below ``folder``.

    In a group, rows stand in the order of id, then digest; groups stand in their own order, null first. A
    group of one row has that row's digest. Repeated rows are leaves of their own. ``seen`` is the
    digest that :func:`climbed` tests, ``digest`` the one that the trees are built from. An empty
    table has no root.
    """
    leaves, largest = _numbered(rows, folder)
    nodes, tops = _trees(leaves, largest, 0, folder, "rows")
    order = Window.orderBy("tree")  # one row per group
    groups = tops.select("tree", F.lit(0).cast("long").alias("over"), F.col("digest"), (F.row_number().over(order) - 1).cast("long").alias("place"))
    groups = stored(groups, folder, "groups")
    count = groups.count()
    upper, root = _trees(groups.select(F.col("over").alias("tree"), F.lit(count).cast("long").alias("size"), "place", "digest",
                                       F.struct(_subroot_id(F.col("tree")).alias("id")).alias("row")), count, 16, folder, "groups")
    first = nodes[0].select("row.*", "tree", "up", "at", "siblings")
    above = [n.select("row.id", "up", "at", "siblings") for n in (*nodes[1:], *upper)]
    union = above[0]
    for more in above[1:]:
        union = union.unionByName(more)
    top = root.select("digest").first()
    return Manifest(first, union, groups.select("tree", F.col("digest").alias("subroot")), bytes(top[0]) if top else None)


def _subroot_id(tree: Column) -> Column:
    return tree * 32 + 31


def _numbered(rows: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Leaves with their tree (the number of rows before it), its size and their place in it; the largest size."""
    order = [F.col(c).asc_nulls_first() for c in ("group", "id", "digest")]
    placed = stored(rows.select("id", "group", "digest", "seen").repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "at", F.monotonically_increasing_id()), folder, "sorted").withColumn("part", F.shiftright("at", 33))
    # One row for each partition and each group in it.
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy("group")
    parts = stored(
        placed.groupBy("part", "group").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
        .withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .select(F.col("part").alias("_part"), F.col("group").alias("_group"), "first", "start",
                F.min("start").over(group).alias("tree"), F.sum("n").over(group).alias("size")), folder, "parts")
    leaves = placed.join(broadcast_if_small(parts), (F.col("part") == F.col("_part")) & F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", "size", (F.col("at") - F.col("first") + F.col("start") - F.col("tree")).alias("place"), "digest",
        F.struct("id", F.col("digest").alias("leaf"), "seen").alias("row"))
    return leaves, parts.agg(F.max("size")).first()[0] or 0


def _trees(level: DataFrame, largest: int, mark: int, folder: str, name: str) -> tuple[list[DataFrame], DataFrame]:
    """Node rows of each tenth level, and the top of each tree (tree, digest).

    ``level`` has tree, size, place, digest and row; ``mark`` keeps the ids of the two kinds of tree apart.
    """
    steps, tops, number = [], [], 0
    while True:
        blocks = stored(_blocks(level), folder, f"{name}_{number}")
        ends = F.col("size") <= BLOCK
        above = (F.col("tree") + F.col("block") * BLOCK ** (number + 1)) * 32 + mark + number
        up = F.when(~ends, above).when(F.lit(mark == 0), _subroot_id(F.col("tree")))
        steps.append(blocks.select("tree", up.alias("up"), F.explode("members").alias("m")).select("tree", "up", "m.*"))
        tops.append(blocks.where(ends).select("tree", F.col("top").alias("digest")))
        if largest <= BLOCK:
            break
        level = blocks.where(~ends).select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"),
                                           F.col("top").alias("digest"), F.struct(above.alias("id")).alias("row"))
        largest, number = -(-largest // BLOCK), number + 1
    top = tops[0]
    for more in tops[1:]:
        top = top.unionByName(more)
    return steps, top


def _blocks(level: DataFrame) -> DataFrame:
    """Up to ten levels over each 1,024 neighbours: their top, and each member with its place and siblings.

    A sibling is null where a last node has none.
    """
    members = F.sort_array(F.collect_list(F.struct(F.pmod("place", F.lit(BLOCK)).cast("int").alias("at"), "digest", "row")))
    grouped = level.groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("block")).agg(members.alias("m"))
    # A whole tree in one block ends with its only node, another block after ten levels.
    height = F.when(F.col("size") > BLOCK, LEVELS).otherwise(F.ceil(F.log2(F.col("size").cast("double"))).cast("int"))
    levels = F.slice(F.array(*[F.lit(k) for k in range(LEVELS)]), F.lit(1), F.col("height"))

    def add(tree: Column, _: Column) -> Column:
        last = F.element_at(tree, -1)
        pairs = F.sequence(F.lit(0), F.floor((F.size(last) - 1) / 2).cast("int"))
        return F.concat(tree, F.array(F.transform(pairs, lambda i: _parent(F.get(last, i * 2), F.get(last, i * 2 + 1)))))

    def siblings(member: Column) -> Column:
        return F.transform("levels", lambda k: F.get(
            F.get("nodes", k), F.call_function("shiftright", member["at"], k).bitwiseXOR(F.lit(1))))

    built = grouped.withColumn("height", height).withColumn("levels", levels).withColumn(
        "nodes", F.aggregate("levels", F.array(F.col("m.digest")), add))
    return built.select("tree", "size", "block", F.element_at(F.element_at("nodes", -1), 1).alias("top"), F.transform(
        "m", lambda x: F.struct(x["row"].alias("row"), x["at"].alias("at"), siblings(x).alias("siblings"))).alias("members"))


_FOLD = """aggregate({siblings}, named_struct('digest', {digest}, 'at', {at}), (x, s) -> named_struct('digest', unhex(sha2(CASE
    WHEN s IS NULL THEN lower(hex(x.digest))
    WHEN x.at % 2 = 1 THEN lower(hex(concat(s, x.digest)))
    ELSE lower(hex(concat(x.digest, s))) END, 256)), 'at', shiftright(x.at, 1)), x -> x.digest)"""
_PASSED = "aggregate({siblings}, {proof}, (x, s) -> concat(x, coalesce(s, X'')))"

CLIMB = f"""
WITH RECURSIVE climb AS (
    SELECT id, leaf, tree, up, {_FOLD.format(siblings="siblings", digest="seen", at="at")} AS folded,
           {_PASSED.format(siblings="siblings", proof="X''")} AS proof
    FROM {{leaves}}
    UNION ALL
    SELECT c.id, c.leaf, c.tree, n.up, {_FOLD.format(siblings="n.siblings", digest="c.folded", at="n.at")},
           {_PASSED.format(siblings="n.siblings", proof="c.proof")}
    FROM climb c JOIN {{nodes}} n ON n.id = c.up
)
SELECT id, leaf, tree, folded, proof FROM climb WHERE up IS NULL
"""


@contextmanager
def _any_number_of_rows(spark: SparkSession) -> Iterator[None]:
    """Recursive queries stop at a million rows by default."""
    old = spark.conf.get(_ROW_LIMIT, None)
    spark.conf.set(_ROW_LIMIT, "-1")
    try:
        yield
    finally:
        spark.conf.set(_ROW_LIMIT, old) if old is not None else spark.conf.unset(_ROW_LIMIT)


def climbed(manifest: Manifest, folder: str) -> DataFrame:
    """Per row: id, leaf, subroot, proof (all siblings up to the root, 32 bytes each), folded and verified.

    ``folded`` is the root that the row's ``seen`` digest leads to, ``verified`` whether it is the manifest's.
    """
    spark = manifest.leaves.sparkSession
    with _any_number_of_rows(spark):
        found = stored(spark.sql(CLIMB, leaves=manifest.leaves.select("id", "leaf", "seen", "tree", "up", "at", "siblings"),
                                 nodes=broadcast_if_small(manifest.nodes)), folder, "climbed")
    return found.join(broadcast_if_small(manifest.groups), "tree").select(
        "id", "leaf", "subroot", "proof", "folded", (F.col("folded") == F.lit(manifest.root)).alias("verified"))
