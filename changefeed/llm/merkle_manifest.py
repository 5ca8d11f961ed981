"""A manifest that proves which rows a dataset holds.

Every row is a leaf digest. Within a source, leaves ascend by id, and each run
of ``FAN_OUT`` digests is hashed into one until one is left: the source's
subroot. The subroots, ordered by source, are hashed into the root alike. A
row's proof is the digests beside it on its way to the root: with them, anyone
can compute the root from the row alone.

Only every second level is stored. Proofs are drawn from the root down: the
stored descendants of a stored node (at most ``SPAN``) regenerate the level
between, each descendant gets the digests beside it and those its node got,
and the level between is dropped again.

Digests are lower-case hex SHA-256, taken over digests as hex text. Rows with
equal ids are separate leaves, in the order of their digests; a null source is
a source of its own and comes first. An empty table has no proofs and no root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefeed.operators.graph import write_table
from changefeed.operators.numbering import number_rows

FAN_OUT = 16
SPAN = FAN_OUT ** 2
_PATH = "array<struct<left: string, right: string>>"


def row_digest(*values: Column | str) -> Column:
    """Digest of a row's values in order: ``-`` for a null, else the length
    in UTF-8 bytes, a colon and the value."""
    def part(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*map(part, values)), 256)


def _joined(digests: Column, start: Column | int = 1, length: Column | int = SPAN) -> Column:
    return F.array_join(F.slice(digests, start, length), "")


def _level_between(digests: Column) -> Column:
    """One digest for each run of ``FAN_OUT``."""
    last = F.floor((F.size(digests) - 1) / FAN_OUT).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda run: F.sha2(_joined(digests, run * FAN_OUT + 1, FAN_OUT), 256))


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Trees over leaves (``tree``, ``at`` from 0, ``digest``, ``row``, and
    ``nodes``, the leaves of the tree): the stored subtrees of each level,
    lowest first, and the tops (``tree``, ``digest``)."""
    levels, most = [], nodes.agg(F.max("nodes")).first()[0] or 1
    while True:
        # At most SPAN members come together in a group.
        subtrees = nodes.groupBy("tree", F.expr(f"at div {SPAN}").alias("at")).agg(
            F.sort_array(F.collect_list(F.struct("at", "digest", "row"))).alias("members"), F.first("nodes").alias("nodes"))
        levels.append(write_table(subtrees, "subtrees"))
        digests = F.col("members.digest")
        top = (F.when(F.col("nodes") == 1, digests[0])
               .when(F.col("nodes") <= FAN_OUT, F.sha2(_joined(digests), 256))
               .otherwise(F.sha2(_joined(_level_between(digests)), 256)))
        nodes = levels[-1].select("tree", "at", top.alias("digest"), F.lit(None).cast("string").alias("row"),
                                  F.ceil(F.col("nodes") / SPAN).alias("nodes"))
        most = -(-most // SPAN)
        if most == 1:
            return levels, write_table(nodes.select("tree", "digest"), "tree-tops")


def _descend(paths: DataFrame, subtrees: DataFrame) -> DataFrame:
    """The members of ``subtrees``, each with its path to the root, given the
    paths of the nodes above them (``tree``, ``at``, ``path``)."""
    opened = subtrees.join(paths, ["tree", "at"]).withColumn("digests", F.col("members.digest")).withColumn(
        "between", F.when(F.col("nodes") > FAN_OUT, _level_between(F.col("digests"))))
    digests, between = F.col("digests"), F.col("between")

    def beside(i: Column) -> Column:
        run = F.floor(i / FAN_OUT).cast("int")
        start = run * FAN_OUT
        in_run = F.struct(_joined(digests, start + 1, i - start).alias("left"),
                          _joined(digests, i + 2, start + FAN_OUT - 1 - i).alias("right"))
        of_run = F.struct(_joined(between, F.lit(1), run).alias("left"), _joined(between, run + 2).alias("right"))
        return (F.when(F.col("nodes") == 1, F.array().cast(_PATH)).when(between.isNull(), F.array(in_run))
                .otherwise(F.array(in_run, of_run)))

    members = F.transform("members", lambda member, i: F.struct(
        member["at"].alias("at"), member["digest"].alias("digest"), member["row"].alias("row"),
        F.concat(beside(i), F.col("path")).alias("path")))
    return opened.select("tree", F.explode(members).alias("member")).select("tree", "member.*")


@dataclass
class Manifest:
    """Stored levels of the trees of all sources and of the tree over them."""

    leaves: list[DataFrame]
    subroots: DataFrame
    sources: list[DataFrame]
    root: DataFrame

    def proofs(self) -> DataFrame:
        """Every row (``row``) with its ``leaf`` digest, the ``subroot`` of its
        source, the ``root``, and its ``path``: for each level up to the root,
        the joined digests to the left and to the right."""
        paths = self.root.select("tree", F.lit(0).cast("long").alias("at"), F.array().cast(_PATH).alias("path"))
        for level in reversed(self.sources):
            paths = _descend(paths, level)
        tops = paths.select(F.col("row").alias("tree"), F.lit(0).cast("long").alias("at"), "path")
        paths = tops
        for level in reversed(self.leaves):
            paths = _descend(paths, level)
        ends = self.subroots.select("tree", F.col("digest").alias("subroot")).crossJoin(
            F.broadcast(self.root.select(F.col("digest").alias("root"))))
        return paths.join(ends, "tree").select("row", F.col("digest").alias("leaf"), "subroot", "root", "path")


def build_manifest(rows: DataFrame, source: str, row_id: str, leaf: str) -> Manifest:
    """The manifest of ``rows`` with digests in ``leaf``. All columns stay
    with the leaves and come back with their proofs, so keep them few."""
    # Written first: dealing rows into ranges reads them twice.
    placed = number_rows(write_table(rows, "leaves"), [source], [F.col(row_id).asc_nulls_first(), F.col(leaf)], "_at", "_nodes")
    levels, subroots = _climb(placed.select(
        F.struct(F.col(source).alias("source")).alias("tree"), F.col("_at").alias("at"), F.col(leaf).alias("digest"),
        F.struct(*rows.columns).alias("row"), F.col("_nodes").alias("nodes")))
    ordered = number_rows(subroots, [], [F.col("tree.source").asc_nulls_first()], "at", "nodes")
    sources, root = _climb(ordered.select(F.lit(0).alias("tree"), "at", "digest", F.col("tree").alias("row"), "nodes"))
    return Manifest(levels, subroots, sources, root)


def proof_text(path: Column | str) -> Column:
    """All digests of a proof, level by level, from left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), "")


def fold(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf digest leads to with a proof."""
    def step(digest: Column, level: Column) -> Column:
        return F.sha2(F.concat(level["left"], digest, level["right"]), 256)

    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, step)
