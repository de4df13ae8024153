"""How pages hang together: groups that reach each other, and how closely neighbours are linked.

Pages are numbered once in order of their links, so that all later steps compare and shuffle plain numbers, and the
number itself says which of two pages has more links.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps along links that are planned together before a round is written.
STEPS = 3


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _numbered(nodes: DataFrame, order: Column) -> DataFrame:
    """``node`` and ``id``, ascending in ``order``; ids have gaps."""
    return _cut(nodes.orderBy(order).select("node", F.monotonically_increasing_id().alias("id")))


def _with_numbers(pairs: DataFrame, numbers: DataFrame) -> DataFrame:
    """Columns ``a`` and ``b`` for ``src`` and ``dst``."""
    sources, targets = numbers.select(F.col("node").alias("src"), F.col("id").alias("a")), numbers.select(F.col("node").alias("dst"), F.col("id").alias("b"))
    return pairs.join(sources, "src").join(targets, "dst").select("a", "b")


def _trim(links: DataFrame) -> DataFrame:
    """Links between pages that are both entered and left; only those can lie on a way back."""
    left, entered = links.select("a").distinct(), links.select("b").distinct()
    return links.join(entered.withColumnRenamed("b", "a"), "a", "left_semi").join(left.withColumnRenamed("a", "b"), "b", "left_semi").select("a", "b")


def _spread_least(links: DataFrame) -> DataFrame:
    """``id`` and ``colour``: the least number among all pages that reach a page, its own included."""
    nodes = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    colours = nodes.select("id", F.col("id").alias("colour"))
    total = None
    while True:
        for _ in range(STEPS):
            sent = links.join(colours.withColumnRenamed("id", "a"), "a").select(F.col("b").alias("id"), "colour")
            colours = colours.unionByName(sent).groupBy("id").agg(F.min("colour").alias("colour"))
        colours = _cut(colours)
        # Colours only ever fall, so an unchanged sum means that none did.
        now = colours.agg(F.sum(F.col("colour").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return colours
        total = now


def _ways_back(links: DataFrame, colours: DataFrame) -> DataFrame:
    """``id`` and ``colour`` of the pages from which their colour's first page can be reached."""
    found = colours.where("id = colour").select("id")
    count = None
    while True:
        for _ in range(STEPS):
            before = links.join(found.withColumnRenamed("id", "b"), "b", "left_semi").select(F.col("a").alias("id"))
            found = found.unionByName(before).distinct()
        found = _cut(found)
        now = found.count()
        if now == count:
            return colours.join(found, "id", "left_semi")
        count = now


def mutual_groups(edges: DataFrame) -> DataFrame:
    """Groups of nodes that can all reach each other, from distinct ``src, dst`` edges.

    Returns ``node, group_id, group_size, edges_in, edges_out``. Nodes that are never entered or never left are set aside first.
    Each round gives every other node the first of all nodes that reach it, and a group is what also reaches
    that one back. Numbers begin with the best linked nodes, so one round finds the large groups.
    """
    ends = edges.select(F.col("src").alias("node"), F.lit(1).alias("n_out"), F.lit(0).alias("n_in")).unionByName(
        edges.select(F.col("dst").alias("node"), F.lit(0).alias("n_out"), F.lit(1).alias("n_in"))
    )
    nodes = ends.groupBy("node").agg(F.sum("n_out").alias("n_out"), F.sum("n_in").alias("n_in"))
    numbers = _numbered(nodes, (F.col("n_out") * F.col("n_in")).desc())
    links = _cut(_with_numbers(edges, numbers))
    left, found = links.where("a <> b"), []
    size = left.count()
    while size:
        trimmed = _cut(_trim(_trim(left)))
        now = trimmed.count()
        if size - now > size // 20:  # trim on while it still removes much
            left, size = trimmed, now
            continue
        if now:
            colours = _spread_least(trimmed)
            same = trimmed.join(colours.withColumnRenamed("id", "a"), "a").join(
                colours.select(F.col("id").alias("b"), F.col("colour").alias("other")), "b"
            )
            inside = _cut(same.where("colour = other").select("a", "b"))
            found.append(_ways_back(inside, colours))
            settled = found[-1].select("id")
            left = inside.join(settled.withColumnRenamed("id", "a"), "a", "left_anti").join(settled.withColumnRenamed("id", "b"), "b", "left_anti")
            left = _cut(left.select("a", "b"))
            now = left.count()
        size = now
    alone = numbers.select("node", "id")
    if found:
        joined = alone.join(reduce(DataFrame.unionByName, found), "id", "left")
    else:
        joined = alone.withColumn("colour", F.lit(None).cast("long"))
    members = _cut(joined.select("node", "id", F.coalesce("colour", "id").alias("group")))
    groups = members.groupBy("group").agg(F.min("node").alias("group_id"), F.count("*").alias("group_size"))
    own = members.select("id", "group")
    crossing = (
        links.join(own.select(F.col("id").alias("a"), F.col("group").alias("source")), "a")
        .join(own.select(F.col("id").alias("b"), F.col("group").alias("target")), "b")
        .where("source <> target")
    )
    ends = F.array(F.struct(F.col("source").alias("group"), F.lit(1).alias("out")), F.struct(F.col("target").alias("group"), F.lit(0).alias("out")))
    counted = crossing.select(F.inline(ends)).groupBy("group").agg(F.count_if(F.col("out") == 0).alias("edges_in"), F.count_if(F.col("out") == 1).alias("edges_out"))
    return (
        members.join(groups.join(counted, "group", "left"), "group")
        .select("node", "group_id", "group_size", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("edges_in", "edges_out")])
    )


def clustering(edges: DataFrame) -> DataFrame:
    """``node, n_neighbours, n_triangles, clustering`` of every node with a neighbour; direction does not matter.

    Each pair of neighbours is kept at the node with fewer of them. Such lists stay short even at hubs, at most about the
    root of twice the number of pairs, and the nodes that both ends of a pair have in their lists close a triangle each.
    """
    pairs = edges.where("src <> dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
    pairs = _cut(pairs)
    degrees = pairs.select(F.explode(F.array("src", "dst")).alias("node")).groupBy("node").agg(F.count("*").alias("n_neighbours"))
    degrees = _cut(degrees)
    numbers = _numbered(degrees, F.col("n_neighbours"))
    links = _with_numbers(pairs, numbers).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    lists = _cut(links.groupBy("a").agg(F.collect_list("b").alias("more")))
    ends = lists.select("a", "more", F.explode("more").alias("b")).join(lists.select(F.col("a").alias("b"), F.col("more").alias("further")), "b")
    closed = ends.select("a", "b", F.array_intersect("more", "further").alias("third")).where(F.size("third") > 0)
    shares = F.concat(
        F.array(*[F.struct(F.col(c).alias("id"), F.size("third").alias("n")) for c in ("a", "b")]),
        F.transform("third", lambda c: F.struct(c.alias("id"), F.lit(1).alias("n"))),
    )
    triangles = closed.select(F.inline(shares)).groupBy("id").agg(F.sum("n").alias("n_triangles"))
    n, found = F.col("n_neighbours"), F.coalesce("n_triangles", F.lit(0)).cast("bigint")
    return (
        degrees.join(numbers, "node")
        .join(triangles, "id", "left")
        .select("node", "n_neighbours", found.alias("n_triangles"), F.when(n > 1, found / (n * (n - 1) / 2)).alias("clustering"))
    )
