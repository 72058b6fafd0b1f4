"""Graph construction as node and edge tables.

Bipartite links (person-group, supplier-part, member-item) are plain
DataFrames.  Projections pair the members of each group with a self-join;
groups larger than ``chunk`` members are split by a hash salt on one side and
replicated on the other, so a hot group spreads over many tasks instead of
landing in one.  Both sides are hash-partitioned on (group, salt) into an
explicit number of partitions: the link tables are small next to the pairs
they produce, and adaptive execution would otherwise coalesce them into a
single partition that then has to generate every pair.  Pairs are counted
with partial aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.session import cut_lineage

DEFAULT_CHUNK = 256
# Groups of a member up to which its pairs are written out without counting them group by group.
FEW_GROUPS = 16
# Pairs that a task makes, on average, before more tasks share the work.
TASK_PAIRS = 2_000_000


def pair_tasks(links: DataFrame, group: str) -> int:
    """Number of tasks for the pairs within groups: the session's shuffle partitions, more if each made many pairs."""
    sizes = links.groupBy(group).agg(F.count(F.lit(1)).cast("double").alias("d"))
    pairs = sizes.agg(F.sum(F.col("d") * F.col("d") / 2)).first()[0] or 0
    return max(int(links.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(pairs / TASK_PAIRS))


def _salted_sides(links: DataFrame, group: str, member: str, chunk: int):
    """Left side salted by member hash, right side replicated per salt."""
    sizes = links.groupBy(group).agg(F.count(F.lit(1)).alias("__d"))
    sized = links.join(sizes, group)
    n_salts = F.greatest(F.lit(1), F.ceil(F.col("__d") / F.lit(chunk))).cast("int")
    left = sized.withColumn("__salt", F.pmod(F.xxhash64(F.col(member)), n_salts).cast("int"))
    # Rows of a hot group come out of the join above together, so they are spread before they are copied.
    right = (sized.repartition(F.col(group), F.col(member))
             .withColumn("__salt", F.explode(F.sequence(F.lit(0), n_salts - 1))))
    return left.drop("__d"), right.drop("__d")


def pairs_within_groups(links: DataFrame, group: str, member: str, *,
                        chunk: int = DEFAULT_CHUNK, extra: list[str] | None = None,
                        condition=None, partitions: int | None = None) -> DataFrame:
    """Join the rows of each group with each other, spreading hot groups.

    Returns ``group``, ``a_<col>`` and ``b_<col>`` for ``member`` and each
    ``extra`` column.  ``condition(a, b)`` filters the pairs (by default
    ``a.member < b.member``, i.e. each unordered pair of distinct members once).
    The pairs are produced in ``partitions`` tasks (by default ``pair_tasks``).
    """
    extra = extra or []
    cols = [member, *extra]
    n = partitions or pair_tasks(links, group)
    left, right = _salted_sides(links.select(group, *cols), group, member, chunk)
    a = (left.select(group, "__salt", *[F.col(c).alias(f"a_{c}") for c in cols])
         .repartition(n, group, "__salt"))
    b = (right.select(group, "__salt", *[F.col(c).alias(f"b_{c}") for c in cols])
         .repartition(n, group, "__salt"))
    cond = condition or (lambda x, y: x[f"a_{member}"] < y[f"b_{member}"])
    joined = a.join(b, [group, "__salt"]).filter(cond(a, b))
    return joined.drop("__salt")


def _alike_members(links: DataFrame, chunk: int) -> DataFrame:
    """Members with the same groups together: ``id``, ``groups`` (sorted) and at most about ``chunk`` ``members``."""
    sets = cut_lineage(links.groupBy("m").agg(F.sort_array(F.collect_list("g")).alias("groups")))
    parts = sets.groupBy("groups").agg(F.ceil(F.count(F.lit(1)) / F.lit(chunk)).alias("parts"))
    dealt = sets.join(parts, "groups").withColumn("part", F.pmod(F.xxhash64("m"), F.col("parts")))
    return cut_lineage(dealt.groupBy("groups", "part").agg(F.collect_list("m").alias("members"))
                       .select(F.monotonically_increasing_id().alias("id"), "groups", "members"))


def _pairs_by_common_groups(links: DataFrame, chunk: int) -> DataFrame:
    """The projection of members with few groups each, written out pair by pair without counting.

    Members with the same groups are compared as one, and two such lists meet
    for good only in the first group they share.  So every pair comes up once,
    with its weight, and no pair is shuffled.
    """
    alike = _alike_members(links, chunk).withColumn("g", F.explode("groups"))

    def common(a, b):
        return F.array_intersect(a["a_groups"], b["b_groups"])
    met = pairs_within_groups(alike, "g", "id", chunk=chunk, extra=["groups", "members"], condition=lambda a, b: (
        (a["a_id"] <= b["b_id"]) & (common(a, b)[0] == a["g"])))
    pairs = (met.select("a_id", "b_id", F.size(common(met, met)).cast("long").alias("weight"), "b_members",
                        F.explode("a_members").alias("a"))
             .select("a_id", "b_id", "weight", "a", F.explode("b_members").alias("b"))
             .where("a_id < b_id or a < b"))
    return pairs.select(F.least("a", "b").alias("source"), F.greatest("a", "b").alias("target"), "weight")


def weighted_projection(links: DataFrame, group: str, member: str, *,
                        chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Connect two members by the number of distinct groups both link to.

    One row per unordered pair of distinct members: ``source`` < ``target``
    (code-point order for strings), ``weight`` = number of shared groups.

    There can be far more pairs than links, so pairs of members with at most
    ``FEW_GROUPS`` groups are written out without a shuffle.  Pairs with a
    member of more groups are counted group by group.
    """
    distinct_links = cut_lineage(links.select(F.col(group).alias("g"), F.col(member).alias("m")).where(
        F.col(group).isNotNull() & F.col(member).isNotNull()).distinct())
    busy = cut_lineage(distinct_links.groupBy("m").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > FEW_GROUPS)
                       .select("m", F.lit(True).alias("busy")))
    if not busy.limit(1).count():
        return _pairs_by_common_groups(distinct_links, chunk)
    marked = cut_lineage(distinct_links.join(busy, "m", "left").withColumn("busy", F.coalesce("busy", F.lit(False))))
    few = marked.where("not busy").select("g", "m")
    pairs = pairs_within_groups(marked, "g", "m", chunk=chunk, extra=["busy"], condition=lambda a, b: (
        (a["a_m"] < b["b_m"]) & (a["a_busy"] | b["b_busy"])))
    counted = (pairs.groupBy(F.col("a_m").alias("source"), F.col("b_m").alias("target"))
               .agg(F.count(F.lit(1)).alias("weight")))
    return counted.unionByName(_pairs_by_common_groups(few, chunk)) if few.limit(1).count() else counted


def representatives(links: DataFrame, group: str, member: str) -> DataFrame:
    """``member`` and ``representative``: the smallest member with exactly the same groups.

    Members of more than ``FEW_GROUPS`` groups stand for themselves.
    """
    distinct = cut_lineage(links.select(F.col(group).alias("g"), F.col(member).alias("m")).where(
        F.col(group).isNotNull() & F.col(member).isNotNull()).distinct())
    counted = distinct.groupBy("m").agg(F.count(F.lit(1)).alias("n"))
    sets = cut_lineage(distinct.join(counted.where(F.col("n") <= FEW_GROUPS), "m")
                       .groupBy("m").agg(F.sort_array(F.collect_list("g")).alias("groups")))
    alike = sets.join(sets.groupBy("groups").agg(F.min("m").alias("representative")), "groups").select("m", "representative")
    alone = counted.where(F.col("n") > FEW_GROUPS).select("m", F.col("m").alias("representative"))
    return alike.unionByName(alone).withColumnRenamed("m", member)


def projection_centrality(links: DataFrame, group: str, member: str, *, damping: float = 0.85,
                          tolerance: float = 1e-7) -> DataFrame:
    """Centrality of every member in the weighted projection, without building the projection.

    ``strength`` is the total weight of a member's links.  ``centrality`` is
    the share of time that a random walk spends there if it follows a link
    with probability ``damping`` (heavier links more often) and otherwise, or
    from a member without links, goes to any member.  The shares add up to 1.

    A walk to a co-member is a walk to a group and back, so each round joins
    the links twice and never pairs members.  The rounds are those of the
    conjugate gradient method; they end when every value is known to be
    within ``tolerance`` of itself.  Rows with a null member are ignored, and
    members with no group but null are without links.
    """
    distinct = cut_lineage(links.select(F.col(group).alias("g"), F.col(member).alias("m"))
                           .where(F.col(member).isNotNull()).distinct())
    # The rounds move numbers instead of texts; a group of one member links nobody.
    names = cut_lineage(distinct.select(F.col("m").alias("name")).distinct().withColumn("m", F.monotonically_increasing_id()))
    sizes = cut_lineage(distinct.where("g is not null").groupBy("g").agg((F.count(F.lit(1)) - 1).alias("others"))
                        .where("others > 0").withColumn("number", F.monotonically_increasing_id()))
    pairs = cut_lineage(distinct.withColumnRenamed("m", "name").join(sizes, "g").join(names, "name")
                        .select(F.col("number").alias("g"), "m", "others"))
    members = cut_lineage(names.select("m").join(
        pairs.groupBy("m").agg(F.count("g").alias("groups"), F.sum("others").alias("s")), "m", "left")
        .select("m", F.coalesce("groups", F.lit(0)).alias("groups"), F.coalesce("s", F.lit(0)).alias("s")))
    pairs = pairs.drop("others")
    n, alone = members.agg(F.count(F.lit(1)), F.count_if(F.col("s") == 0)).first()
    if not n:
        return names.select(F.col("name").alias(member), F.lit(0).cast("long").alias("strength"), F.lit(0.0).alias("centrality"))
    jump = (1 - damping) / n / (1 - damping * alone / n)
    linked = members.where("s > 0")
    # The unknown is centrality divided by strength, which is nearly even from the start.
    start = F.lit((1 - alone * jump)) / F.lit(max(members.agg(F.sum("s")).first()[0], 1))
    state = linked.withColumns({"x": start, "r": F.lit(None).cast("double"), "p": start})

    def applied(state: DataFrame, column: str) -> DataFrame:
        """Adds q, what the members' equations make of ``column``."""
        sums = pairs.join(state.select("m", column), "m").groupBy("g").agg(F.sum(column).alias("t"))
        back = pairs.join(sums, "g").groupBy("m").agg(F.sum("t").alias("t"))
        q = F.col("s") * F.col(column) - damping * (F.col("t") - F.col("groups") * F.col(column))
        return cut_lineage(state.join(back, "m").withColumn("q", q).drop("t"))

    state = applied(state, "x").withColumn("r", jump - F.col("q"))
    state = state.withColumn("p", F.col("r") / F.col("s"))
    size = F.sum(F.col("r") * F.col("r") / F.col("s"))
    # No value is off by more than the largest residual, relative to its strength, over 1 - damping.
    off = F.max(F.abs("r") / F.col("s")) / (1 - damping)
    now, error, least = state.agg(size, off, F.min("x")).first()
    while now and error > tolerance * least:
        state = applied(state.drop("q"), "p")
        step = now / state.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        state = state.withColumns({"x": F.col("x") + step * F.col("p"), "r": F.col("r") - step * F.col("q")})
        before, (now, error, least) = now, state.agg(size, off, F.min("x")).first()
        state = state.withColumn("p", F.col("r") / F.col("s") + now / before * F.col("p"))
    found = state.select("m", (F.col("x") * F.col("s")).alias("c"))
    return names.join(members, "m").join(found, "m", "left").select(
        F.col("name").alias(member), F.col("s").alias("strength"), F.coalesce("c", F.lit(jump)).alias("centrality"))


def ordered_cooccurrence(events: DataFrame, group: str, member: str, order: str, *,
                         chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Count ordered position pairs of members within each group.

    A group's rows are ordered by ``order``; every pair of positions i < j
    gives (member at i, member at j), so both directions and self-pairs occur.
    Rows with equal ``order`` must be identical copies.  Copies are folded into
    a multiplicity first, so the join pairs distinct events only:
    events x < y contribute mult(x) * mult(y), and the copies of one event
    contribute mult * (mult - 1) / 2 self-pairs.
    """
    folded = cut_lineage(events.groupBy(group, order, member)
                         .agg(F.count(F.lit(1)).alias("mult")))
    tasks = pair_tasks(folded, group)
    pairs = pairs_within_groups(
        folded, group, order, chunk=chunk, extra=[member, "mult"], partitions=tasks,
        condition=lambda a, b: a[f"a_{order}"] < b[f"b_{order}"])
    cross = pairs.select(
        F.col(f"a_{member}").alias("source"), F.col(f"b_{member}").alias("target"),
        F.col(group), (F.col("a_mult") * F.col("b_mult")).alias("n"))
    self_pairs = folded.where(F.col("mult") > 1).select(
        F.col(member).alias("source"), F.col(member).alias("target"), F.col(group),
        (F.col("mult") * (F.col("mult") - 1) / 2).cast("long").alias("n"))
    # Few pairs repeat, so they are dealt to as many tasks as made them and counted there.
    return (cross.unionByName(self_pairs).repartition(tasks, "source", "target")
            .groupBy("source", "target", group)
            .agg(F.sum("n").cast("long").alias("counts")))


def _distances(und: DataFrame, nodes: DataFrame) -> DataFrame:
    """``id`` and ``dist``, the steps from each node's ``component`` (its root) over edges u, v.

    One round per step of distance, each written to the checkpoint folder.
    """
    reached = cut_lineage(nodes.where("id = component").select("id", F.lit(0).cast("long").alias("dist")))
    frontier, step = reached, 0
    while frontier.limit(1).count():
        step += 1
        frontier = cut_lineage(
            und.join(frontier.select(F.col("id").alias("u")), "u", "left_semi").select(F.col("v").alias("id")).distinct()
            .join(reached, "id", "left_anti").withColumn("dist", F.lit(step).cast("long")))
        reached = cut_lineage(reached.unionByName(frontier))
    return reached


def two_colouring(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Two-colour every connected component of an undirected graph.

    ``component`` is the smallest node id of the component and ``side`` the
    parity of the shortest-path distance from it; ``is_bipartite`` is false
    for components with an edge inside one side.

    Two copies of every node, one per side, are linked across the sides by
    each edge.  A component is bipartite if its root's copies stay apart, and
    the copy a node's first copy meets tells its side.  So the number of
    rounds grows with the logarithm of a component's size.  Only components
    that turn out not to be bipartite are walked step by step.
    """
    und = cut_lineage(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
                      .unionByName(edges.select(F.col(dst).alias("u"), F.col(src).alias("v")))
                      .where("u <> v").distinct())
    nodes = (edges.select(F.col(src).alias("id")).unionByName(edges.select(F.col(dst).alias("id"))).distinct())

    def copy(name: str, side: int):
        return F.struct(F.col(name).alias("id"), F.lit(side).alias("side"))
    across = und.select(copy("u", 0).alias("src"), copy("v", 1).alias("dst"))
    met = connected_components(across).select("id.id", "id.side", F.col("component").alias("root"))
    sides = cut_lineage(met.groupBy("id").agg(
        F.min_by("root", "side").alias("first"), F.max_by("root", "side").alias("second"))
        .select("id", F.col("first.id").alias("component"), F.col("first.side").cast("long").alias("side"),
                (F.col("first") != F.col("second")).alias("is_bipartite")))
    odd = sides.where(~F.col("is_bipartite"))
    walked = _distances(und, odd).select("id", (F.col("dist") % 2).alias("walked"))
    return (nodes.join(sides, "id", "left").join(walked, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component"),
                    F.coalesce("walked", "side", F.lit(0).cast("long")).alias("side"),
                    F.coalesce("is_bipartite", F.lit(True)).alias("is_bipartite")))
