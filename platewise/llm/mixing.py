"""Mixing sources to target weights with a min-cost flow.

Documents may belong to several sources.  They are aggregated by membership
pattern (the set of sources that hold them), which leaves a small graph:
patterns offer their words once for free and again at a rising cost, sources
take words up to their quota.  The cheapest flow says how often each pattern
is used; documents are then drawn in a seeded order until the flow is met.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
# Seeded order is cut into this many ranges, so that running sums of one large
# pattern are spread over many tasks.
DRAW_RANGES = 512


def source_targets(sizes: dict, weights: tuple[float, ...], total_share: float, most: float) -> dict:
    """Words wanted of each source.

    Sources in code-point order (null last) get ``weights`` in turn and share
    ``total_share`` times all words.  None gets more than ``most`` times its
    own size; the excess is shared again by weight among the others.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_names, targets = total_share * sum(sizes.values()), list(names), dict.fromkeys(names, 0.0)
    while open_names and left > 0:
        unit = left / sum(weight[s] for s in open_names)
        full = [s for s in open_names if unit * weight[s] >= most * sizes[s]]
        if not full:
            targets.update((s, unit * weight[s]) for s in open_names)
            break
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
        open_names = [s for s in open_names if s not in set(full)]
    return targets


def min_cost_flow(patterns: dict, targets: dict, repeat_costs: tuple[float, ...]) -> dict:
    """Words to take of each pattern: {pattern: words}.

    ``patterns`` maps a tuple of sources to the words it holds; use number i
    of the same words costs ``repeat_costs[i]`` each.  Successive shortest
    paths; each augmentation fills an arc.
    """
    groups: dict = {}

    def find(x):
        while groups.setdefault(x, x) != x:
            groups[x] = groups[groups[x]]
            x = groups[x]
        return x

    for members in patterns:
        for s in members[1:]:
            groups[find(s)] = find(members[0])
    parts = defaultdict(dict)
    for members, size in patterns.items():
        if members and size:
            parts[find(members[0])][members] = size
    taken = dict.fromkeys(patterns, 0)
    for part in parts.values():
        taken.update(_flow(part, targets, repeat_costs))
    return taken


def _flow(patterns: dict, targets: dict, repeat_costs: tuple[float, ...]) -> dict:
    arcs: list[list] = []  # [to, capacity left, cost]; arc i and i ^ 1 are opposite
    leaving = defaultdict(list)

    def connect(a, b, capacity, cost):
        leaving[a].append(len(arcs))
        arcs.append([b, capacity, cost])
        leaving[b].append(len(arcs))
        arcs.append([a, 0, -cost])

    for members, size in patterns.items():
        for cost in repeat_costs:
            connect("from", ("pattern", members), size, cost)
        for s in members:
            connect(("pattern", members), ("source", s), len(repeat_costs) * size, 0.0)
    for s in {s for members in patterns for s in members}:
        connect(("source", s), "to", round(targets[s]), 0.0)
    while True:
        cost, via, queue = {"from": 0.0}, {}, deque(["from"])
        while queue:
            a = queue.popleft()
            for i in leaving[a]:
                b, capacity, c = arcs[i]
                if capacity > 0 and cost[a] + c < cost.get(b, float("inf")) - 1e-9:
                    cost[b], via[b] = cost[a] + c, i
                    queue.append(b)
        if "to" not in via:
            break
        path, b = [], "to"
        while b != "from":
            path.append(via[b])
            b = arcs[via[b] ^ 1][0]
        amount = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= amount
            arcs[i ^ 1][1] += amount
    taken = dict.fromkeys(patterns, 0)
    for i in leaving["from"]:
        if i % 2 == 0:
            taken[arcs[i][0][1]] += arcs[i ^ 1][1]
    return taken


def mix_sources(documents: DataFrame, memberships: str = "sources", weights: tuple[float, ...] = (5, 2, 1),
                total_share: float = 1.5, repeat_costs: tuple[float, ...] = (0.0, 1.0),
                seed: int = 17, carry: bool = False) -> DataFrame:
    """How many words the mix takes of every document.

    Returns doc_id, ``size`` (words), ``taken`` (words taken), ``source_sizes``
    and ``targets`` (of its sources, in code-point order) and, with ``carry``,
    the whole input row as struct ``document``.

    ``memberships`` names an array column with a document's sources (null
    entries are a source of their own).  ``taken`` counts the words the mix
    takes, repeats included: every document of a pattern is used the same
    number of times, and a seeded draw adds one more use until the pattern's
    flow is met.  The last document drawn gives only its first words, so the
    sum is exact.  No document exceeds ``len(repeat_costs)`` uses.  Null and
    empty texts have size 0 and are not taken; equal rows may share a draw in
    either order.  The driver sees one row per pattern and source.
    """
    spark = documents.sparkSession
    sized = documents.select(
        "doc_id", "text", F.col(memberships).alias("_members"),
        *([F.struct("*").alias("document")] if carry else []),
    ).withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "_pattern": F.to_json(F.struct(F.array_sort(F.array_distinct(F.transform(
            F.col("_members"), lambda s: F.struct(s.isNull().alias("n"), F.coalesce(s, F.lit("")).alias("s"))
        ))).alias("m"))),
        "_draw": F.xxhash64(F.lit(seed), F.col("doc_id")),
    }).withColumn("_range", F.pmod(F.shiftright("_draw", 20), F.lit(DRAW_RANGES)).cast("int")).drop("text")
    ranges = staged(sized.groupBy("_pattern", "_range", "_members").agg(
        F.sum("size").alias("words")), "mix-sizes")
    patterns, names = defaultdict(int), {}
    for row in ranges.groupBy("_pattern").agg(F.sum("words").alias("words"), F.first("_members").alias("m")).collect():
        members = tuple(sorted(set(row.m or []), key=lambda s: (s is None, s or "")))
        patterns[members] += row.words
        names[row._pattern] = members
    sizes = defaultdict(int)
    for members, words in patterns.items():
        for s in members:
            sizes[s] += words
    targets = source_targets(dict(sizes), weights, total_share, len(repeat_costs))
    flow = min_cost_flow(dict(patterns), targets, repeat_costs)
    plan = spark.createDataFrame(
        [(p, patterns[m], int(flow[m]), [float(targets[s]) for s in m], [int(sizes[s]) for s in m])
         for p, m in names.items()],
        "_pattern string, pattern_size long, pattern_taken long, targets array<double>, source_sizes array<long>",
    )
    before = Window.partitionBy("_pattern").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranges.groupBy("_pattern", "_range").agg(F.sum("words").alias("words"))
        .withColumn("_before", F.coalesce(F.sum("words").over(before), F.lit(0))).drop("words")
    )
    within = (
        Window.partitionBy("_pattern", "_range").orderBy("_draw", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    whole = F.when(F.col("pattern_size") > 0, F.floor(F.col("pattern_taken") / F.col("pattern_size"))).otherwise(0)
    rest = F.col("pattern_taken") - F.col("_whole") * F.col("pattern_size")
    drawn = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_before") - F.coalesce(F.col("_run"), F.lit(0))))
    return (
        sized.withColumn("_run", F.sum("size").over(within))
        .join(offsets, ["_pattern", "_range"])
        .join(plan, "_pattern")
        .withColumn("_whole", whole)
        .withColumn("taken", (F.col("_whole") * F.col("size") + drawn).cast("long"))
        .select("doc_id", "size", "taken", "source_sizes", "targets", *(["document"] if carry else []))
    )
