"""Reporting-hierarchy operators: depth, ancestors, roots, cycles, subtree totals.

The hierarchy is the set of distinct ``(employee_id, boss)`` pairs with a
non-NULL boss; a root names itself as boss and an id with several bosses
follows each of them.  Chains of single bosses are followed by pointer
doubling: each round doubles how far every pointer reaches, so rounds grow
with the logarithm of the depth.  What lies on cycles or above ids with
several bosses is a small part and is worked on apart, level by level.  Each
round's result is reliably checkpointed, so the plan stays flat and a lost
executor only repeats one round.  Nothing is collected; the loops test
emptiness with a limited count.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgframe.runtime import bounded_tasks, cut_lineage


def edges(employee: DataFrame) -> DataFrame:
    """Distinct (employee_id, boss) pairs with a non-NULL boss."""
    return employee.filter(F.col("boss").isNotNull()).select("employee_id", "boss").distinct()


def _is_empty(df: DataFrame) -> bool:
    return df.limit(1).count() == 0


def _persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _cut(df: DataFrame) -> DataFrame:
    """Checkpoints a round's result; unions would otherwise double its partitions every round."""
    conf = df.sparkSession.conf
    usual = conf.get("spark.sql.shuffle.partitions")
    return cut_lineage(df.coalesce(int(conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", usual))))


# Per-round parts kept before they are merged into one checkpointed table, so
# later rounds do not scan an ever-growing list of small checkpoint files.
COMPACT_EVERY = 4


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _compact(parts: list[DataFrame]) -> list[DataFrame]:
    """Merge the parts into one checkpointed table once there are enough of them."""
    if len(parts) < COMPACT_EVERY:
        return parts
    return [_cut(_union_all(parts))]


def org_depth(employee: DataFrame) -> DataFrame:
    """Depth below the nearest root (0 for roots); NULL when no root is reachable.

    Breadth-first from the roots: a node first reached in round ``d`` has
    depth ``d``, which is the smallest depth over all of its bosses.  Each
    round's new nodes are checkpointed once; earlier rounds are not rewritten.
    """
    e = _persisted(edges(employee))
    links = e.filter(F.col("employee_id") != F.col("boss"))
    frontier = _cut(e.filter(F.col("employee_id") == F.col("boss")).select("employee_id", F.lit(0).alias("depth")).distinct())
    levels = [frontier]
    level = 0
    while not _is_empty(frontier):
        level += 1
        nxt = (
            links.join(frontier.select(F.col("employee_id").alias("boss")), "boss", "left_semi")
            .select("employee_id").distinct()
            .join(_union_all(levels).select("employee_id"), "employee_id", "left_anti")
            .withColumn("depth", F.lit(level))
        )
        frontier = _cut(nxt)
        levels = _compact(levels + [frontier])
    ids = employee.select("employee_id").distinct()
    out = ids.join(_union_all(levels), "employee_id", "left").select("employee_id", F.col("depth").cast("int"))
    e.unpersist()
    return out


def _closure_general(links: DataFrame, onward: DataFrame | None = None) -> DataFrame:
    """Semi-naive closure over non-self edges ``(employee_id, boss)``, any graph shape.

    Pairs start with ``links`` and go on along ``onward`` (by default the same
    edges).  Each round extends the pairs found in the previous round by one edge and
    keeps those not seen before (an anti-join against all pairs so far), so
    rounds equal the longest shortest path, ``levels`` is the fewest hops and
    cycles end.  Pairs where an id reaches itself around a cycle are kept.
    """
    step = (links if onward is None else onward).select(F.col("employee_id").alias("ancestor"), F.col("boss").alias("next_ancestor"))
    delta = _cut(links.select("employee_id", F.col("boss").alias("ancestor"), F.lit(1).alias("levels")))
    rounds = [delta]
    level = 1
    while True:
        level += 1
        known = _union_all(rounds).select("employee_id", "ancestor")
        ext = (
            delta.join(step, "ancestor")
            .select("employee_id", F.col("next_ancestor").alias("ancestor"))
            .distinct()
            .join(known, ["employee_id", "ancestor"], "left_anti")
            .withColumn("levels", F.lit(level))
        )
        delta = _cut(ext)
        if _is_empty(delta):
            break
        rounds = _compact(rounds + [delta])
    return _union_all(rounds)


def _closure_from_roots(links: DataFrame, roots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of every id whose single-boss chain reaches a root, built top-down.

    Round ``k`` reaches the ids ``k`` levels below a root; each inherits its
    boss's pairs one level further plus the boss itself.  With one boss per id
    and no cycle on these chains a pair can never be found twice, so no
    anti-join is needed, and each round joins only the newly reached ids with
    the pairs of the previous round.  Returns the pairs and the reached ids.
    """
    frontier = _cut(roots.select("employee_id"))
    reached = [frontier]
    pairs: list[DataFrame] = []
    previous = None
    level = 0
    while True:
        level += 1
        children = links.join(frontier.select(F.col("employee_id").alias("boss")), "boss")
        direct = children.select("employee_id", F.col("boss").alias("ancestor"), F.lit(1).alias("levels"))
        if previous is not None:
            inherited = children.join(
                previous.select(F.col("employee_id").alias("boss"), "ancestor", "levels"), "boss"
            ).select("employee_id", "ancestor", (F.col("levels") + 1).alias("levels"))
            direct = direct.unionByName(inherited)
        new_pairs = _cut(direct)
        if _is_empty(new_pairs):
            break
        # The ids reached this round are the ones paired with their direct boss.
        frontier = new_pairs.filter(F.col("levels") == 1).select("employee_id")
        reached = _compact(reached + [frontier])
        pairs = _compact(pairs + [new_pairs])
        previous = new_pairs
    return (_union_all(pairs) if pairs else None), _union_all(reached)


def _several_bosses(links: DataFrame) -> DataFrame:
    """Ids with two or more bosses besides themselves."""
    return links.groupBy("employee_id").agg(F.count(F.lit(1)).alias("bosses")).where("bosses > 1").select("employee_id")


def closure(employee: DataFrame) -> DataFrame:
    """All (employee_id, ancestor, levels) pairs reachable by one or more boss steps.

    ``levels`` is the fewest hops.  Self steps (a root naming itself) are not
    followed.  Ids whose chain of single bosses ends, at a root or at a boss
    with no boss, are expanded top-down without duplicate checks.  Only ids
    with several bosses, those below them, and those whose chain enters a
    cycle go through the general method.
    """
    links = _persisted(edges(employee).filter("employee_id <> boss"))
    several = _several_bosses(links)
    single = _persisted(links.join(several, "employee_id", "left_anti"))
    tops = links.select(F.col("boss").alias("employee_id")).distinct().join(links, "employee_id", "left_anti")
    tree, reached = _closure_from_roots(single, tops)
    rest = _closure_general(links.join(reached, "employee_id", "left_anti"), links)
    found = rest if tree is None else tree.unionByName(rest)
    single.unpersist()
    links.unpersist()
    return found.filter("employee_id <> ancestor")


def reporting_chain(employee: DataFrame) -> DataFrame:
    return closure(employee).select("employee_id", "ancestor", F.col("levels").cast("int"))


def follow_chains(links: DataFrame) -> DataFrame:
    """``employee_id`` and ``top``, the last id of its chain of bosses; NULL if the chain enters a cycle.

    ``links`` holds one boss for each id.  Pointers double their reach every
    round.  A chain that ends has people at every distance from its end, so
    once a round brings nobody to an end, all that are left run in circles.
    """
    heads = links.select(F.col("employee_id").alias("boss"), F.lit(True).alias("goes_on"))
    state = links.join(heads, "boss", "left")
    state = _cut(state.select("employee_id", F.col("boss").alias("at"), F.col("goes_on").isNull().alias("ended")))
    waiting = state.where("not ended").count()
    while waiting:
        onward = state.select(F.col("employee_id").alias("at"), F.col("at").alias("next"), F.col("ended").alias("next_ended"))
        moved = state.where("not ended").join(onward, "at").select(
            "employee_id", F.col("next").alias("at"), F.col("next_ended").alias("ended")
        )
        state = _cut(state.where("ended").unionByName(moved))
        before, waiting = waiting, state.where("not ended").count()
        if waiting == before:
            break
    return state.select("employee_id", F.when(F.col("ended"), F.col("at")).alias("top"))


def _with_ancestors(links: DataFrame, ids: DataFrame) -> DataFrame:
    """``ids`` and everyone above them."""
    frontier = _cut(ids.select("employee_id").distinct())
    found = [frontier]
    while not _is_empty(frontier):
        above = links.join(frontier, "employee_id", "left_semi").select(F.col("boss").alias("employee_id")).distinct()
        frontier = _cut(above.join(_union_all(found), "employee_id", "left_anti"))
        found = _compact(found + [frontier])
    return _union_all(found)


def _trim(links: DataFrame) -> DataFrame:
    """Drops edges that lie on no cycle because nobody stands below them or nobody above, until none is left to drop."""
    left = links.count()
    while left:
        links = _cut(
            links.join(links.select(F.col("employee_id").alias("boss")).distinct(), "boss", "left_semi")
            .join(links.select(F.col("boss").alias("employee_id")).distinct(), "employee_id", "left_semi")
        )
        before, left = left, links.count()
        if left == before:
            break
    return links.select("employee_id", "boss")


def _spread(links: DataFrame, start: DataFrame) -> DataFrame:
    """The largest ``colour`` that reaches each id along ``links`` from the ids in ``start``."""
    delta = _cut(start)
    parts = [delta]
    while not _is_empty(delta):
        offers = links.join(delta, "employee_id").groupBy(F.col("boss").alias("employee_id")).agg(F.max("colour").alias("colour"))
        known = _union_all(parts).groupBy("employee_id").agg(F.max("colour").alias("known"))
        better = offers.join(known, "employee_id", "left").where("known IS NULL OR colour > known")
        delta = _cut(better.select("employee_id", "colour"))
        parts = _compact(parts + [delta])
    return _cut(_union_all(parts).groupBy("employee_id").agg(F.max("colour").alias("colour")))


def cycles(links: DataFrame) -> DataFrame:
    """``employee_id`` and ``cycle`` of everyone who can reach themselves; people who reach each other share it.

    Only ids that run in circles and the ancestors of ids with several bosses
    can lie on a cycle.  Of these, edges with an open end are trimmed away.
    Every id then takes the largest id that reaches it as its colour; ids of
    a colour that also reach the id it is named for form one cycle.  The
    others go into the next turn.
    """
    several = _several_bosses(links)
    chains = follow_chains(links.join(several, "employee_id", "left_anti"))
    suspects = chains.where("top IS NULL").select("employee_id").unionByName(_with_ancestors(links, several))
    left = _trim(_cut(links.join(suspects.distinct(), "employee_id", "left_semi")))
    found = links.select("employee_id", F.col("boss").alias("cycle")).limit(0)
    while not _is_empty(left):
        ids = left.select("employee_id").distinct()
        colours = _spread(left, ids.withColumn("colour", F.col("employee_id")))
        inside = (
            left.join(colours, "employee_id")
            .join(colours.select(F.col("employee_id").alias("boss"), F.col("colour").alias("boss_colour")), "boss")
            .where("colour = boss_colour")
        )
        # Backwards from the id that names the colour: whoever is met can reach it.
        backwards = _cut(inside.select(F.col("boss").alias("employee_id"), F.col("employee_id").alias("boss")))
        members = _spread(backwards, colours.where("employee_id = colour"))
        found = found.unionByName(members.withColumnRenamed("colour", "cycle"))
        left = _trim(_cut(
            left.join(members, "employee_id", "left_anti")
            .join(members.select(F.col("employee_id").alias("boss")), "boss", "left_anti")
        ))
    # An id that is the only one of its colour does not reach itself.
    sizes = found.groupBy("cycle").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return _cut(found.join(sizes, "cycle").select("employee_id", "cycle", "size"))


def boss_cycles(employee: DataFrame) -> DataFrame:
    """Ids that reach themselves in two or more steps, with the number of ids that they reach and that reach them."""
    links = _persisted(edges(employee).filter("employee_id <> boss"))
    with bounded_tasks(links.sparkSession, links.count()):
        found = cycles(links)
    links.unpersist()
    return found.select("employee_id", F.col("size").cast("int").alias("cycle_size"))


TOTALS = ("people", "paid", "salary")
# Rows of one key that a single task of a join may get.
CROWD = 100_000


def _pointers_doubled(pointers: DataFrame) -> DataFrame:
    """``employee_id`` and the ``up`` of its ``up``; pointers that lead nowhere from there are dropped.

    Most people of a large company point to the few at its top, whose rows
    would all meet in one task.  Ids that more than :data:`CROWD` rows point to
    are few, so what they point to is sent to every task instead.
    """
    onward = pointers.select(F.col("employee_id").alias("up"), F.col("up").alias("next"))
    crowded = F.broadcast(pointers.groupBy("up").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWD).select("up"))
    met = pointers.join(crowded, "up", "left_anti").join(onward, "up").unionByName(
        pointers.join(F.broadcast(onward.join(crowded, "up", "left_semi")), "up")
    )
    return met.select("employee_id", F.col("next").alias("up"))


def _forest_totals(people: DataFrame, links: DataFrame) -> DataFrame:
    """Sums of :data:`TOTALS` over each id and all below it, where every id has one boss at most and none is on a cycle.

    After round k an id has the sums of those less than 2**k steps below it
    and, unless it stands higher, a pointer 2**k steps up, along which it hands
    its sums on.
    """
    sums = _cut(people.select("employee_id", *TOTALS))
    pointers = _cut(links.select("employee_id", F.col("boss").alias("up")))
    while not _is_empty(pointers):
        handed = sums.join(pointers, "employee_id").groupBy(F.col("up").alias("employee_id")).agg(
            *(F.sum(t).alias(f"more_{t}") for t in TOTALS)
        )
        sums = _cut(sums.join(handed, "employee_id", "left").select(
            "employee_id", *((F.col(t) + F.coalesce(f"more_{t}", F.lit(0))).alias(t) for t in TOTALS)
        ))
        pointers = _cut(_pointers_doubled(pointers))
    return sums


def totals_below(employee: DataFrame) -> DataFrame:
    """Per manager: ``people`` below, how many of them are ``paid``, and their ``salary`` total.

    A cycle counts as one person with the sums of its members.  Where every
    id has one boss, sums are handed upwards.  Ids with several bosses and
    their ancestors are the exception: what hangs below each of them by
    single bosses is summed first, and only among them are pairs formed, so
    that nobody counts twice.
    """
    links = _persisted(edges(employee).filter("employee_id <> boss"))
    with bounded_tasks(links.sparkSession, links.count()):
        totals = _cut(_totals_below(employee, links))
    links.unpersist()
    return totals


def _totals_below(employee: DataFrame, links: DataFrame) -> DataFrame:
    """:func:`totals_below` for the given ``links`` of people to their bosses."""
    pay = employee.groupBy("employee_id").agg(F.max("salary").alias("salary"))
    ids = links.select("employee_id").unionByName(links.select(F.col("boss").alias("employee_id"))).distinct()
    on_cycle = cycles(links)
    people = _cut(ids.join(pay, "employee_id", "left").join(on_cycle, "employee_id", "left").select(
        "employee_id", F.coalesce("cycle", "employee_id").alias("unit"), F.lit(1).cast("long").alias("people"),
        F.col("salary").isNotNull().cast("long").alias("paid"), F.coalesce("salary", F.lit(0)).cast("decimal(20,2)").alias("salary"),
    ))
    unit = on_cycle.select("employee_id", "cycle")
    above = unit.select(F.col("employee_id").alias("boss"), F.col("cycle").alias("boss_cycle"))
    joined = links.join(unit, "employee_id", "left").join(above, "boss", "left").select(
        F.coalesce("cycle", "employee_id").alias("employee_id"), F.coalesce("boss_cycle", "boss").alias("boss")
    )
    units = _cut(joined.where("employee_id <> boss").distinct())
    shared = _cut(_with_ancestors(units, _several_bosses(units)))

    sizes = people.groupBy(F.col("unit").alias("employee_id")).agg(*(F.sum(t).cast("decimal(20,2)" if t == "salary" else "long").alias(t) for t in TOTALS))
    hanging = _forest_totals(sizes, units.join(shared, "employee_id", "left_anti"))
    if not _is_empty(shared):
        pairs = _closure_general(units.join(shared, "employee_id", "left_semi")).select("employee_id", "ancestor")
        pairs = pairs.unionByName(shared.select("employee_id", F.col("employee_id").alias("ancestor")))
        summed = hanging.join(pairs, "employee_id").groupBy(F.col("ancestor").alias("employee_id")).agg(*(F.sum(t).alias(t) for t in TOTALS))
        hanging = hanging.join(shared, "employee_id", "left_anti").unionByName(summed)
    whole = hanging.select(F.col("employee_id").alias("unit"), *(F.col(t).alias(f"all_{t}") for t in TOTALS))
    return people.join(whole, "unit").select(
        F.col("employee_id").alias("manager"), *((F.col(f"all_{t}") - F.col(t)).alias(t) for t in TOTALS)
    ).where("people > 0")


def headcount_under_manager(employee: DataFrame) -> DataFrame:
    """Distinct people below each manager."""
    return totals_below(employee.withColumn("salary", F.lit(None).cast("decimal(10,2)"))).select(
        "manager", F.col("people").alias("headcount")
    )


def salary_under_manager(employee: DataFrame) -> DataFrame:
    """People below each manager and their salary total (each id's largest salary)."""
    total = F.when(F.col("paid") > 0, F.col("salary")).cast("decimal(20,2)")
    return totals_below(employee).select("manager", "people", total.alias("total"))


def raises_to_boss_level(employee: DataFrame) -> DataFrame:
    """The smallest raises after which nobody earns more than a direct boss: employee_id, salary, new_salary.

    A boss needs the highest salary of all people below, so the highest one is
    passed upwards, each round only by those who were raised in the last.
    People without a salary take no part and pass nothing on.
    """
    pay = _cut(employee.groupBy("employee_id").agg(F.max("salary").alias("salary")).where("salary IS NOT NULL"))
    paid_bosses = pay.select(F.col("employee_id").alias("boss"))
    links = _persisted(
        edges(employee).where("employee_id <> boss").join(pay, "employee_id", "left_semi").join(paid_bosses, "boss", "left_semi")
    )
    highest = _spread(links, pay.withColumnRenamed("salary", "colour"))
    links.unpersist()
    return pay.join(highest, "employee_id").where("colour > salary").select("employee_id", "salary", F.col("colour").alias("new_salary"))


def org_root(employee: DataFrame) -> DataFrame:
    """The smallest root reachable from each id (its own id for a root); NULL if none.

    Minimum-label propagation, semi-naive: roots carry their own id, and each
    round only the labels that improved in the previous round are offered to
    the reports of those ids.  A root with other bosses passes on what it gets
    from them, but answers with itself.  Rounds follow the hierarchy depth; nothing is
    rewritten from earlier rounds.
    """
    e = _persisted(edges(employee))
    roots = e.filter(F.col("employee_id") == F.col("boss")).select("employee_id").distinct()
    links = _persisted(e.filter(F.col("employee_id") != F.col("boss")))
    delta = _cut(roots.withColumn("root", F.col("employee_id")))
    parts = [delta]
    while True:
        offers = links.join(delta.select(F.col("employee_id").alias("boss"), "root"), "boss").groupBy("employee_id").agg(
            F.min("root").alias("offer")
        )
        current = _union_all(parts).groupBy("employee_id").agg(F.min("root").alias("best"))
        improved = offers.join(current, "employee_id", "left").filter(
            F.col("best").isNull() | (F.col("offer") < F.col("best"))
        ).select("employee_id", F.col("offer").alias("root"))
        delta = _cut(improved)
        if _is_empty(delta):
            break
        parts = _compact(parts + [delta])
    labels = _union_all(parts).groupBy("employee_id").agg(F.min("root").alias("root"))
    ids = employee.groupBy("employee_id").agg(F.max(F.col("employee_id") == F.col("boss")).alias("is_root"))
    own = F.when(F.col("is_root"), F.col("employee_id")).otherwise(F.col("root"))
    out = ids.join(labels, "employee_id", "left").select("employee_id", own.alias("root"))
    links.unpersist()
    e.unpersist()
    return out


def span_of_control(employee: DataFrame) -> DataFrame:
    """Distinct direct reports of each boss, not counting the boss itself."""
    return (
        edges(employee).filter(F.col("employee_id") != F.col("boss"))
        .groupBy("boss").agg(F.count(F.lit(1)).alias("direct_reports"))
    )


def orphans(nodes: DataFrame) -> DataFrame:
    """Ids whose boss chain leaves ``nodes`` (employee_id, boss_id) before reaching a root or a repeat.

    ``boss_id`` is NULL or equal to the id for a root.
    """
    reporting = F.col("boss_id").isNotNull() & (F.col("boss_id") != F.col("employee_id"))
    links = _persisted(nodes.where(reporting).select("employee_id", F.col("boss_id").alias("boss")))
    ends = follow_chains(links).where("top IS NOT NULL")
    roots = nodes.where(~reporting).select(F.col("employee_id").alias("top"))
    found = _cut(ends.join(roots, "top", "left_anti").select("employee_id"))
    links.unpersist()
    return found
