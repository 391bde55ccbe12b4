"""Mixing sources to target weights when documents may belong to several sources.

Documents with the same set of sources are one supply. Words flow from supplies to the quotas of their sources;
a second or third pass over a supply costs more than a first, so the cheapest flow repeats as little as the
quotas allow. Seeded documents then make up each supply's share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Documents of a supply are lined up in this many parts by hash, so that no task orders a whole source.
LINE_PARTS = 4096

WORDS = r"[^\x20\x09-\x0D]+"


def quotas(sizes: dict, weights: Sequence[float], most: float) -> dict:
    """Split the total of ``sizes`` by weight; no source gets over ``most`` times its own size.

    Sources are in code-point order, null last, and take the weights in turn. What a source cannot take is
    shared among the others by weight, until none is above its limit.
    """
    names = sorted(sizes, key=lambda name: (name is None, name))
    share = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    result, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        total = sum(share[name] for name in names if name in open_)
        full = [name for name in names if name in open_ and left * share[name] > most * sizes[name] * total]
        if not full:
            return result | {name: left * share[name] / total for name in names if name in open_}
        for name in full:
            result[name] = most * sizes[name]
            left -= result[name]
            open_.discard(name)
    return result


def cheapest_flow(supplies: dict[tuple, float], quota: dict, most: int) -> dict[tuple, float]:
    """Words taken from each supply (a tuple of sources) so that the quotas are met with least repetition.

    Pass k over a supply holds its size and costs k. Each round sends words along a cheapest path from a pass
    with room, where a path may hand a source's words over to another supply. Costs are convex, so the passes of
    a supply fill in order and the result is optimal.
    """
    flow = {(s, name): 0.0 for s in supplies for name in s}
    taken, left = dict.fromkeys(supplies, 0.0), dict(quota)
    tiny = 1e-9 * (1 + sum(supplies.values()))
    by_source = {}
    for s in supplies:
        for name in s:
            by_source.setdefault(name, []).append(s)
    while True:
        room = {s: min(most, int(taken[s] / size + 1e-9) + 1) * size - taken[s] for s, size in supplies.items() if size > 0}
        starts = sorted((s for s in room if room[s] > tiny), key=lambda s: (taken[s] // supplies[s], len(s), str(s)))
        came, queue, found = {}, [], None
        for s in starts:
            if s in came:
                continue
            came[s], queue = None, [s]
            while queue and found is None:
                at = queue.pop(0)
                for name in at:
                    if ("source", name) in came:
                        continue
                    came["source", name] = at
                    if left[name] > tiny:
                        found = ("source", name)
                        break
                    for other in by_source[name]:
                        if other not in came and flow[other, name] > tiny:
                            came[other] = ("source", name)
                            queue.append(other)
            if found:
                break
        if found is None:
            return taken
        steps, node = [], found
        while node is not None:
            steps.append(node)
            node = came[node]
        steps.reverse()
        amount = min(room[steps[0]], left[found[1]], *(flow[s, name[1]] for name, s in zip(steps[1::2], steps[2::2])), float("inf"))
        for s, name in zip(steps[::2], steps[1::2]):
            flow[s, name[1]] += amount
        for name, s in zip(steps[1::2], steps[2::2]):
            flow[s, name[1]] -= amount
        taken[steps[0]] += amount
        left[found[1]] -= amount


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3, seed: int = 0) -> DataFrame:
    """Decide how often the mix repeats each document.

    ``docs`` has doc_id, text and source, a string or an array of strings when a document belongs to several
    sources (an empty array counts as one null source). The result adds size (words of the text, a null text has
    none), source_size and target (of the document's source, or of the first of several) and taken: the words
    that the mix takes, 0 to ``most`` times the size. A source's taken words differ from its target by less than
    half a document. The same rows and seed give the same mix. Sums of each distinct set of sources are held by
    the driver; there may be thousands of such sets.
    """
    sources = F.col("source") if docs.schema["source"].dataType.typeName() == "array" else F.array("source")
    sources = F.when(F.size(sources) > 0, F.array_sort(F.array_distinct(sources))).otherwise(F.array(F.lit(None).cast("string")))
    sized = docs.withColumn("size", F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORDS)), F.lit(0)).cast("long"))
    sized = sized.withColumn("_sources", sources)
    supplies = {tuple(row[0]): int(row[1]) for row in sized.groupBy("_sources").agg(F.sum("size")).collect()}
    sizes = {}
    for names, size in supplies.items():
        for name in names:
            sizes[name] = sizes.get(name, 0) + size / len(names)
    quota = quotas(sizes, weights, most)
    taken = cheapest_flow(supplies, quota, most)

    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [(list(names), float(sizes[names[0]]), float(quota[names[0]]), int(taken[names] // max(1, size)),
          float(taken[names] - taken[names] // max(1, size) * size)) for names, size in supplies.items()],
        "_sources array<string>, source_size double, target double, _passes long, _rest double")
    plan = plan.withColumn("_supply", F.to_json(F.struct("_sources"), {"ignoreNullFields": "false"})).drop("_sources")
    sized = sized.withColumn("_supply", F.to_json(F.struct("_sources"), {"ignoreNullFields": "false"})).drop("_sources")
    sized = sized.withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "size"))
    sized = sized.withColumn("_part", F.pmod("_order", F.lit(LINE_PARTS)))

    line = sized.select("_supply", "_part", "_order", "doc_id", "size")
    before = Window.partitionBy("_supply").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = line.groupBy("_supply", "_part").agg(F.sum("size").alias("_words")).select(
        "_supply", "_part", F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_supply", "_part").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    chosen = sized.join(F.broadcast(plan), "_supply").join(parts, ["_supply", "_part"])
    middle = F.col("_before") + F.sum("size").over(within) - F.col("size") / 2
    repeats = F.col("_passes") + F.when(middle < F.col("_rest"), 1).otherwise(0)
    return chosen.withColumn("taken", (repeats * F.col("size")).cast("long")).withColumn(
        "source_size", F.col("source_size").cast("long")).drop("_supply", "_part", "_order", "_before", "_passes", "_rest")
