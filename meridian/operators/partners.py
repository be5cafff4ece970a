"""The most similar partners of every set, where sets are compared block by block."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 2_000_000       # pairs of sets, or common members, that a task counts at a time
LEAST_BLOCKS = 4        # so that also small tables are shared out
PARTS = 8               # rows over which the members of one set are spread


def best_partners(own: tuple[np.ndarray, np.ndarray], others: tuple[np.ndarray, np.ndarray], top: int) -> pa.Table:
    """For each set on the left the ``top`` sets on the right with the greatest Jaccard similarity.

    A side is an array of set numbers and one of members, which together are
    its distinct pairs. Ties go to more common members, then to the smaller
    number. A set is no partner of itself.
    """
    (left, a), (right, b) = (np.unique(side[0], return_inverse=True) for side in (own, others))
    by_set, by_member = np.argsort(a, kind="stable"), np.argsort(others[1], kind="stable")
    a, b, members = a[by_set], b[by_member], others[1][by_member]
    size, other_size = np.bincount(a), np.bincount(b)
    first = np.searchsorted(members, own[1][by_set])
    met = np.searchsorted(members, own[1][by_set], side="right") - first
    ends = np.concatenate([[0], np.cumsum(size)])
    work = np.concatenate([[0], np.cumsum(met)])[ends]
    found, start = [], 0
    while start < len(left):
        end = min(start + CELLS // len(right), int(np.searchsorted(work, work[start] + CELLS, side="right")) - 1, len(left))
        end = max(end, start + 1)
        rows = slice(ends[start], ends[end])
        n = met[rows]
        at = np.repeat(first[rows] - np.cumsum(n) + n, n) + np.arange(n.sum())
        common = np.bincount(np.repeat((a[rows] - start) * len(right), n) + b[at],
                             minlength=(end - start) * len(right)).reshape(end - start, len(right))
        common[left[start:end, None] == right] = 0
        similarity = common / (size[start:end, None] + other_size - common)
        chosen = common > 0
        if len(right) > top:
            chosen &= similarity >= np.partition(similarity, len(right) - top, axis=1)[:, len(right) - top, None]
        i, j = np.nonzero(chosen)
        order = np.lexsort((right[j], -common[i, j], -similarity[i, j], i))
        order = order[np.arange(len(i)) - np.searchsorted(i, i) < top]      # i is in order already
        i, j = i[order], j[order]
        found.append(pa.table({"id": left[start + i], "other": right[j], "common": common[i, j],
                               "similarity": similarity[i, j]}))
        start = end
    return pa.concat_tables(found)


def similar_sets(pairs: DataFrame, blocks: int, top: int) -> DataFrame:
    """``id, rank, other, common, similarity``: the ``top`` partners of each set of the distinct pairs ``id, member``.

    Every two blocks of sets meet in a task, which returns only the best
    partners. So what is written grows with the pairs and the number of
    blocks, not with the pairs of sets that have a member in common.
    """
    blocks = max(blocks, LEAST_BLOCKS)
    own, other = F.col("block"), F.col("met")
    sets = (pairs.groupBy("id", F.pmod("member", F.lit(PARTS))).agg(F.collect_list("member").alias("members"))
            .select("id", "members", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                    F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("met")))

    def compare(table: pa.Table) -> pa.Table:
        lists = table.column("members").combine_chunks()
        n = lists.value_lengths().to_numpy()
        ids, members = np.repeat(table.column("id").to_numpy(), n), lists.flatten().to_numpy()
        block = np.repeat(table.column("block").to_numpy(), n)
        one, two = ((ids[block == side], members[block == side]) for side in (block.min(), block.max()))
        if (table.column("met").to_numpy() == table.column("block").to_numpy()).all():
            return best_partners(one, one, top)
        if block.min() == block.max():      # the other block is empty
            return best_partners(one, one, top).slice(0, 0)
        return pa.concat_tables([best_partners(one, two, top), best_partners(two, one, top)])

    best: list[Column] = [F.desc("similarity"), F.desc("common"), F.col("other")]
    return (sets.groupBy(F.least(own, other), F.greatest(own, other))
            .applyInArrow(compare, "id long, other long, common long, similarity double")
            .withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy(*best))).where(F.col("rank") <= top)
            .select("id", "rank", "other", "common", "similarity"))
