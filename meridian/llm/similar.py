"""Groups of documents whose word shingles have a high Jaccard similarity, by signature trees."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.batches import map_texts, settle
from meridian.llm.graph import connected_components
from meridian.sources.tables import read_table

BITS = 2048             # length of a signature
LEAF = 8                # documents in a leaf of the tree
BLOCK_ROWS = 4000       # documents of one group that a task joins with as many others
BATCH_ROWS = 50_000     # signatures that a task holds at a time, about
LONG_WORD = 64          # bytes; longer words are hashed one by one

# A-Z as lower-case letters, and ASCII white space as a space.
_FOLDED = bytes(32 if 9 <= b <= 13 else b for b in range(256)).lower()


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each word of ``data``, which goes on for eight bytes or more behind the last one."""
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))     # the eight bytes from each place on
    hashes = sizes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    left = np.flatnonzero(sizes <= LONG_WORD)
    done = 0
    while len(left):
        unused = 8 * np.maximum(8 + done - sizes[left], 0).astype(np.uint64)
        part = eights[starts[left] + done] & (np.uint64(2 ** 64 - 1) >> unused)
        hashes[left] = _mix(hashes[left] ^ part)
        done += 8
        left = left[sizes[left] > done]
    for i in np.flatnonzero(sizes > LONG_WORD):
        word = data[starts[i]:starts[i] + sizes[i]]
        hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return hashes


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """The distinct hashed shingles of each text, in rising order.

    Words are cut at ASCII white space after A-Z are lower-cased. A text with
    fewer words than a shingle is one shingle; without words the set is empty.
    All texts are cut and hashed together, as one array of bytes.
    """
    coded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = b" ".join([b"", *coded, b" " * 8]).translate(_FOLDED)
    edges = np.flatnonzero(np.diff(np.frombuffer(data, np.uint8) != 32)) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    hashes = _word_hashes(data, starts, sizes)

    def shingles(h: np.ndarray, n: int) -> np.ndarray:
        mixed = np.full(max(len(h) - n + 1, 0), n, dtype=np.uint64)
        for k in range(n):
            mixed = (mixed ^ h[k:k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return mixed

    whole = shingles(hashes, words)
    cuts = np.searchsorted(starts, np.cumsum([1, *(len(c) + 1 for c in coded)])).tolist()
    out = []
    for a, b in zip(cuts, cuts[1:]):
        found = np.sort(whole[a:b - words + 1] if b - a >= words else shingles(hashes[a:b], b - a)[:b - a])
        out.append(found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found)
    return out


class Threshold:
    """Exact integer rules for a similarity of at least ``percent`` / 100."""

    def __init__(self, percent: int) -> None:
        self.percent = percent

    def links(self, overlap: int, a: int, b: int) -> bool:
        return 100 * overlap >= self.percent * (a + b - overlap) and overlap > 0

    def missing(self, n: Column | int) -> Column | int:
        """How many shingles of a set of size n a linked set can lack at most."""
        share = n * (100 - self.percent) / 100
        return F.floor(share) if isinstance(n, Column) else int(n * (100 - self.percent) // 100)

    def sampled(self, n: Column | int) -> Column | int:
        """How many of a set's lowest shingles take part in the candidate search."""
        missing = self.missing(n)
        if isinstance(n, Column):
            return F.least(missing + F.floor(missing / 2) + 1, n)
        return min(missing + missing // 2 + 1, n)


def signature(shingles: np.ndarray) -> np.ndarray:
    """A bitmap with one bit set for each shingle, as bytes."""
    bits = np.zeros(BITS, dtype=np.uint8)
    bits[(shingles >> np.uint64(20)) % np.uint64(BITS)] = 1
    return np.packbits(bits)


class SignatureTree:
    """Sets in a binary hierarchy; a node knows the union of its bitmaps and its range of sizes."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sets = sets
        self.size = np.array([len(s) for s in sets])
        self.bits = np.stack([signature(s) for s in sets])
        # Shingles that share a bit with another of their set add to the greatest possible overlap.
        self.extra = self.size - np.bitwise_count(self.bits).sum(axis=1)
        self.nodes: dict[tuple[int, int], tuple] = {}

    def node(self, low: int, high: int) -> tuple:
        found = self.nodes.get((low, high))
        if found is None:
            found = self.nodes[low, high] = (
                np.bitwise_or.reduce(self.bits[low:high], axis=0), self.size[low:high].min(),
                self.size[low:high].max(), self.extra[low:high].max())
        return found

    def may_link(self, p: tuple[int, int], q: tuple[int, int], rule: Threshold) -> bool:
        """Whether the greatest possible overlap between two nodes allows a link."""
        bits_p, low_p, high_p, extra_p = self.node(*p)
        bits_q, low_q, high_q, extra_q = self.node(*q)
        if 100 * high_p < rule.percent * low_q or 100 * high_q < rule.percent * low_p:
            return False
        most = int(np.bitwise_count(bits_p & bits_q).sum()) + min(extra_p, extra_q)
        return (100 + rule.percent) * most >= rule.percent * (low_p + low_q)

    def linked_classes(self, rule: Threshold) -> np.ndarray:
        """For each set the number of a set that stands for all those which links join to it."""
        count = len(self.sets)
        label = np.arange(count)

        def compare(a: int, b: int) -> None:
            if label[a] == label[b]:
                return
            x, y = self.sets[a], self.sets[b]
            if len(x) > len(y):
                x, y = y, x
            at = np.minimum(np.searchsorted(y, x), len(y) - 1)
            if rule.links(int((y[at] == x).sum()), len(x), len(y)):
                label[label == label[b]] = label[a]

        for a in range(count - 1):      # neighbours in the given order are the likeliest links
            compare(a, a + 1)
        pairs = [((0, count), (0, count))]
        while pairs:
            p, q = pairs.pop()
            one, other = label[p[0]:p[1]], label[q[0]:q[1]]
            if (one == one[0]).all() and (other == one[0]).all() or not self.may_link(p, q, rule):
                continue
            if p[1] - p[0] <= LEAF and q[1] - q[0] <= LEAF:
                for a in range(*p):
                    for b in range(max(q[0], a + 1), q[1]):
                        if label[a] != label[b] and self.may_link((a, a + 1), (b, b + 1), rule):
                            compare(a, b)
                continue
            middle = [(s[0] + s[1]) // 2 for s in (p, q)]
            if p == q:
                left, right = (p[0], middle[0]), (middle[0], p[1])
                pairs += [(left, right), (right, right), (left, left)]
            elif p[1] - p[0] >= q[1] - q[0]:
                pairs += [((p[0], middle[0]), q), ((middle[0], p[1]), q)]
            else:
                pairs += [(p, (q[0], middle[1])), (p, (middle[1], q[1]))]
        return label


def possible_classes(size: np.ndarray, bits: np.ndarray, rule: Threshold) -> list[np.ndarray]:
    """Classes of several sets outside which, as far as signatures tell, no two sets can link."""
    words = bits.view(np.uint64)
    extra = size - np.bitwise_count(words).sum(axis=1)
    found, left, others = [], np.arange(len(size)), words     # others: the signatures of those left, side by side
    while len(left) > 1:
        members, done, left, others = [left[0]], 0, left[1:], others[1:]
        while done < len(members) and len(left):
            a = members[done]
            done += 1
            most = np.bitwise_count(others & words[a]).sum(axis=1, dtype=np.uint16) + np.minimum(extra[left], extra[a])
            near = ((100 + rule.percent) * most >= rule.percent * (size[left] + size[a])) \
                & (100 * np.minimum(size[left], size[a]) >= rule.percent * np.maximum(size[left], size[a]))
            if near.any():
                members.extend(left[near])
                left, others = left[~near], others[~near]
        if len(members) > 1:
            found.append(np.array(members))
    return found


def with_blocks(rows: DataFrame, id_col: str, blocks: Column) -> DataFrame:
    """``rows`` once for each meeting of its block with another: ``one`` and ``two``, the smaller and the larger."""
    own = F.pmod(F.xxhash64(id_col), blocks).cast("int")
    other = F.explode(F.when(blocks == 1, F.array(F.lit(0)))
                      .otherwise(F.array_remove(F.sequence(F.lit(0), blocks - 1), own)))
    return (rows.withColumn("own", own).withColumn("other", other)
            .withColumns({"one": F.least("own", "other"), "two": F.greatest("own", "other")}).drop("own", "other"))


def candidate_groups(sets: DataFrame, leaders: DataFrame, rule: Threshold) -> DataFrame:
    """Groups outside which no two leaders can be linked: ``node`` and ``component``.

    ``sets`` has ``id``, ``n`` and ``low`` of all documents, ``leaders`` the
    ``id``, ``n`` and signature ``bits`` of one document for each distinct set.

    ``low`` holds the lowest shingles of a set, so many that of two linked sets
    at least ``needed`` are common to both. A set with fewer shared ones links
    with nothing. Among a set's sampled shingles, rarest first, one of the
    leading ones must then be common, which gives the keys. Sizes are cut
    into bands, each set standing in its own and the next.

    Sets that share a key are joined only if their signatures allow a link.
    So documents that have a rare shingle in common by chance do not chain
    into ever larger groups as a corpus grows.
    """
    n = F.col("n")
    smaller = F.ceil(n * rule.percent / 100)
    needed = F.greatest(rule.sampled(smaller) - rule.missing(smaller), F.lit(1))
    tokens = sets.select("id", "n", F.explode("low").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("held")).where("held > 1")
    found = (tokens.join(shared, "token").groupBy("id")
             .agg(F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("held", "token"))).alias("common"))
             .withColumn("needed", needed).where(F.size("common") >= F.col("needed"))
             .join(leaders.select("id"), "id"))
    band = F.floor(F.log("n") / -np.log(rule.percent / 100 - 1e-9)) if rule.percent < 100 else F.col("n")
    keys = settle(found.select("id", F.explode(F.array(band, band + 1)).alias("band"),
                               F.expr("slice(common, 1, size(common) - int(needed) + 1).token").alias("tokens"))
                  .select("id", "band", F.explode("tokens").alias("token")))
    # Near copies share many keys; of those with the same holders one is enough.
    holders = (keys.groupBy("token", "band")
               .agg(F.count("*").alias("held"), F.min("id").alias("least"), F.max("id").alias("most"),
                    F.bit_xor(F.xxhash64("id")).alias("mark")).where("held > 1")
               .groupBy("held", "least", "most", "mark").agg(F.min(F.struct("token", "band")).alias("key"))
               .select("key.*", F.ceil(F.col("held") / BLOCK_ROWS).cast("int").alias("blocks")))
    batches = keys.count() // BATCH_ROWS + 1
    met = (with_blocks(keys.join(holders, ["token", "band"]), "id", F.col("blocks"))
           .select("id", F.xxhash64("token", "band", "one", "two").alias("meeting")).join(leaders, "id"))

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("meeting")
        ids, size = table.column("id").to_numpy(), table.column("n").to_numpy()
        bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint8).reshape(len(ids), -1)
        cuts = np.flatnonzero(np.diff(table.column("meeting").to_numpy())) + 1
        a, b = [ids[:0]], [ids[:0]]
        for start, end in zip([0, *cuts], [*cuts, len(ids)]):
            for members in possible_classes(size[start:end], bits[start:end], rule):
                own = ids[start + members]
                a.append(np.full(len(own), own.min()))
                b.append(own)
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return connected_components(met.groupBy(F.pmod("meeting", F.lit(batches))).applyInArrow(join, "a long, b long"))


def set_links(docs: DataFrame, groups: DataFrame, rule: Threshold, words: int,
              block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pairs ``a``, ``b`` of documents of the same group that join exactly the linked ones.

    ``a`` is the smallest id that a document ``b`` is joined to, so that few
    passes are left for the search of connected components.

    A group larger than a block is cut into blocks by a hash of the id, and
    every two blocks meet in a task of their own, so that a task's memory is
    bounded whatever the size of a group.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    places = groups.join(sizes, "component")
    texts = docs.join(places, docs["doc_id"] == places["node"]).select("doc_id", "text", "component", "blocks")
    sets = map_texts(texts, "shingles array<long>", lambda: lambda t: {
        "shingles": [s.view(np.int64) for s in shingle_sets(t, words)]}, extra=("component", "blocks"))
    met = with_blocks(sets, "doc_id", F.col("blocks")).select(
        "component", F.col("doc_id").alias("id"), "shingles", "one", "two")
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def join(table: pa.Table) -> pa.Table:
        lists = table.column("shingles").combine_chunks()
        flat, cuts = lists.flatten().to_numpy().view(np.uint64), np.cumsum([0, *lists.value_lengths().to_pylist()])
        found = [flat[a:b] for a, b in zip(cuts, cuts[1:])]
        order = sorted((i for i in range(len(found)) if len(found[i])), key=lambda i: (found[i][0], len(found[i])))
        if len(order) < 2:
            return schema.empty_table()
        ids = table.column("id").to_numpy()[order].astype(np.int64)
        label = SignatureTree([found[i] for i in order]).linked_classes(rule)
        least = ids.copy()
        np.minimum.at(least, label, ids)
        joined = least[label] != ids
        return pa.table({"a": least[label][joined], "b": ids[joined]}, schema=schema)

    return met.groupBy("component", "one", "two").applyInArrow(join, "a long, b long")


def similar_documents(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """Each document's number of distinct shingles and its class of linked documents.

    Two documents link when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``percent`` / 100; ``component_id`` is
    the smallest ``doc_id`` reached by links. Equal sets are joined before the
    search. A null or empty text has no shingles and links with nothing.
    Repeated rows give repeated results; a null id is returned with its own
    count and no class.
    """
    rule, docs = Threshold(percent), docs.select("doc_id", "text")

    def sketch():
        def find(texts: list) -> dict:
            sets = shingle_sets(texts, words)
            even = [int(np.bitwise_xor.reduce(s * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(3)))
                    if len(s) else None for s in sets]
            total = [int(np.add.reduce(s ^ (s >> np.uint64(17))).view(np.int64)) if len(s) else None for s in sets]
            return {"n": [len(s) for s in sets], "even": even, "total": total,
                    "low": [s[:rule.sampled(len(s))].view(np.int64) for s in sets],
                    "bits": [signature(s).tobytes() if len(s) else None for s in sets]}
        return find

    found = settle(map_texts(docs, "n long, even long, total long, low array<long>, bits binary", sketch))
    same = ["n", "even", "total"]
    usable = found.where("n > 0 and doc_id is not null")
    distinct = settle(usable.groupBy(*same)
                      .agg(F.min("doc_id").alias("id"), F.first("bits").alias("bits")))
    groups = candidate_groups(usable.select(F.col("doc_id").alias("id"), "n", "low"),
                              distinct.select("id", "n", "bits"), rule)
    links = set_links(docs, groups, rule, words)
    classes = connected_components(links)
    joined = (distinct.select(*same, "id").join(classes, F.col("id") == F.col("node"), "left")
              .select(*same, F.coalesce("component", "id").alias("component_id")))
    return (found.drop("low", "bits").join(joined, same, "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """``docs`` with only the document of the smallest id of each class; repeated rows stay once.

    Documents without words or without an id are in no class and stay.
    """
    classes = similar_documents(docs, percent, words)
    others = classes.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents whose three-word shingles agree by nine tenths or more."""
    return similar_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), percent=90, words=3)
