"""Near-duplicate documents: an exact Jaccard join of word shingles by vertical partitioning.

Shingles have one global order, by their hash, and that order is cut into fragments. A fragment gets
the piece of every document's shingle set that falls into it, so it sees all documents that share a
shingle and can work alone; what the fragments find is summed per document and per pair. A document's
necessary shingles, of which any partner must have one, are its rarest, so that passages common to
many documents bring few of them together.

1. Each fragment counts, for every document, the shingles that some other document of fitting size
   has as well. Summed over the fragments this bounds any overlap from above; documents below the
   required overlap leave the join with all their shingles.
2. The rest are compared with pivots: of the documents that share a necessary shingle, those with the
   fewest shingles of their own. A parity word for each fragment bounds from below how many shingles
   only one of the two has, which rules out most pairs on the spot. For the others fragments count
   partial overlaps, and the sums decide.
3. Documents that are already connected need no further comparison. Shingles whose documents are not
   all connected go on with more pivots, until every pair has been compared or is connected.

Equal shingle sets count as one document throughout, so copies never form pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmarts.llm.batches import concat, dealt, flat, hashed_words, mix, pieces
from shopmarts.llm.components import joined
from shopmarts.llm.corpus import part_count, saved, table

SHINGLE_WORDS = 5
SIMILARITY = 80  # percent
BLOCK_SHINGLES = 400_000
FRAGMENTS = 8  # of the pair comparison


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text: five words each, or all words if there are fewer."""
    words, at = hashed_words(*flat(texts))
    n = max(len(words) - SHINGLE_WORDS + 1, 0)
    hashes = np.zeros(n, np.uint64)
    for i in range(SHINGLE_WORDS):
        hashes = hashes * np.uint64(0x2545F4914F6CDD1D) + words[i:i + n]
    hashes = mix(hashes)
    sets = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(hashes[a:b - SHINGLE_WORDS + 1]))
        else:
            short = np.full(min(b - a, 1), b - a, np.uint64)
            for word in words[a:b]:
                short = short * np.uint64(0x2545F4914F6CDD1D) + word
            sets.append(mix(short))
    return sets


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit key of a shingle set; sets with equal keys are taken as equal."""
    return int(mix(np.array([mix(shingles * np.uint64(3)).sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def set_keys(documents: DataFrame) -> DataFrame:
    """doc_id, key of the shingle set (null for an empty one) and n_shingles of every row."""

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            sets = shingle_sets(piece.column("text"))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()), pa.array([*map(len, sets)], pa.int64())],
                                             ["doc_id", "key", "n_shingles"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(keys, f"doc_id {kind}, key long, n_shingles long")


def shared_shingles(documents: DataFrame, similarity: int, parts: int) -> DataFrame:
    """The sets that could have a partner, cut into fragments: key, n, own, fragment, shingles, prefix, parity.

    ``own`` counts the shingles that no set of fitting size shares. ``prefix``, in the first
    fragment's row, holds the rarest shared shingles, of which a partner must have one. ``parity``,
    there as well, has a word of 64 bits for each fragment: a bit is set if an odd number of the
    fragment's shingles fall on it. Two words differ in no more bits than their pieces in shingles.
    """

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        seen: set[int] = set()  # of this task: one copy of a set speaks for all

        def block() -> pa.RecordBatch:
            hashes, keys, sizes = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            return dealt((hashes % np.uint64(parts)).astype(np.int64), hashes=hashes, keys=keys, sizes=sizes)

        for piece in pieces(batches):
            for shingles in shingle_sets(piece.column("text")):
                if len(shingles) and (key := set_key(shingles)) not in seen:
                    seen.add(key)
                    held.append((shingles, np.full(len(shingles), key), np.full(len(shingles), len(shingles), np.int32)))
            if sum(len(h[0]) for h in held) > BLOCK_SHINGLES:
                yield block()
        if held:
            yield block()

    def share(group: pa.Table) -> pa.Table:
        hashes, keys, sizes = concat(group.column("hashes"), np.uint64), concat(group.column("keys"), np.int64), concat(group.column("sizes"), np.int32)
        order = np.argsort(hashes)
        same = hashes[order[1:]] == hashes[order[:-1]]
        order = order[np.append(same, False) | np.append(False, same)]  # most shingles occur once
        order = order[np.lexsort((keys[order], sizes[order], hashes[order]))]
        hashes, keys, sizes = hashes[order], keys[order], sizes[order]
        first = np.append(True, (hashes[1:] != hashes[:-1]) | (keys[1:] != keys[:-1]))[:len(hashes)]
        hashes, keys, sizes = hashes[first], keys[first], sizes[first]
        _, at, n_sets = np.unique(hashes, return_inverse=True, return_counts=True)
        rarity = (8 * np.log2(n_sets)).astype(np.uint8)[at]
        near = (hashes[1:] == hashes[:-1]) & (100 * sizes[:-1].astype(np.int64) >= similarity * sizes[1:].astype(np.int64))
        shared = (np.append(near, False) | np.append(False, near))[:len(hashes)]
        return pa.Table.from_batches([dealt(np.abs(keys[shared] % parts), hashes=hashes[shared], keys=keys[shared], sizes=sizes[shared], rarity=rarity[shared])])

    def gather(group: pa.Table) -> pa.Table:
        hashes, keys, sizes = concat(group.column("hashes"), np.uint64), concat(group.column("keys"), np.int64), concat(group.column("sizes"), np.int32)
        order = np.lexsort((hashes, keys))
        hashes, keys, sizes, rarity = hashes[order], keys[order], sizes[order], concat(group.column("rarity"), np.uint8)[order]
        _, first, n_shared = np.unique(keys, return_index=True, return_counts=True)
        rows = []
        for a, n in zip(first.tolist(), n_shared.tolist(), strict=True):
            size = int(sizes[a])
            spare = n + (-similarity * size // 100)  # shared shingles that a partner may lack
            if spare >= 0:
                mine = hashes[a:a + n]
                cuts = np.searchsorted(mine, np.arange(FRAGMENTS + 1, dtype=np.float64) * 2.0 ** 64 / FRAGMENTS).tolist()
                rarest = mine[np.argsort(rarity[a:a + n], kind="stable")[:spare + 1]].view(np.int64)
                bits = np.uint64(1) << (mine & np.uint64(63))
                parity = [int(np.bitwise_xor.reduce(bits[x:y]).view(np.int64)) for x, y in zip(cuts, cuts[1:], strict=False)]
                rows += [(int(keys[a]), size, size - n, f, mine[x:y].view(np.int64), *((rarest, parity) if f == 0 else (None, None)))
                         for f, (x, y) in enumerate(zip(cuts, cuts[1:], strict=False)) if f == 0 or x < y]
        names, kinds = ["key", "n", "own", "fragment", "shingles", "prefix", "parity"], [pa.int64(), pa.int32(), pa.int32(), pa.int32(), *[pa.list_(pa.int64())] * 3]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows, strict=True) if rows else [[]] * 7, kinds, strict=True)], names)

    packed = "part int, hashes binary, keys binary, sizes binary"
    return (documents.select("text").mapInArrow(deal, packed).groupBy("part").applyInArrow(share, f"{packed}, rarity binary").groupBy("part")
            .applyInArrow(gather, "key long, n int, own int, fragment int, shingles array<long>, prefix array<long>, parity array<long>"))


def similar(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) whose Jaccard similarity reaches the bound: partial overlaps by fragment, summed."""
    left = sets.select(F.col("key").alias("a"), "fragment", F.col("shingles").alias("x"), F.col("n").alias("n_a"))
    right = sets.select(F.col("key").alias("b"), "fragment", F.col("shingles").alias("y"), F.col("n").alias("n_b"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"]).select("a", "b", "n_a", "n_b", F.size(F.array_intersect("x", "y")).alias("n"))
    overlap = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("n").alias("n"))
    return overlap.where((100 + similarity) * F.col("n") >= similarity * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def may_be_similar(similarity: int) -> Column:
    """Whether sets of n and m shingles can reach the bound, by their sizes and the least number that only one has."""
    apart = sum((F.bit_count(F.col("parity")[f].bitwiseXOR(F.col("parity_b")[f])) for f in range(FRAGMENTS)), F.col("own") + F.col("own_b"))
    return ((100 * F.least("n", "m") >= similarity * F.greatest("n", "m"))
            & ((100 + similarity) * apart <= (100 - similarity) * (F.col("n") + F.col("m"))))


def linked_sets(sets: DataFrame, similarity: int) -> DataFrame:
    """node and root of all sets with a partner; sets connected by similar pairs have equal roots."""
    rank = F.row_number().over(Window.partitionBy("shingle").orderBy("own", "key"))
    open_ = sets.where("fragment = 0").select(F.explode("prefix").alias("shingle"), "key", "n", "own", "parity", F.col("key").alias("root"))
    roots, pivots = None, 1
    while not open_.isEmpty():
        chosen = open_.withColumn("rank", rank).where(F.col("rank") <= pivots).select(
            "shingle", F.col("key").alias("b"), F.col("n").alias("m"), F.col("own").alias("own_b"), F.col("parity").alias("parity_b"), F.col("root").alias("root_b"))
        pairs = (open_.join(chosen, "shingle").where((F.col("key") != F.col("b")) & (F.col("root") != F.col("root_b")) & may_be_similar(similarity))
                 .select(F.col("key").alias("a"), "b").distinct())
        found = saved(similar(pairs, sets, similarity), "near-duplicates")
        if roots is None or not found.isEmpty():
            roots = joined(roots, found)
        # A chosen pivot has met all others of its shingle; a shingle with one root left has nothing to add.
        left = (open_.join(chosen.select("shingle", F.col("b").alias("key")), ["shingle", "key"], "left_anti").drop("root")
                .join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key")))
        several = left.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("shingle")
        open_ = saved(left.join(several, "shingle", "left_semi").select("shingle", "key", "n", "own", "parity", "root"), "near-duplicates")
        pivots *= 8
    return roots


def near_duplicates(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of at least ``similarity`` percent.

    Returns doc_id, n_shingles and component_id (the smallest doc_id of the group) for every row. Null
    texts and texts without words have no shingles and stand alone.
    """
    keys = saved(set_keys(documents), "near-duplicates")
    sets = saved(shared_shingles(documents, similarity, part_count(documents, 1)), "near-duplicates")
    roots = linked_sets(sets, similarity)
    firsts = keys.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("first"))
    if roots is not None:
        firsts = firsts.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
        lowest = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
        firsts = firsts.join(lowest, "root").select("key", "component_id")
    else:
        firsts = firsts.withColumnRenamed("first", "component_id")
    return keys.join(firsts, "key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest doc_id stays.

    Rows without doc_id stay; of rows equal in doc_id and text, one does.
    """
    others = near_duplicates(documents, similarity).where("doc_id != component_id").select("doc_id").distinct()
    return documents.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(documents.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))
