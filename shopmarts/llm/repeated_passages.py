"""Removal of long byte strings that occur more than once, with suffix arrays and longest-previous-factor arrays.

A corpus has no single suffix array here. Its texts are compared where copies can meet:

1. Of every window of ``length`` bytes, the 64-byte string with the least hash is its anchor. Equal
   windows have equal anchors, so anchors that occur once rule out their windows. All occurrences of
   an anchor are dealt to one part by hash.
2. Around an anchor that occurs again, the surroundings in which a repeated window could lie decide.
   Where they are equal at two places, everything in them is repeated. Of the others, only those go on
   that share one of a few longer stretches around the anchor, as any repeated window holds one of
   these. They are gathered as text.
3. For these, each part sorts the suffixes and finds, for every position, the longest match that
   begins earlier and the longest that begins later: the better of the two neighbours in suffix
   order that have a smaller (or a greater) position. Matches of ``length`` bytes are repeats.
4. An anchor of a passage that very many texts hold would bring all of them to one part. Around such
   anchors every window is hashed instead. Each block of a task compares its own and passes on one of
   equal windows, so that the parts see few, however common the passage is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmarts.llm.batches import concat, dealt, flat, mix, pieces, powers
from shopmarts.llm.corpus import part_count, saved, table

LENGTH = 200
ANCHOR = 64
BLOCK_ANCHORS = 500_000
BLOCK_SURROUNDINGS = 150
COMMON = 1_000  # different surroundings of one anchor
BLOCK_WINDOWS = 1_000_000
STRETCHES = 4

_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))


def sliding(values: np.ndarray, width: int, of: np.ufunc) -> np.ndarray:
    """Least (or greatest) value of every ``width`` neighbours, from running ones in blocks of that width."""
    n = len(values) - width + 1
    fill = values.dtype.type(0 if of is np.maximum else np.iinfo(values.dtype).max)
    blocks = np.append(values, np.full(-len(values) % width, fill)).reshape(-1, width)
    ahead = of.accumulate(blocks, axis=1).ravel()
    back = of.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return of(back[:n], ahead[width - 1:width - 1 + n])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Of each anchor its hash and text, start, end and hash of its surroundings inside the text, and its stretches.

    A repeated window holds the anchor and the bytes before and after it in some proportion. For each
    of a few proportions, the stretch is what every such window has in common; its hash is 0 where the
    text is too short for one.
    """
    run = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers(len(data)), out=run[1:])
    inverse = powers(len(data) + 1, inverse=True)
    windows = len(data) - length + 1
    if windows <= 0:
        return np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3, np.empty(0, np.uint64), np.empty((0, STRETCHES), np.uint32)
    hashes = mix((run[ANCHOR:] - run[:-ANCHOR]) * inverse[:len(data) - ANCHOR + 1])
    width = length - ANCHOR + 1
    least = sliding(hashes, width, np.minimum)
    padding = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(sliding(np.concatenate([padding, least, padding]), width, np.maximum) == hashes)
    owner = np.searchsorted(offsets, at, "right") - 1
    start, end = np.maximum(at + ANCHOR - length, offsets[owner]), np.minimum(at + length, offsets[owner + 1])
    inside = (at + ANCHOR <= offsets[owner + 1]) & (end - start >= length)
    at, owner, start, end = at[inside], owner[inside], start[inside], end[inside]
    around = mix((run[end] - run[start]) * inverse[start] + (end - start).astype(np.uint64))
    spare = length - ANCHOR
    step, stretches = -(-spare // STRETCHES), np.zeros((len(at), STRETCHES), np.uint32)
    for i in range(STRETCHES):
        first, last = at - i * step, at + ANCHOR + max(spare - (i + 1) * step, 0)
        whole = np.flatnonzero((first >= offsets[owner]) & (last <= offsets[owner + 1]))
        first, last = first[whole], last[whole]
        stretches[whole, i] = mix((run[last] - run[first]) * inverse[first] + np.uint64(i)) >> np.uint64(32) | np.uint64(1)
    return hashes[at], owner, start, end, around, stretches


def repeated_anchors(texts: DataFrame, length: int, parts: int) -> DataFrame:
    """Anchors with copies, packed by part of the texts' keys: keys, starts, ends, hashes, kinds.

    Start and end are those of the surroundings in the text. Surroundings at one place of one key count
    once: rows that share a key have them too, and so have several equal anchors in a short text. Kinds:
    0 if no other surroundings are equal, but a repeated window can lie inside; 1 if some are equal and
    come earlier; 2 if this is the first of equal ones and stands for them in the comparison with
    others; 3 if it is the first and there is nothing to compare. Around common anchors, 4 and 5 stand
    for 0 and 2.
    """

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def block() -> pa.RecordBatch:
            hashes, keys, starts, ends, around, stretches = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            return dealt((hashes % np.uint64(parts)).astype(np.int64), hashes=hashes, keys=keys, starts=starts, ends=ends, around=around, stretches=stretches)

        for piece in pieces(batches):
            data, offsets = flat(piece.column("text"))
            hashes, owner, start, end, around, stretches = anchors(data, offsets, length)
            keys = piece.column("key").to_numpy(zero_copy_only=False)[owner]
            held.append((hashes, keys, start - offsets[owner], end - offsets[owner], around, stretches))
            if sum(len(h[0]) for h in held) > BLOCK_ANCHORS:
                yield block()
        if held:
            yield block()

    def compare(group: pa.Table) -> pa.Table:
        hashes, around = concat(group.column("hashes"), np.uint64), concat(group.column("around"), np.uint64)
        keys, starts, ends = (concat(group.column(c), np.int64) for c in ("keys", "starts", "ends"))
        stretches = concat(group.column("stretches"), np.uint32).reshape(-1, STRETCHES)
        order = np.argsort(hashes)
        same = hashes[order[1:]] == hashes[order[:-1]]
        order = order[(np.append(same, False) | np.append(False, same))[:len(order)]]
        order = order[np.lexsort((starts[order], keys[order], around[order], hashes[order]))]
        hashes, around, keys, starts, ends, stretches = (x[order] for x in (hashes, around, keys, starts, ends, stretches))
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (around[1:] != around[:-1]) | (keys[1:] != keys[:-1]) | (starts[1:] != starts[:-1]))[:len(hashes)]
        inside = np.diff(np.append(np.flatnonzero(new), len(new))) > 1  # several anchors at one place
        hashes, around, keys, starts, ends, stretches = (x[new] for x in (hashes, around, keys, starts, ends, stretches))
        same = (hashes[1:] == hashes[:-1]) & (around[1:] == around[:-1])
        follows, leads = np.append(False, same)[:len(hashes)], np.append(same, False)[:len(hashes)]
        lone = np.flatnonzero(~follows)
        for i in range(STRETCHES):
            code = hashes[lone] ^ stretches[lone, i]  # of one anchor, these differ just when the stretches do
            _, at, n = np.unique(code, return_inverse=True, return_counts=True)
            inside[lone] |= (n[at] > 1) & (stretches[lone, i] > 0)
        kinds = np.where(follows, 1, np.where(leads, np.where(inside, 2, 3), 0)).astype(np.int8)
        _, at = np.unique(hashes, return_inverse=True)
        open_ = inside & ((kinds == 0) | (kinds == 2))
        common = np.bincount(at, weights=open_)[at] > COMMON if len(at) else open_
        kinds[open_ & common] = np.where(kinds[open_ & common] == 0, 4, 5)
        useful = (kinds > 0) | inside
        keys, starts, ends, hashes, kinds = (x[useful] for x in (keys, starts, ends, hashes, kinds))
        return pa.Table.from_batches([dealt(np.abs(keys % parts), keys=keys, starts=starts, ends=ends, hashes=hashes, kinds=kinds)])

    return (texts.mapInArrow(deal, "part int, hashes binary, keys binary, starts binary, ends binary, around binary, stretches binary").groupBy("part")
            .applyInArrow(compare, "part int, keys binary, starts binary, ends binary, hashes binary, kinds binary"))


def spans_by_text(packed: DataFrame) -> DataFrame:
    """One row for each key from packed rows: key, starts, ends, and hashes and kinds if there are any."""
    columns = {"starts": np.int64, "ends": np.int64, "hashes": np.uint64, "kinds": np.int8}
    columns = {c: kind for c, kind in columns.items() if c in packed.columns}

    def gather(group: pa.Table) -> pa.Table:
        keys = concat(group.column("keys"), np.int64)
        order = np.argsort(keys, kind="stable")
        found, first = np.unique(keys[order], return_index=True)
        cuts = [*first.tolist(), len(order)]
        values = {c: concat(group.column(c), kind)[order] for c, kind in columns.items()}
        return pa.table({"key": found} | {c: pa.array([v[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()) for c, v in values.items()})

    return packed.groupBy("part").applyInArrow(gather, "key long, " + ", ".join(f"{c} binary" for c in columns))


def suffix_order(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions with ``length`` bytes before their end, in suffix order, and each one's rank in it.

    Ranks by the first bytes are joined, two or three at a time, to ranks by more, up to ``length``
    bytes; suffixes equal that far share a rank. ``ends`` is where the text of each position ends.
    """
    room = ends - np.arange(len(data))
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    first = np.zeros(len(data), np.uint64)
    for i in range(8):
        first = (first << np.uint64(8)) | padded[i:i + len(data)]
    rank, depth = np.unique(first, return_inverse=True)[1].astype(np.uint64), 8
    while depth < length:
        ways, bits = (3, 21) if rank.max(initial=0) < 1 << 21 else (2, 32)
        reach = min(ways * depth, length)
        at = np.flatnonzero(room >= reach)
        joined = rank[at]
        for i in range(1, ways):
            joined = (joined << np.uint64(bits)) | rank[at + min(i * depth, reach - depth)]
        rank = np.zeros(len(data), np.uint64)
        rank[at] = np.unique(joined, return_inverse=True)[1]
        depth = reach
    at = np.flatnonzero(room >= length)
    order = at[np.argsort(rank[at], kind="stable")]
    return order, rank[order]


def factor_matches(order: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether the longest previous and the longest next factor of each position in suffix order reach full length.

    Equal suffixes lie side by side with rising positions, so the neighbours with a smaller and with a
    greater position are the previous and the next one, and the match has full length if ranks agree.
    """
    same = rank[1:] == rank[:-1]
    return np.append(False, same)[:len(order)], np.append(same, False)[:len(order)]


def runs(text: np.ndarray, place: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and end of the stretches that windows at these places cover together."""
    order = np.lexsort((place, text))
    text, place = text[order], place[order]
    first = np.append(True, (text[1:] != text[:-1]) | (place[1:] > place[:-1] + 1))[:len(text)]
    return text[first], place[first], place[np.append(first[1:], True)[:len(text)]] + length


def equal_windows(hashes: np.ndarray, text: np.ndarray, place: np.ndarray, keep_first: bool) -> tuple[np.ndarray, ...]:
    """The windows sorted by hash and place, without repetitions, and whether each is the first of its hash and is a repeat."""
    order = np.lexsort((place, text, hashes))
    hashes, text, place = hashes[order], text[order], place[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]) | (place[1:] != place[:-1]))[:len(hashes)]
    hashes, text, place = hashes[new], text[new], place[new]
    earlier, later = factor_matches(place, hashes)
    return hashes, text, place, ~earlier, earlier if keep_first else earlier | later


SURROUNDINGS = "part int, anchor long, key long, start long, around binary, hashes binary, keys binary, starts binary, ends binary"


def surroundings(texts: DataFrame, spans: DataFrame, length: int, keep_first: bool, parts: int) -> DataFrame:
    """What is left to compare, dealt to parts, in three kinds of rows.

    The text around an anchor: anchor (its hash), key, start, around. Windows around common anchors, one
    for each hash in a block of them: hashes, keys, starts. Repeats that their block has found already:
    keys, starts, ends.
    """
    names = [c.split()[0] for c in SURROUNDINGS.split(", ")]
    schema = pa.schema([("part", pa.int32()), *[(c, pa.int64()) for c in names[1:4]], *[(c, pa.binary()) for c in names[4:]]])

    def batch(columns: dict[str, pa.Array]) -> pa.RecordBatch:
        n = len(columns["part"])
        return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

    def named(packed: pa.RecordBatch) -> pa.RecordBatch:
        return batch(dict(zip(packed.schema.names, packed.columns, strict=True)))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def block() -> Iterator[pa.RecordBatch]:
            hashes, text, place, first, hit = equal_windows(*(np.concatenate(x) for x in zip(*held, strict=True)), keep_first)
            held.clear()
            yield named(dealt((hashes[first] % np.uint64(parts)).astype(np.int64), hashes=hashes[first], keys=text[first], starts=place[first]))
            text, start, end = runs(text[hit], place[hit], length)
            yield named(dealt(np.abs(text % parts), keys=text, starts=start, ends=end))

        for piece in pieces(batches):
            rows = []
            for text, key, *packed in zip(*(piece.column(c) for c in ("text", "key", "starts", "ends", "hashes", "kinds")), strict=True):
                starts, ends, hashes, kinds = (np.frombuffer(x.as_buffer(), t) for x, t in zip(packed, (np.int64, np.int64, np.uint64, np.int8), strict=True))
                raw = text.as_buffer()
                for i in np.flatnonzero((kinds == 0) | (kinds == 2)):
                    rows.append((int(hashes[i] % np.uint64(parts)), int(hashes[i].view(np.int64)), key.as_py(), int(starts[i]), raw[int(starts[i]):int(ends[i])].to_pybytes()))
                if (kinds >= 4).any():
                    place = np.unique(np.concatenate([np.arange(a, b - length + 1) for a, b in zip(starts[kinds >= 4], ends[kinds >= 4], strict=True)]))
                    held.append((window_hashes(np.frombuffer(raw, np.uint8), place, length), np.full(len(place), key.as_py()), place))
                    if sum(len(h[0]) for h in held) > BLOCK_WINDOWS:
                        yield from block()
            if rows:
                yield batch(dict(zip(names[:5], map(pa.array, zip(*rows, strict=True)), strict=True)))
        if held:
            yield from block()

    return texts.join(spans, "key").mapInArrow(cut, SURROUNDINGS)


def window_hashes(data: np.ndarray, place: np.ndarray, length: int) -> np.ndarray:
    """A hash of each window of the text that begins at one of the places."""
    run = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers(len(data)), out=run[1:])
    return mix((run[place + length] - run[place]) * powers(len(data) + 1, inverse=True)[place])


def matched(around: DataFrame, length: int, keep_first: bool, parts: int) -> DataFrame:
    """Repeated windows found in surroundings, as packed spans by part of the keys: keys, starts, ends."""

    def compare(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Keys and places of the windows that repeat in the surroundings of a few anchors."""
        sizes = np.array([len(x.as_buffer()) for x in group.column("around")])
        data, bounds = concat(group.column("around"), np.uint8), np.concatenate([[0], np.cumsum(sizes)])
        owner = np.repeat(np.arange(len(sizes)), sizes)
        order, rank = suffix_order(data, bounds[owner + 1], length)
        keys, begins = group.column("key").to_numpy(), group.column("start").to_numpy()
        # The same place of a text can lie in the surroundings of two anchors; that is no repeat.
        text, place = keys[owner[order]], begins[owner[order]] + order - bounds[owner[order]]
        by_place = np.lexsort((place, text, rank))
        rank, text, place = rank[by_place], text[by_place], place[by_place]
        new = np.append(True, (rank[1:] != rank[:-1]) | (text[1:] != text[:-1]) | (place[1:] != place[:-1]))[:len(rank)]
        rank, text, place = rank[new], text[new], place[new]
        earlier, later = factor_matches(place, rank)
        hit = earlier if keep_first else earlier | later
        return text[hit], place[hit]

    def search(group: pa.Table) -> pa.Table:
        found = group.filter(pc.field("ends").is_valid())
        spans = [tuple(concat(found.column(c), np.int64) for c in ("keys", "starts", "ends"))]
        windows = group.filter(pc.field("hashes").is_valid())
        _, text, place, _, hit = equal_windows(concat(windows.column("hashes"), np.uint64), *(concat(windows.column(c), np.int64) for c in ("keys", "starts")), keep_first)
        spans.append(runs(text[hit], place[hit], length))
        group = group.filter(pc.field("anchor").is_valid()).sort_by("anchor")
        if group.num_rows:
            anchor = group.column("anchor").to_numpy()
            starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
            cuts = [*starts[np.unique(np.searchsorted(starts, np.arange(0, len(anchor), BLOCK_SURROUNDINGS)).clip(max=len(starts) - 1))].tolist(), len(anchor)]
            spans += [runs(*compare(group.slice(a, b - a)), length) for a, b in zip(cuts, cuts[1:], strict=False)]
        keys, starts, ends = (np.concatenate(x) for x in zip(*spans, strict=True))
        return pa.Table.from_batches([dealt(np.abs(keys % parts), keys=keys, starts=starts, ends=ends)])

    return around.groupBy("part").applyInArrow(search, "part int, keys binary, starts binary, ends binary")


def repeated_spans(texts: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Where each text (key, text) has bytes of repeated windows: key, starts, ends (packed, may overlap)."""
    parts = part_count(texts)
    found = saved(spans_by_text(repeated_anchors(texts, length, parts)), "repeated-passages")

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for starts, ends, kinds in zip(*(batch.column(c) for c in ("starts", "ends", "kinds")), strict=True):
                kinds = np.frombuffer(kinds.as_buffer(), np.int8)
                equal = kinds == 1 if keep_first else (kinds > 0) & (kinds != 4)
                spans.append([np.frombuffer(x.as_buffer(), np.int64)[equal].tobytes() for x in (starts, ends)])
            yield pa.RecordBatch.from_arrays([batch.column("key"), *(pa.array([s[i] for s in spans], pa.binary()) for i in (0, 1))], ["key", "starts", "ends"])

    kind = "key long, starts binary, ends binary"
    inner = spans_by_text(matched(surroundings(texts, found, length, keep_first, parts), length, keep_first, parts))
    return found.select("key", "starts", "ends", "kinds").mapInArrow(whole, kind).union(inner).groupBy("key").agg(
        F.collect_list("starts").alias("starts"), F.collect_list("ends").alias("ends"))


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans joined into maximal ones."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order]) if len(order) else ends
    first = np.append(True, starts[1:] > ends[:-1])[:len(starts)]
    return starts[first], ends[np.append(first[1:], True)[:len(ends)]]


def cut_documents(documents: DataFrame, length: int, keep_first: bool, whole_characters: bool = False) -> DataFrame:
    """Every document as row (a struct), with removed (spans of bytes in the old text) and kept (the other bytes)."""
    key = F.xxhash64("row.doc_id", "row.text")
    keyed = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")).withColumn("key", key)
    texts = keyed.select("key", F.coalesce("row.text", F.lit("")).alias("text"))
    joined = keyed.join(repeated_spans(texts, length, keep_first), "key", "left")
    same = Window.partitionBy("key")
    copy = F.row_number().over(same.orderBy("key")) > 1 if keep_first else F.count(F.lit(1)).over(same) > 1
    joined = joined.select("row", F.col("row.text").alias("text"), "starts", "ends", copy.alias("copy"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            removed, kept = [], []
            for text, starts, ends, copy in zip(*(piece.column(c) for c in ("text", "starts", "ends", "copy")), strict=True):
                raw = text.as_buffer() if text.is_valid else pa.py_buffer(b"")
                a, b = (np.frombuffer(b"".join(x.as_py() or ()), np.int64) for x in (starts, ends))
                a, b = ([0], [raw.size]) if copy.as_py() and raw.size >= length else (x.tolist() for x in merged(a, b))
                if whole_characters and a:
                    a, b = widened(raw, a, b)
                removed.append([{"start": x, "end": y} for x, y in zip(a, b, strict=True)])
                kept.append(b"".join([raw[x:y].to_pybytes() for x, y in zip([0, *b], [*a, raw.size], strict=True)]))
            spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([piece.column("row"), pa.array(removed, spans), pa.array(kept, pa.binary())], ["row", "removed", "kept"])

    spans = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([joined.schema["row"], T.StructField("removed", spans), T.StructField("kept", T.BinaryType())])
    return joined.mapInArrow(cut, schema)


def widened(raw: pa.Buffer, starts: list[int], ends: list[int]) -> tuple[list[int], list[int]]:
    """Spans that also take the characters of which they hold a part; those that come to touch are joined."""
    data = np.frombuffer(raw, np.uint8)
    inner = lambda at: at < len(data) and data[at] & 0xC0 == 0x80
    for i in range(len(starts)):
        while inner(starts[i]):
            starts[i] -= 1
        while inner(ends[i]):
            ends[i] += 1
    return tuple(x.tolist() for x in merged(np.array(starts), np.array(ends)))


def without_repeats(documents: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """All columns of the documents, with removed (spans of bytes in the old text) and kept (the other bytes).

    Every byte covered by a string of ``length`` bytes that also starts earlier, in another row or the
    same one, goes; rows have a fixed order that follows from a hash of doc_id and text, and of rows
    equal in both any one is the first. Without ``keep_first``, strings that start again later go too,
    so that no copy stays. Null counts as empty. ``kept`` is binary, as a cut can fall inside a
    character. Columns named removed or kept give way to the new ones. A text is held whole by one
    task, which takes about 60 times its size in memory.
    """
    others = [F.col(f"row.`{c}`") for c in documents.columns if c.lower() not in ("removed", "kept")]
    return cut_documents(documents, length, keep_first).select(*others, "removed", "kept")


def shortened(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents without strings of ``length`` bytes that stand earlier already; texts left empty by this go.

    A cut takes the whole of a character of which it meets a part. n_chars follows the text, where there is one.
    """
    cut = cut_documents(documents, length, True, whole_characters=True)
    changed, text = F.size("removed") > 0, F.col("kept").cast("string")
    new = {"text": text} | ({"n_chars": F.char_length(text).cast(documents.schema["n_chars"].dataType)} if "n_chars" in documents.columns else {})
    columns = [(F.when(changed, new[c]).otherwise(F.col(f"row.`{c}`")) if c in new else F.col(f"row.`{c}`")).alias(c) for c in documents.columns]
    return cut.where(~changed | (F.octet_length("kept") > 0)).select(*columns)


def passage_removal(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """What the removal of all copies does to each document: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    found = without_repeats(documents.select("doc_id", "text"), length, keep_first=False)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every document because a 200-byte string around them occurs again."""
    return passage_removal(table(spark, data_dir, "documents"))
