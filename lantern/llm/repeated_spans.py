"""Removing passages that occur earlier in the corpus, byte for byte.

Every byte covered by a string of LENGTH bytes that also starts earlier goes.
Anchors make that a distributed job: of the short strings within any LENGTH
bytes the one with the smallest hash is an anchor, so equal passages have equal
anchors at equal places. What surrounds an anchor as far as a passage can reach
is its context. A context met before is repeated as a whole. First contexts
that share an anchor with others are sorted as a suffix array over many
documents is built column by column: from the last column to the first, each
round puts one more symbol before every string, and updates their order and
the common prefixes of neighbours. Neighbours with LENGTH symbols in common
hold the same passage, and the earliest of them stays. Where very many contexts
share an anchor, the earliest place of each passage is found by its hash instead.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lantern.llm.near_duplicates import _FACTOR, _INVERSE, _OF_PLACE, mixed
from lantern.llm.tasks import Batches, map_batches
from lantern.llm.word_ids import slices, text_column
from lantern.sources.tables import materialize

LENGTH, ANCHOR = 100, 24
#: An anchor can begin so many bytes after the passage that it stands for.
REACH = LENGTH - ANCHOR
#: Finding anchors takes some 50 bytes of memory for each byte of text that a task handles at once.
SLICE_BYTES = 250_000
#: Contexts sorted at a time; all those of one anchor stay together, unless they are more.
SORTED = 50_000

_U = np.uint64
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def _over_windows(x: np.ndarray, width: int, pick) -> np.ndarray:
    """`pick` (minimum or maximum) of each `width` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x, done = pick(x[:-step], x[step:]), done + step
    return x


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = text_column(texts)
    bounds = np.r_[0, np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))].astype(np.int64)
    return np.frombuffer("".join(column.to_pylist()).encode(), np.uint8), bounds


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of the bytes' values, and what makes a difference of two sums independent of its place."""
    sums = np.r_[_U(0), np.cumsum(_BYTE[data] * np.cumprod(np.full(len(data), _FACTOR, np.uint64)))]
    return sums, np.cumprod(np.full(len(data), _INVERSE, np.uint64))


def find_anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash, context hash, document and place of each anchor, and where its context begins and ends in the document."""
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 6
    sums, shift = _sums(data)
    hashes = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * shift[: len(data) - ANCHOR + 1]) | _U(1)
    least = _over_windows(hashes, REACH + 1, np.minimum)
    for end in bounds[1:-1]:  # strings that run on into the next document
        least[max(0, end - LENGTH + 1) : end] = 0
    reached = _over_windows(np.r_[np.zeros(REACH, _U), least, np.zeros(REACH, _U)], REACH + 1, np.maximum)
    at = np.flatnonzero(reached == hashes)
    document = np.searchsorted(bounds, at, "right") - 1
    start, end = np.maximum(at - REACH, bounds[document]), np.minimum(at + LENGTH, bounds[document + 1])
    context = mixed((sums[end] - sums[start]) * shift[start] + (at - start).astype(_U) * _OF_PLACE[0] + (end - at).astype(_U) * _OF_PLACE[1])
    first = bounds[document]
    return hashes[at].view(np.int64), context.view(np.int64), document, at - first, start - first, end - first


def _anchors(batches: Batches) -> Batches:
    for part in (s for batch in batches for s in slices(batch, limit=SLICE_BYTES)):
        anchor, context, document, place, start, end = find_anchors(*_bytes_of(part.column("text")))
        owner = [part.column(c).to_numpy()[document] for c in ("id", "row")]
        columns = [anchor, context, *owner, place, (place - start).astype(np.int16), (end - place).astype(np.int16)]
        yield pa.record_batch([*map(pa.array, columns)], names=["anchor", "context", "id", "row", "place", "left", "right"])


def _once(batches: Batches) -> Batches:
    """Slices of the batches, with one of the rows that are copies of each other."""
    met = set()
    for part in (s for batch in batches for s in slices(batch, limit=SLICE_BYTES)):
        new = []
        for key in zip(part.column("id").to_pylist(), part.column("row").to_pylist()):
            new.append(key not in met)
            met.add(key)
        if any(new):
            yield part.filter(pa.array(new))


def _contexts(batches: Batches) -> Batches:
    """The bytes around each open anchor, padded to REACH before and LENGTH after it."""
    for part in _once(batches):
        data, bounds = _bytes_of(part.column("text"))
        data = np.r_[np.zeros(REACH, np.uint8), data, np.zeros(LENGTH, np.uint8)]
        open_ = part.column("open").to_pylist()
        counts = [len(o) for o in open_]
        flat = [o for document in open_ for o in document]
        place = np.array([o["place"] for o in flat])
        at = place + np.repeat(bounds[:-1], counts)
        left, right = np.array([o["left"] for o in flat]), np.array([o["right"] for o in flat])
        column = np.arange(-REACH, LENGTH)
        for i in range(0, len(at), SORTED):
            some = slice(i, i + SORTED)
            text = data[at[some, None] + REACH + column]
            text[(column < -left[some, None]) | (column >= right[some, None])] = 0
            yield pa.record_batch(
                [
                    pa.array([o["anchor"] for o in flat[some]], pa.int64()),
                    *(pa.array(np.repeat(part.column(c).to_numpy(), counts)[some]) for c in ("id", "row")),
                    pa.array(place[some]),
                    pa.array(left[some], pa.int16()),
                    pa.array(right[some], pa.int16()),
                    pa.array([row.tobytes() for row in text], pa.binary()),
                ],
                names=["anchor", "id", "row", "place", "left", "right", "text"],
            )


def _passages(batches: Batches) -> Batches:
    """A hash of each LENGTH bytes in the contexts of open anchors, and where they start."""
    for part in _once(batches):
        data, bounds = _bytes_of(part.column("text"))
        sums, shift = _sums(data)
        open_ = part.column("open")
        document = np.repeat(np.arange(len(part)), pc.list_value_length(open_).to_numpy(zero_copy_only=False))
        anchor, place, left, right = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in open_.flatten().flatten())
        for i in range(0, len(document), SORTED // REACH):
            some = slice(i, i + SORTED // REACH)
            counts = (left + right)[some] - LENGTH + 1
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            start, owner = np.repeat((place - left)[some], counts) + nth, np.repeat(document[some], counts)
            at = start + bounds[owner]
            passage = mixed((sums[at + LENGTH] - sums[at]) * shift[at]).view(np.int64)
            columns = [np.repeat(anchor[some], counts), passage, *(part.column(c).to_numpy()[owner] for c in ("id", "row")), start]
            yield pa.record_batch([*map(pa.array, columns)], names=["anchor", "passage", "id", "row", "start"])


def repeated_starts(text: np.ndarray, left: np.ndarray, right: np.ndarray, age: np.ndarray) -> np.ndarray:
    """For each context and start of a passage in it: whether a context of lower age has the same passage there.

    `text` has one context a row. Columns are inserted from the last to the
    first; `order` is the sorted order of what follows, `common` the common
    prefix of each string with the one before it in that order.
    """
    n, width = text.shape
    columns, found = np.ascontiguousarray(text.T), np.zeros((n, REACH + 1), bool)
    order, common = np.arange(n), np.zeros(n + 1, np.int16)
    common[1:n] = 0
    for c in range(width - 1, -1, -1):
        symbol = columns[c][order]
        moved = np.argsort(symbol, kind="stable")
        symbol, order = symbol[moved], order[moved]
        longer = np.flatnonzero(symbol[1:] == symbol[:-1])
        between = np.stack([moved[longer] + 1, moved[longer + 1] + 1], axis=1).reshape(-1)
        updated = np.zeros(n + 1, np.int16)
        if len(between):
            # With nothing yet inserted, all strings are empty and have nothing in common.
            updated[longer + 1] = np.minimum.reduceat(common, between)[::2] + 1
        common = updated
        if c <= REACH:
            whole = (REACH - c <= left[order]) & (c + LENGTH - REACH <= right[order])
            runs = np.flatnonzero(common[:n] < LENGTH)
            ages = np.where(whole, age[order], np.iinfo(np.int64).max)
            least = np.repeat(np.minimum.reduceat(ages, runs), np.diff(np.r_[runs, n]))
            found[order, c] = whole & (ages > least)
    return found


def _sort_contexts(batches: Batches) -> Batches:
    """Repeated spans among contexts that come sorted by anchor."""

    def spans(table: pa.Table) -> pa.RecordBatch:
        ids, rows, place, left, right = (table[c].to_numpy() for c in ("id", "row", "place", "left", "right"))
        text = np.frombuffer(b"".join(table["text"].to_pylist()), np.uint8).reshape(len(ids), -1)
        by_age = np.lexsort((place, rows, ids))
        new = np.r_[True, np.any([np.diff(x[by_age]) != 0 for x in (ids, rows, place)], axis=0)]
        age = np.empty(len(ids), np.int64)
        age[by_age] = np.cumsum(new)
        edges = np.diff(np.pad(repeated_starts(text, left, right, age), ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, first = np.nonzero(edges == 1)
        last = np.nonzero(edges == -1)[1] - 1
        begin = place[row] - REACH
        return pa.record_batch([ids[row], rows[row], begin + first, begin + last + LENGTH], names=["id", "row", "start", "end"])

    kept: list[pa.RecordBatch] = []
    for batch in batches:
        kept.append(batch)
        if sum(map(len, kept)) >= SORTED:
            table = pa.Table.from_batches(kept)
            anchor = table["anchor"].to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))
            if cut:
                yield spans(table.slice(0, cut))
                kept = table.slice(cut).to_batches()
    if sum(map(len, kept)):
        yield spans(pa.Table.from_batches(kept))


def _cut(batches: Batches, whole_characters: bool) -> Batches:
    for part in (s for batch in batches for s in slices(batch)):
        rows = []
        for text, spans, copy in zip(*(part.column(c).to_pylist() for c in ("text", "spans", "copy"))):
            data, keep, end, gone, runs = (text or "").encode(), [], 0, 0, 0
            if copy and len(data) >= LENGTH:
                spans = [{"start": 0, "end": len(data)}]
            for a, b in sorted((s["start"], s["end"]) for s in spans or ()):
                if a > end or not runs:
                    keep.append(data[end:a])
                    runs += 1
                gone += max(0, b - max(a, end))
                end = max(end, b)
            keep.append(data[end:])
            if whole_characters:  # only at its ends can a piece have incomplete ones
                keep = [piece.decode(errors="ignore").encode() for piece in keep]
            rows.append((len(data), gone, runs, b"".join(keep)))
        types = pa.int64(), pa.int64(), pa.int64(), pa.binary()
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
        others = part.column("others")
        names = [f.name for f in others.type]
        yield pa.record_batch([*others.flatten(), *columns], names=[*names, "n_bytes", "n_removed", "n_spans", "kept"])


def _later_passages(opened: DataFrame) -> DataFrame:
    """Repeated spans in the contexts of open anchors, in whatever number they share one."""
    passages = materialize(map_batches(opened, _passages, "anchor long, passage long, id long, row long, start long"), "passages")
    place = F.struct("id", "row", "start")
    first = passages.groupBy("anchor", "passage").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Stored, so that a join with a passage of very many documents can be split.
    later = passages.join(materialize(first, "first_passages"), ["anchor", "passage"]).where(place > F.col("first"))
    return later.select("id", "row", "start", (F.col("start") + LENGTH).alias("end"))


def repeated_spans(docs: DataFrame, together: int = SORTED) -> DataFrame:
    """(id, row, start, end) of repeated byte ranges, which may overlap, in documents (id, row, text).

    Documents come in the order of id and row. Rows that have both in common
    are copies of one document, and what they repeat of each other is left out.
    No task holds more than `together` distinct contexts of one anchor.
    """
    docs = docs.select("id", "row", "text")
    anchors = map_batches(docs, _anchors, "anchor long, context long, id long, row long, place long, left smallint, right smallint")
    same = Window.partitionBy("anchor", "context").orderBy("id", "row", "place")
    alike = Window.partitionBy("anchor")
    ranked = anchors.repartition("anchor").withColumn("nth", F.rank().over(same)).withColumn("copy", F.row_number().over(same) > F.col("nth"))
    ranked = ranked.withColumn("contexts", F.count(F.when((F.col("nth") == 1) & ~F.col("copy"), 1)).over(alike))
    marked = ranked.where("(nth > 1 or contexts > 1) and not copy").withColumn("many", F.col("contexts") > together)
    marked = materialize(marked.drop("context", "contexts", "copy"), "repeated_anchors")
    again = marked.where("nth > 1").selectExpr("id", "row", "place - left as start", "place + right as end")

    def opened(which: str) -> DataFrame:
        anchors = F.collect_list(F.struct("anchor", "place", "left", "right")).alias("open")
        return docs.join(marked.where("nth = 1").where(which).groupBy("id", "row").agg(anchors), ["id", "row"])

    contexts = map_batches(
        opened("not many"), _contexts, "anchor long, id long, row long, place long, left smallint, right smallint, text binary"
    )
    in_order = contexts.repartition("anchor").sortWithinPartitions("anchor")
    found = again.union(map_batches(in_order, _sort_contexts, "id long, row long, start long, end long"))
    # Most corpora have no such anchor, and need not be read again for them.
    return found if marked.where("nth = 1 and many").isEmpty() else found.union(_later_passages(opened("many")))


def remove_repeats(docs: DataFrame, together: int = SORTED, whole_characters: bool = False) -> DataFrame:
    """Replace the `text` of `docs` (doc_id, text, ...) by what does not occur earlier.

    Adds n_bytes, n_removed, n_spans and kept, the remaining UTF-8 bytes, in
    which a character may be cut; with `whole_characters`, what is left of
    such a character goes too. Columns of these names are replaced. Every row is a document. Earlier is in a
    document of smaller doc_id, or before in the same one; documents without
    doc_id come first. Those that share a doc_id, or have none, are in an
    order set by a hash of their text. Other columns are kept. `together`
    bounds what a task sorts at a time, and does not change the result.
    """
    others = [f for f in docs.schema.fields if f.name not in ("text", "n_bytes", "n_removed", "n_spans", "kept")]
    keyed = docs.select(
        F.struct(*(docs[f"`{f.name}`"] for f in others)).alias("others"),
        "text",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"),
        F.xxhash64("doc_id", "text").alias("row"),
    )
    spans = repeated_spans(keyed, together).groupBy("id", "row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    # Of rows alike in doc_id and text any may count as the first.
    found = keyed.join(spans, ["id", "row"], "left").withColumn("at", F.monotonically_increasing_id())
    found = found.withColumn("copy", F.col("at") > F.min("at").over(Window.partitionBy("id", "row")))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "n_bytes long, n_removed long, n_spans long, kept binary"])
    return map_batches(found.select("others", "text", "spans", "copy"), partial(_cut, whole_characters=whole_characters), schema)
