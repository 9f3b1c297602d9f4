"""Packing documents into training sequences of several context sizes.

Each task packs the documents it reads, so no text is shuffled. A document is
routed to the smallest context size that holds it (longer ones are cut into
whole windows of the largest size first). Windows open with the longest piece
that waits; the gap behind it is filled with the longest shorter pieces that
fit, and what is left of it with a piece cut to measure. So every window is
full, but for the last one of a task. Windows are numbered across tasks once
all are packed, and so many in a row make a training step.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lantern.llm.tasks import Batches, map_batches
from lantern.llm.token_files import encoder
from lantern.llm.word_ids import slices
from lantern.sources.tables import materialize

CONTEXT_SIZES = (512, 1024, 2048, 4096)
#: Tokens in the step group of one context size: every step costs the same.
STEP_TOKENS = 65_536
PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "context_size int, nth long, ids binary"
)


class Packer:
    """Packs pieces (length, document, start) of documents into full windows."""

    def __init__(self, sizes: tuple[int, ...] = CONTEXT_SIZES):
        self.sizes = sorted(sizes)
        self.waiting: list[tuple[int, int, int]] = []  # by length

    def add(self, document: int, length: int) -> None:
        insort(self.waiting, (length, document, 0))

    def windows(self, last: bool = False):
        """Yield (context size, pieces) while windows can be filled; at last, what is left too."""
        largest, tokens = self.sizes[-1], sum(n for n, _, _ in self.waiting)
        while self.waiting and (tokens >= largest or last):
            length, document, start = self.waiting.pop()
            size = next((s for s in self.sizes if s >= length), largest)
            pieces, gap = [(min(length, size), document, start)], size - length
            if gap < 0:
                insort(self.waiting, (-gap, document, start + size))
            while gap > 0 and self.waiting:
                at = bisect_right(self.waiting, (gap, np.inf, 0))
                if at:
                    piece = self.waiting.pop(at - 1)
                else:  # nothing fits whole: cut the shortest to measure
                    n, document, start = self.waiting.pop(0)
                    insort(self.waiting, (n - gap, document, start + gap))
                    piece = gap, document, start
                pieces.append(piece)
                gap -= piece[0]
            tokens -= size - max(gap, 0)
            yield size if gap <= 0 else largest, pieces


def _pack(batches: Batches, tokenizer: str) -> Batches:
    first = TaskContext.get().partitionId() << 32
    packer, kept, made, windows = Packer(), {}, 0, {}
    document = 0

    def rows(last: bool) -> pa.RecordBatch:
        nonlocal made
        out = []
        for size, pieces in packer.windows(last):
            nth = windows[size] = windows.get(size, -1) + 1
            offset = 0
            for length, doc, start in pieces:
                doc_id, ids = kept[doc]
                data = ids[start : start + length].tobytes()
                out.append((doc_id, start, length, len(ids), first + made, offset, size, nth, data))
                offset += length
            made += 1
        waiting = {doc for _, doc, _ in packer.waiting}
        for doc in [d for d in kept if d not in waiting]:
            del kept[doc]
        columns = zip(*out) if out else [[]] * 9
        types = [pa.int64()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
        names = [c.split()[0] for c in PIECES.split(", ")]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    for part in (s for batch in batches for s in slices(batch)):
        ids, starts = encoder(tokenizer).encode_ended(part.column("text"))
        for doc_id, a, b in zip(part.column("doc_id").to_pylist(), starts, starts[1:]):
            kept[document] = doc_id, ids[a:b].astype("<u4")
            packer.add(document, int(b - a))
            document += 1
        yield rows(last=False)
    yield rows(last=True)


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pack the ids of `docs` (doc_id, text), each followed by an end id; one row per piece.

    `start` counts the document's ids before the piece, `offset` those before
    it in its sequence. A sequence is as long as its context_size, except the
    last one of a task, which is to be padded. Sequences of one step_id have
    one context size and STEP_TOKENS tokens together, padding included; only
    the last step of a context size can have fewer. Null texts count as
    empty; repeated rows are packed as often as they come; an empty table
    gives no rows; other columns are ignored.
    """
    packed = map_batches(docs.selectExpr("cast(doc_id as long) doc_id", "text"), partial(_pack, tokenizer=tokenizer), PIECES)
    packed = materialize(packed, "packed_pieces").withColumn("task", F.shiftright("sequence_id", 32))
    earlier = Window.partitionBy("context_size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    totals = packed.groupBy("task", "context_size").agg((F.max("nth") + 1).alias("windows"))
    before = totals.select("task", "context_size", F.coalesce(F.sum("windows").over(earlier), F.lit(0)).alias("before"))
    kind = F.array_position(F.array(*map(F.lit, CONTEXT_SIZES)), F.col("context_size")) - 1
    step = F.expr(f"(before + nth) * context_size div {STEP_TOKENS}") * len(CONTEXT_SIZES) + kind
    numbered = packed.join(F.broadcast(before), ["task", "context_size"]).withColumn("step_id", step)
    return numbered.select("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "context_size", "step_id", "ids")
