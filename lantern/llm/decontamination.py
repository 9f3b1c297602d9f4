"""Passages of benchmark items inside documents, found by one Aho-Corasick automaton.

Items and documents are normalised alike: A-Z as a-z, and one space between
words. All runs of WINDOW words of all items go into one automaton, which goes
through each text once. What it finds is mapped back to places in the original.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lantern.llm.tasks import Batches, map_batches
from lantern.llm.word_ids import slices, text_column
from lantern.sources.tables import materialize

WINDOW = 10
#: Characters of windows in one automaton, which takes about 100 bytes for each.
#: More items than that are searched for by several automata, one after another.
AUTOMATON_CHARACTERS = 4_000_000
SLICE_BYTES = 2_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.isin(np.arange(256), [*range(48, 58), *range(97, 123), *range(128, 256)])
_SPACE, _END = 32, 10


class Words:
    """The words of a column of texts, and the column's normal form.

    `normal` holds each text as " word word ... \\n"; characters stand for bytes.
    """

    def __init__(self, texts: pa.Array):
        edge, end, space = (pa.scalar(x, pa.large_string()) for x in ("", "\n", " "))
        framed = pc.binary_join_element_wise(edge, text_column(texts), end, space)
        self.bounds = np.frombuffer(framed.buffers()[1], np.int64, len(framed) + 1, framed.offset * 8)
        self.data = np.frombuffer(framed.buffers()[2], np.uint8, self.bounds[-1])
        lowered = _LOWER[self.data]
        inside = _IN_WORD[lowered]
        change = np.flatnonzero(np.diff(inside, prepend=False))
        self.starts, self.ends = change[::2], change[1::2]
        kept = inside.copy()
        kept[self.ends] = kept[self.bounds[:-1]] = kept[self.bounds[1:] - 1] = True
        lowered[~inside] = _SPACE
        lowered[self.bounds[1:] - 1] = _END
        self.normal = lowered[kept].tobytes().decode("latin-1")
        #: The text that each word belongs to, and each text's first word.
        self.text = np.searchsorted(self.bounds, self.starts, "right") - 1
        self.first = np.searchsorted(self.starts, self.bounds)

    def last_at(self, places: np.ndarray) -> np.ndarray:
        """The words that end before these places of the normal form, which are spaces."""
        lengths = self.ends - self.starts
        # Before a word's end stand its text's and earlier texts' frames (two characters each), and the words with a space each.
        ends = np.cumsum(lengths + 1) + 2 * self.text
        return np.searchsorted(ends, places)

    def characters(self, text: int, places: np.ndarray) -> np.ndarray:
        """Byte places inside one text as characters of the original."""
        own = self.data[self.bounds[text] + 1 : self.bounds[text + 1]]
        return np.r_[0, np.cumsum((own & 0xC0) != 0x80)][places - self.bounds[text] - 1]


def _windows(batches: Batches) -> Batches:
    """(window, item) for every window of every item."""
    for part in (s for batch in batches for s in slices(batch, limit=SLICE_BYTES)):
        words = Words(part.column("text"))
        windows, items = [], []
        for item, text in zip(part.column("item").to_pylist(), words.normal.split("\n")):
            own = text.split()
            windows += [f" {' '.join(own[i : i + WINDOW])} ".encode("latin-1") for i in range(max(1, len(own) - WINDOW + 1)) if own]
            items += [item] * (len(windows) - len(items))
        yield pa.record_batch([pa.array(windows, pa.binary()), pa.array(items, pa.string())], names=["window", "item"])


@lru_cache(maxsize=1)
def _automaton(windows: Broadcast):
    from ahocorasick import STORE_INTS, Automaton

    automaton = Automaton(STORE_INTS)
    for i, (window, _) in enumerate(windows.value):
        automaton.add_word(window.decode("latin-1"), i)
    automaton.make_automaton()
    return automaton, np.array([window.count(b" ") - 1 for window, _ in windows.value])


def _search(batches: Batches, windows: Broadcast, sofar: bool) -> Batches:
    """Add n_words, spans and items; with `sofar`, to those that the batches have already."""
    automaton, lengths = _automaton(windows) if windows.value else (None, None)
    for part in (s for batch in batches for s in slices(batch, limit=SLICE_BYTES)):
        words = Words(part.column("text"))
        n = np.diff(words.first)
        found = np.array(list(automaton.iter(words.normal)) if automaton else [], np.int64).reshape(-1, 2)
        last = words.last_at(found[:, 0])
        edges = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(edges, last + 1 - lengths[found[:, 1]] if len(found) else last, 1)
        np.add.at(edges, last + 1, -1)
        hit = np.cumsum(edges)[:-1] > 0
        items = defaultdict(set)
        for text, window in np.unique(np.stack([words.text[last], found[:, 1]], axis=1), axis=0).tolist():
            items[text].update(windows.value[window][1])
        spans = defaultdict(list)
        if sofar:
            part, before = part.select(part.schema.names[:-4]), part.select(["spans", "items"]).to_pylist()
            for text, row in enumerate(before):
                items[text].update(row["items"])
                if row["spans"]:
                    starts = words.characters(text, words.starts[words.first[text] : words.first[text + 1]])
                    for span in row["spans"]:
                        a, b = np.searchsorted(starts, [span["start"], span["end"]]) + words.first[text]
                        hit[a:b] = True
        # Runs of hit words end with their text.
        opens = hit & np.r_[True, ~hit[:-1] | (words.text[1:] != words.text[:-1])][: len(hit)]
        closes = hit & np.r_[~hit[1:] | (words.text[1:] != words.text[:-1]), True][: len(hit)]
        runs = np.stack([words.starts[opens], words.ends[closes]], axis=1)
        of_text = words.text[opens]
        for text in np.unique(of_text).tolist():
            spans[text] = [{"start": a, "end": b} for a, b in words.characters(text, runs[of_text == text]).tolist()]
        rows = range(len(part))
        n_hit = np.diff(np.r_[0, np.cumsum(hit)][words.first])
        added = [
            pa.array(n, pa.int64()),
            pa.array(n_hit, pa.int64()),
            pa.array([spans.get(i, []) for i in rows], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            pa.array([sorted(items.get(i, [])) for i in rows], pa.list_(pa.string())),
        ]
        yield pa.record_batch([*part.columns, *added], names=[*part.schema.names, "n_words", "n_hit", "spans", "items"])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add to each row of `docs` (text) what it holds of `benchmark` (item_id, text).

    Added are n_words; n_hit, the words inside passages of an item; spans, the
    maximal runs of such words as (start, end) in characters of the text; and
    items, the ids of those items as sorted text. They replace columns of the
    same names. A passage is WINDOW consecutive words of an item, or a whole
    item of fewer. Null and empty texts have no words; items without words or
    without an id are found nowhere. Items that repeat an id count as one.
    """
    docs = docs.drop("n_words", "n_hit", "spans", "items")
    named = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("item is not null")
    windows = map_batches(named, _windows, "window binary, item string").groupBy("window").agg(F.collect_set("item").alias("items"))
    windows = materialize(windows, "benchmark_windows")
    size = windows.agg(F.sum(F.length("window"))).first()[0] or 0
    automata = -(-size // AUTOMATON_CHARACTERS) or 1
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    schema = f"{columns}, n_words long, n_hit long, spans array<struct<start: long, end: long>>, items array<string>"
    for i in range(automata):
        own = windows.where(F.pmod(F.xxhash64("window"), F.lit(automata)) == i).collect()
        shared = docs.sparkSession.sparkContext.broadcast([(bytes(r.window), r["items"]) for r in own])
        found = map_batches(docs, partial(_search, windows=shared, sofar=i > 0), schema)
        docs = materialize(found, "benchmark_passages") if i + 1 < automata else found
    return docs
