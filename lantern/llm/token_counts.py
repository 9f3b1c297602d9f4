"""Token counts that follow edits without encoding whole texts again.

A text is cut before spaces into segments of about SEGMENT characters. A
binary tree over them holds the characters and tokens below each node. An edit
is found by descending along the character sums; only the segments it touches
are encoded again, with the one before where the cut between them may be gone,
and the sums above them are updated. Segments that edits have made longer than
twice SEGMENT are split, so that later edits stay as cheap.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lantern.llm.tasks import Batches, map_batches
from lantern.llm.token_files import encoder
from lantern.llm.word_ids import slices

SEGMENT = 1_024
TREE = "struct<chars: array<int>, tokens: array<int>>"
_TREE = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])


def segments(text: str) -> list[str]:
    """The text in pieces that begin with a space, except the first."""
    cuts, at = [0], text.find(" ", SEGMENT)
    while at > 0:
        cuts.append(at)
        at = text.find(" ", at + SEGMENT)
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


class SumTree:
    """Sums over a fixed number of leaves: node 1 is the root, 2i and 2i + 1 lie below node i."""

    def __init__(self, nodes: list[int]):
        self.nodes, self.leaves = nodes, len(nodes) // 2

    @classmethod
    def over(cls, values: list[int]) -> SumTree:
        leaves = 1 << (len(values) - 1).bit_length()
        nodes = [0] * leaves + values + [0] * (leaves - len(values))
        for i in range(leaves - 1, 0, -1):
            nodes[i] = nodes[2 * i] + nodes[2 * i + 1]
        return cls(nodes)

    def put(self, leaf: int, value: int) -> None:
        i = self.leaves + leaf
        change = value - self.nodes[i]
        while i:
            self.nodes[i] += change
            i //= 2

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds a place (the last one with values, if it is the end), and where the leaf begins."""
        i, before = 1, 0
        place = min(place, self.nodes[1] - 1)
        while i < self.leaves:
            i *= 2
            if place - before >= self.nodes[i]:
                before += self.nodes[i]
                i += 1
        return i - self.leaves, before


def apply_edit(text: str, chars: SumTree, edit: dict) -> tuple[str, set[int]]:
    """The text after one edit, and the leaves whose tokens may have changed; `chars` is updated."""
    start = min(max(edit["start"], 0), len(text))
    end = min(start + max(edit["length"], 0), len(text))
    new = text[:start] + (edit["text"] or "") + text[end:]
    if not text:
        chars.put(0, len(new))
        return new, {0}
    first, begin = chars.find(start)
    last, last_begin = chars.find(max(start, end - 1))
    size = last_begin + chars.nodes[chars.leaves + last] - begin + len(new) - len(text)
    touched = set(range(first, last + 1))
    if start == begin and first:  # the space at the cut may be gone, so the segment joins the one before
        before = max(i for i in range(first) if chars.nodes[chars.leaves + i] or not i)
        touched |= {before}
        size += chars.nodes[chars.leaves + before]
        first = before
    for leaf in touched:
        chars.put(leaf, size if leaf == first else 0)
    return new, touched


def spread(tree: SumTree, parts: dict[int, list[int]], kept: list[bool]) -> SumTree:
    """The tree with some leaves replaced by the values of their parts, and without leaves that are not kept."""
    leaves = enumerate(tree.nodes[tree.leaves :])
    return SumTree.over([v for leaf, value in leaves if kept[leaf] for v in parts.get(leaf, [value])])


def _count(batches: Batches, tokenizer: str) -> Batches:
    for part in (s for batch in batches for s in slices(batch)):
        pieces = [segments(t or "") for t in part.column("text").to_pylist()]
        starts = encoder(tokenizer).encode(pa.array([p for ps in pieces for p in ps], pa.string()))[1]
        tokens, done, trees = np.diff(starts).tolist(), 0, []
        for ps in pieces:
            own = tokens[done : done + len(ps)]
            trees.append({"chars": SumTree.over([len(p) for p in ps]).nodes, "tokens": SumTree.over(own).nodes})
            done += len(ps)
        yield pa.record_batch([*part.columns, pa.array(trees, _TREE)], names=[*part.schema.names, "tree"])


def _edit(batches: Batches, tokenizer: str) -> Batches:
    for part in (s for batch in batches for s in slices(batch)):
        texts, trees, changed = [], [], []
        for text, tree, edits in zip(*(part.column(c).to_pylist() for c in ("text", "tree", "edits"))):
            text, chars, touched = text or "", SumTree(tree["chars"]), set()
            for edit in edits or ():
                text, leaves = apply_edit(text, chars, edit)
                touched |= leaves
            ends = np.cumsum(chars.nodes[chars.leaves :]).tolist() if touched else []
            own = {leaf: text[ends[leaf] - chars.nodes[chars.leaves + leaf] : ends[leaf]] for leaf in sorted(touched)}
            changed.append({leaf: segments(piece) if len(piece) > 2 * SEGMENT else [piece] for leaf, piece in own.items()})
            texts.append(text)
            trees.append((chars, SumTree(tree["tokens"])))
        pieces = pa.array([p for leaves in changed for parts in leaves.values() for p in parts], pa.string())
        counts = iter(np.diff(encoder(tokenizer).encode(pieces)[1]).tolist())
        encoded = [sum(len(p) for parts in leaves.values() for p in parts) for leaves in changed]
        for i, (leaves, (chars, tokens)) in enumerate(zip(changed, trees)):
            found = {leaf: [next(counts) for _ in parts] for leaf, parts in leaves.items()}
            if all(len(parts) == 1 for parts in leaves.values()):
                for leaf, (count,) in found.items():
                    tokens.put(leaf, count)
            else:
                kept = [n > 0 for n in chars.nodes[chars.leaves :]]
                sizes = {leaf: [len(p) for p in parts] for leaf, parts in leaves.items()}
                trees[i] = spread(chars, sizes, kept), spread(tokens, found, kept)
        new = {
            "text": pa.array(texts, pa.string()),
            "tree": pa.array([{"chars": c.nodes, "tokens": t.nodes} for c, t in trees], _TREE),
        }
        names = [n for n in part.schema.names if n != "edits"]
        columns = [new.get(n, part.column(n)) for n in names]
        yield pa.record_batch([*columns, pa.array(encoded, pa.int64())], names=[*names, "encoded_chars"])


def _schema(docs: DataFrame, *without: str) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name not in without)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add `tree`, the counts of each row's `text`; `tree.tokens[1]` is the whole text's.

    A null text counts as empty. Other columns are kept, but one named tree is replaced.
    """
    docs = docs.drop("tree")
    return map_batches(docs, partial(_count, tokenizer=tokenizer), f"{_schema(docs)}, tree {TREE}")


def edit_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Apply each row's `edits` to its `text` and `tree`, one after another.

    An edit (start, length, text) replaces `length` characters from `start` in
    the text that the edits before it left; places beyond its end mean the
    end. `encoded_chars` tells how much text had to be encoded again, and
    replaces a column of that name.
    """
    docs = docs.drop("encoded_chars")
    return map_batches(docs, partial(_edit, tokenizer=tokenizer), f"{_schema(docs, 'edits')}, encoded_chars long")
