"""Near-duplicate documents: an exact Jaccard join of their word shingles.

Sets that are alike differ in few shingles. So if all possible shingles are
dealt into more segments than two such sets can differ in, they agree on one
segment at least. Sets are banded by size, each band has its own number of
segments, and what a set holds in a segment is one key of the index. In the
first segments of a band, keys with one shingle left out are indexed as well:
such a segment finds a partner in spite of one difference. How many segments
there are and how many of them do this is set by the cost, the number of keys.

Segments with fewer than two shingles would bring together sets that have
hardly anything in common, and are not indexed. A set left with too few
segments to be sure of a match is indexed by single shingles too, as many as
any partner must share one of.

Under a key, neighbours are compared in full first, which connects most groups.
Next, groups that meet under a key are compared by their central members, which
share the most keys with others: what belongs to a large group is mostly alike
to those, and need not be compared with all the rest. Then all pairs under a
key that are still apart are compared. A key that many unconnected
sets share stems from a common passage, and pairs under it are left out. Most
sets surely meet their partners under a rarer key all the same. Those that have
too many common keys for that are indexed anew, by their rarest shingles.

Before texts are brought together for a comparison, short sketches of their sets
rule out most pairs that are not alike.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lantern.functions.planning import bounded_broadcast
from lantern.llm.components import connected_components, merge_components
from lantern.llm.tasks import Batches, map_batches
from lantern.llm.word_ids import slices, text_column
from lantern.sources.tables import materialize

WORDS, ALIKE, OF = 5, 80, 100  # similarity is at least ALIKE / OF
#: A key is common if more components share it.
COMMON = 8
#: So many members of a group are compared first.
CENTRAL = 4
#: Up to so many ids are sent to all tasks.
FEW_NODES = 500_000
#: Hashing takes some 50 bytes of memory for each byte of a slice.
SLICE_BYTES = 250_000

_U = np.uint64
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)
_OF_BYTE = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_OF_BYTE[65:91] = _OF_BYTE[97:123]  # A-Z count as a-z
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_OF_PLACE = np.random.default_rng(6).integers(0, 2**63, WORDS, dtype=np.uint64) | _U(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values scattered evenly, equal for equal ones."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The ascending hashes of each text's distinct shingles."""
    column = text_column(texts)
    data = np.frombuffer((" ".join(column.to_pylist()) + " ").encode(), np.uint8)
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False) + 1)
    inside = np.r_[False, ~_SPACE[data]]
    change = np.flatnonzero(inside[1:] != inside[:-1])
    first, last = change[::2], change[1::2]
    sums = np.r_[_U(0), np.cumsum(_OF_BYTE[data] * np.cumprod(np.full(len(data), _FACTOR, np.uint64)))]
    words = mixed((sums[last] - sums[first]) * np.cumprod(np.full(len(data), _INVERSE, np.uint64))[first])
    bounds = np.r_[0, np.searchsorted(first, ends)]
    n = max(0, len(words) - WORDS + 1)
    shingles = mixed(sum((words[i : i + n] * f for i, f in enumerate(_OF_PLACE)), np.zeros(n, np.uint64)))
    return [
        np.unique(shingles[a : b - WORDS + 1])
        if b - a >= WORDS
        else mixed((words[a:b] * _OF_PLACE[: b - a]).sum(keepdims=True) + _U(b - a))[: b - a]
        for a, b in zip(bounds, bounds[1:])
    ]


def set_hash(shingles: np.ndarray) -> int:
    return int(mixed(mixed(shingles).sum(keepdims=True) + _U(len(shingles)))[0].view(np.int64))


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Whether the number of shingles in each bucket is odd, in one bit for each; there are more buckets than shingles.

    What two sets share cancels out. So their sketches differ in no more bits
    than the sets differ in shingles.
    """
    buckets = max(64, 1 << len(shingles).bit_length())
    held = np.bincount((shingles & _U(buckets - 1)).astype(np.int64), minlength=buckets)
    return np.packbits((held & 1).astype(np.uint8), bitorder="little").tobytes()


def least_differences(a: bytes, b: bytes) -> int:
    """In how many shingles two sets differ at least, by their sketches; the longer one is folded to the other's length."""
    size = min(len(a), len(b))
    return reduce(xor, (int.from_bytes(s[i : i + size], "little") for s in (a, b) for i in range(0, len(s), size))).bit_count()


def most_differences(size: int) -> int:
    """In how many shingles a set of this size can differ from one that is alike."""
    return size * (OF - ALIKE) // ALIKE


@lru_cache(maxsize=64)
def allocation(band: int) -> tuple[int, int]:
    """Segments for sets of 2**band shingles to 2.5 times as many, and how many of them also leave one out.

    The cheapest choice that leaves hardly a set short of segments.
    """
    sizes, choices = 2**band * np.linspace(1, 2.5, 7), []
    for load in np.linspace(0.8, 4, 33):
        segments = max(1, round(2**band / load))
        each = sizes / segments
        filled = 1 - np.exp(-each) * (1 + each)
        needed = sizes * (OF - ALIKE) / ALIKE + 1 + 3.5 * np.sqrt(segments * filled * (1 - filled))
        spare = max(0, int(np.ceil(((needed - segments * filled) / filled).max())))
        if spare <= segments:
            choices.append(((segments * filled + spare * (1 + each)).mean(), segments, spare))
    return min(choices)[1:] if choices else (max(1, 2**band // 2), 0)


def bands(size: int) -> list[int]:
    """A set's own band, and the one below if that may hold smaller partners."""
    own = size.bit_length() - 1
    return [own, own - 1] if own and size * ALIKE <= 2**own * OF else [own]


def segment_starts(shingles: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the set's segments begin, how many shingles each has and its number in the band."""
    segment = ((shingles >> _U(32)) * _U(allocation(band)[0])) >> _U(32)
    starts = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
    return starts, np.diff(np.r_[starts, len(shingles)]), segment[starts]


def spare_matches(shingles: np.ndarray) -> int:
    """How many matches a set can do without and still be sure to meet any partner; below 0 it never is."""

    def of(band: int) -> int:
        _, counts, at = segment_starts(shingles, band)
        return int((counts >= 2).sum() + ((counts >= 2) & (at < allocation(band)[1])).sum())

    size = len(shingles)
    return min(map(of, bands(size))) - most_differences(size) - 1 if size else 0


def index_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys under which two sets that are alike are sure to meet."""
    size, keys = len(shingles), []
    if not size:
        return np.empty(0, np.int64)
    values = mixed(shingles ^ _U(_FACTOR))
    for band in bands(size):
        starts, counts, at = segment_starts(shingles, band)
        spare = allocation(band)[1]
        whole = np.add.reduceat(values, starts) + mixed(at + _U((band + 1) << 40))
        filled, open_ = counts >= 2, at < spare
        keys.append(whole[filled | open_])
        if spare:
            one_out = np.repeat(whole, counts) - values
            keys.append(one_out[np.repeat(filled & open_, counts)])
    if spare_matches(shingles) < 0:
        keys.append(shingles[: size + (-ALIKE * size // OF) + 1])
    # The last byte of a key is zero and takes no room once compressed. Keys that meet by chance cost a comparison.
    return np.unique(mixed(np.concatenate(keys)) >> _U(8)).view(np.int64)


def _profiles(batches: Batches) -> Batches:
    for part in (s for batch in batches for s in slices(batch, limit=SLICE_BYTES)):
        sets = shingle_sets(part.column("text"))
        nodes = pa.array([set_hash(s) if len(s) else None for s in sets], pa.int64())
        counts = pa.array(map(len, sets), pa.int64()), nodes, pa.array(map(spare_matches, sets), pa.int64())
        columns = [part.column("doc_id"), part.column("row"), *counts, pa.array(map(parity_sketch, sets), pa.binary())]
        yield pa.record_batch(columns, names=["doc_id", "row", "n_shingles", "node", "spare", "sketch"])


def _keys(batches: Batches) -> Batches:
    """Keys of each distinct set that the task meets."""
    met = set()
    for part in (s for batch in batches for s in slices(batch, limit=SLICE_BYTES)):
        nodes, keys = [], []
        for shingles in shingle_sets(part.column("text")):
            node = set_hash(shingles)
            if node not in met:
                met.add(node)
                keys.append(index_keys(shingles))
                nodes.append(np.full(len(keys[-1]), node))
        if keys:
            yield pa.record_batch([np.concatenate(nodes).astype(np.int64), np.concatenate(keys)], names=["node", "key"])


def _close(batches: Batches) -> Batches:
    """Pairs whose sketches do not rule out that they are alike."""
    for batch in batches:
        sketches = zip(batch.column("sketch_a").to_pylist(), batch.column("sketch_b").to_pylist())
        differences = np.array([least_differences(a, b) for a, b in sketches], np.int64)
        both = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
        yield batch.select(["a", "b"]).filter(pa.array((OF + ALIKE) * differences <= (OF - ALIKE) * both))


def _compare(batches: Batches) -> Batches:
    for part in (s for batch in batches for s in slices(batch, "text_a", SLICE_BYTES)):
        left, right = shingle_sets(part.column("text_a")), shingle_sets(part.column("text_b"))
        common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)], np.int64)
        either = np.array([len(x) + len(y) for x, y in zip(left, right)], np.int64) - common
        yield part.select(["a", "b"]).filter(pa.array(OF * common >= ALIKE * either))


def _shingles(batches: Batches) -> Batches:
    for part in (s for batch in batches for s in slices(batch, limit=SLICE_BYTES)):
        sets = shingle_sets(part.column("text"))
        lengths = [len(s) for s in sets]
        columns = [np.repeat(part.column(c).to_numpy(), lengths) for c in ("node", "n")]
        yield pa.record_batch([*columns, np.concatenate(sets).view(np.int64)], names=["node", "n", "key"])


def rarest_shingles(texts: DataFrame) -> DataFrame:
    """(key, node, place): of each set as many shingles as any partner must share one of, those in the fewest sets first."""
    shingles = map_batches(texts.select("node", "n", "text"), _shingles, "node long, n long, key long")
    counted = shingles.join(shingles.groupBy("key").agg(F.count("*").alias("sets")), "key")
    place = F.row_number().over(Window.partitionBy("node").orderBy("sets", "key"))
    return counted.withColumn("place", place).where(f"place <= n + 1 - ceil({ALIKE} * n / {OF}) and sets > 1").select("key", "node", "place")


def may_be_alike() -> Column:
    """Whether sets a and b, with n shingles each, can be alike if the first that both hold stands at these places."""
    most = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b")) + 1
    return (OF + ALIKE) * most >= ALIKE * (F.col("n_a") + F.col("n_b"))


def row_hash() -> Column:
    """Tells rows with a doc_id and a text apart, whether or not others share the doc_id."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of `docs` (doc_id, text): doc_id, n_shingles, component_id, row and first_row.

    Two documents link if their sets of five-word shingles have a Jaccard
    similarity of 0.8 or more; a component is named after its smallest doc_id.
    Words are what stands between ASCII white space, A-Z as a-z. Fewer than
    five words are one shingle; a text without words links with nothing. Rows
    that repeat a doc_id are compared by their own texts; those without one
    link too, but name a component (null) only if nothing else is in it.
    `row` is the row's row_hash, `first_row` that of the one row, of the
    smallest doc_id, that stands for the component.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text").withColumn("row", row_hash())
    profiles = map_batches(docs, _profiles, "doc_id long, row long, n_shingles long, node long, spare long, sketch binary")
    profiles = materialize(profiles, "shingle_profiles")
    first_row = F.coalesce(F.min_by("row", "doc_id"), F.min("row")).alias("first_row")
    of_node = F.min("doc_id").alias("doc_id"), F.min("row").alias("row"), first_row, F.first("n_shingles").alias("n"), F.first("spare").alias("spare"), F.first("sketch").alias("sketch")
    nodes = profiles.where("node is not null").groupBy("node").agg(*of_node)
    under = Window.partitionBy("key").orderBy("node")
    index = map_batches(docs.select("text"), _keys, "node long, key long")
    shared = index.select("key", "node", F.lag("node").over(under).alias("before"), F.lead("node").over(under).alias("after"))
    shared = materialize(shared.where("before != node or after != node"), "shared_keys")
    wanted = materialize(shared.groupBy("node").agg(F.count("*").alias("keys")).join(nodes, "node"), "candidates")
    # Only rows alike in doc_id and text can give a node several texts. The others need not be brought together.
    copied = profiles.groupBy("row").agg(F.count("*").alias("copies")).where("copies > 1")
    single, several = (
        wanted.select("node", "row").join(copied, "row", how).join(docs, "row").select("node", "text") for how in ("left_anti", "left_semi")
    )
    texts = materialize(single.union(several.dropDuplicates(["node"])), "candidate_texts")

    def texts_of(pairs: DataFrame) -> DataFrame:
        """The texts that these pairs need; if those are few, no other text moves."""
        few = bounded_broadcast(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), FEW_NODES)
        return texts.join(few, "node", "left_semi")

    def alike(pairs: DataFrame) -> DataFrame:
        sets = wanted.select("node", "n", "sketch")
        sized = (
            pairs.join(sets.toDF("a", "n_a", "sketch_a"), "a")
            .join(sets.toDF("b", "n_b", "sketch_b"), "b")
            .where((F.least("n_a", "n_b") * OF >= F.greatest("n_a", "n_b") * ALIKE))
        )
        close = materialize(map_batches(sized, _close, "a long, b long"), "close_pairs")
        needed = texts_of(close)
        first = needed.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
        second = needed.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
        return materialize(map_batches(close.join(first, "a").join(second, "b"), _compare, "a long, b long"), "links")

    # Under each key neighbours are compared first. That connects most groups, however large.
    compared = materialize(shared.where("before != node").select(F.col("before").alias("a"), F.col("node").alias("b")).distinct(), "pairs")
    links = alike(compared)
    found = connected_components(links)
    placed = shared.select("key", "node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = placed.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key").agg(F.count("*").alias("components"))
    placed = materialize(placed.join(groups.where("components > 1"), "key"), "unconnected")
    common = placed.where(F.col("components") > COMMON)
    # A common key can stand for a segment that counts twice.
    lacking = common.groupBy("node").agg(F.count("*").alias("keys")).join(nodes, "node").where("2 * keys > spare").select("node", "n")
    lacking = bounded_broadcast(materialize(lacking, "lacking"), FEW_NODES)
    rare = rarest_shingles(texts.join(lacking, "node")).join(found, "node", "left")
    rare = rare.select("key", "node", F.coalesce("component", "node").alias("component"), "place")
    # Segments have no order, so all of a set may follow.
    placed = placed.where(F.col("components") <= COMMON).select("key", "node", "component", F.lit(1).alias("place")).union(rare)
    placed = placed.join(wanted.select("node", "n"), "node").select("key", "node", "component", "place", "n")
    placed = materialize(placed, "places")

    def meet(left: DataFrame, right: DataFrame) -> DataFrame:
        """Pairs of rows under one key, a and b, that may be alike."""
        columns = "node", "component", "place", "n", "main"
        sides = (df.select("key", *(F.col(c).alias(f"{c}_{side}") for c in columns)) for df, side in ((left, "a"), (right, "b")))
        return next(sides).join(next(sides), "key").where(may_be_alike())

    def in_order(pairs: DataFrame, a: str, b: str) -> DataFrame:
        return pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()

    # One row of each group under a key is enough to see which groups meet.
    one = placed.groupBy("key", "component").agg(F.min_by(F.struct("node", "place", "n"), F.struct("place", "node")).alias("first"))
    one = one.select("key", "component", "first.*", F.col("component").alias("main"))
    meeting = in_order(meet(one, one).where("component_a < component_b"), "component_a", "component_b")
    rank = F.row_number().over(Window.partitionBy("component").orderBy(F.desc("keys"), "node"))
    central = wanted.select("node", "keys").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    central = central.withColumn("rank", rank).where(F.col("rank") <= CENTRAL).select("component", "node")
    first = meeting.join(central.toDF("a", "node_a"), "a").join(central.toDF("b", "node_b"), "b")
    first = materialize(in_order(first, "node_a", "node_b").join(compared, ["a", "b"], "left_anti"), "central_pairs")
    found = materialize(merge_components(found, alike(first)), "components")

    placed = placed.drop("component").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = placed.groupBy("key", "component").agg(F.count("*").alias("rows")).groupBy("key")
    groups = groups.agg(F.count("*").alias("components"), F.max_by("component", F.struct("rows", "component")).alias("main")).where("components > 1")
    placed = placed.join(groups, "key")
    # The rows of a key's largest group are not compared with each other, so they need to be on one side only.
    apart = meet(placed.where("component != main"), placed)
    apart = apart.where("component_a != component_b and (component_b = main_b or component_a < component_b)")
    rest = materialize(in_order(apart, "node_a", "node_b").join(compared.union(first), ["a", "b"], "left_anti"), "pairs")
    found = merge_components(found, alike(rest))

    named = nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first_row = F.coalesce(F.min_by("first_row", "doc_id"), F.min("first_row")).alias("first_row")
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"), first_row)
    names = named.select("node", "component").join(least, "component").select("node", "component_id", "first_row")
    component = F.coalesce("component_id", "doc_id").alias("component_id"), "row", F.coalesce("first_row", "row").alias("first_row")
    return profiles.join(names, "node", "left").select("doc_id", "n_shingles", *component)
