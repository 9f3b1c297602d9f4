"""Language identification by a linear model over character n-grams.

Texts become relative frequencies of hashed character bigrams and trigrams,
weighted by inverse document frequency. A multinomial logistic regression on
them is trained with follow-the-regularised-leader updates and elastic-net
penalties: each task trains on its share of a sample, and the weights are
averaged. A temperature, fitted on documents kept out of training, makes the
scores honest probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lantern.llm.samples import sample_of_each
from lantern.llm.tasks import Batches, map_batches
from lantern.llm.word_ids import slices, text_column

BUCKETS = 1 << 15
SLICE_BYTES = 250_000
UNDETERMINED = "und"
#: Learning rate and penalties of the updates, and the scale of the frequencies.
ALPHA, BETA, L1, L2, SCALE = 0.5, 1.0, 1e-4, 1e-4, 50.0
EPOCHS, TRAINING_TASKS, CALIBRATION_SHARE = 2, 6, 5
#: Documents of each language in the sample, if it has as many.
LEAST_DOCUMENTS = 200


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # bucket x language, inverse document frequency and scale included
    bias: np.ndarray
    temperature: float = 1.0


def hashed_grams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Buckets of the bigrams and trigrams that begin at each character, and each text's first character and end.

    Texts are lower-cased and stand between spaces, so no n-gram crosses from one to the next.
    """
    lower = pc.utf8_lower(text_column(texts))
    chars = np.frombuffer((" " + "  ".join(lower.to_pylist()) + "  ").encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(lower).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths + 2) - lengths - 2
    first = chars[:-2] * np.uint32(0x9E3779B1) + chars[1:-1] * np.uint32(0x85EBCA77)
    second = (first ^ (first >> 15)) * np.uint32(0xC2B2AE3D) + chars[2:] * np.uint32(0x27D4EB2F)
    return [(h * np.uint32(0x165667B1)) >> np.uint32(32 - 15) for h in (first, second)], starts, starts + lengths + 1


def _document_counts(batches: Batches) -> Batches:
    counts = np.zeros(BUCKETS, np.int64)
    for part in (s for batch in batches for s in slices(batch, limit=SLICE_BYTES)):
        grams, starts, ends = hashed_grams(part.column("text"))
        for i in range(0, len(starts), 500):
            seen = np.zeros((min(500, len(starts) - i), BUCKETS), bool)
            for row, (a, b) in enumerate(zip(starts[i : i + 500], ends[i : i + 500])):
                for g in grams:
                    seen[row, g[a:b]] = True
            counts += seen.sum(axis=0)
    found = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(found), pa.array(counts[found])], names=["bucket", "documents"])


def _train(batches: Batches, languages: list[str], idf: np.ndarray) -> Batches:
    """Weights after this task's documents, one at a time; the last row holds the bias."""
    rows = []
    for part in (s for batch in batches for s in slices(batch, limit=SLICE_BYTES)):
        grams, starts, ends = hashed_grams(part.column("text"))
        for a, b, language in zip(starts, ends, part.column("lang").to_pylist()):
            bucket, count = np.unique(np.concatenate([g[a:b] for g in grams]), return_counts=True)
            x = np.r_[count / count.sum() * idf[bucket] * SCALE, 1.0].astype(np.float32)
            rows.append((np.r_[bucket, BUCKETS].astype(np.int32), x, languages.index(language)))
    if not rows:
        return
    z = np.zeros((BUCKETS + 1, len(languages)))
    squares, penalty = np.zeros_like(z), np.full((BUCKETS + 1, 1), L1)
    penalty[-1] = 0

    def weights(at):
        short = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -short / ((BETA + np.sqrt(squares[at])) / ALPHA + L2)

    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            at, x, label = rows[i]
            w = weights(at)
            p = np.exp((s := x @ w) - s.max())
            p /= p.sum()
            p[label] -= 1
            slope = np.outer(x, p)
            grown = squares[at] + slope**2
            z[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / ALPHA * w
            squares[at] = grown
    final = weights(slice(None)).astype(np.float32)
    yield pa.record_batch([pa.array([final.tobytes()]), pa.array([len(rows)])], names=["weights", "documents"])


def _logits(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    grams, starts, ends = hashed_grams(texts)
    cuts = np.stack([starts, ends], axis=1).reshape(-1)
    total = sum(np.add.reduceat(model.weights[g], np.minimum(cuts, len(g) - 1), axis=0)[::2] for g in grams)
    return (total / (2 * (ends - starts))[:, None] + model.bias).astype(np.float64)


def _label_logits(batches: Batches, model: LanguageModel) -> Batches:
    for part in (s for batch in batches for s in slices(batch, limit=SLICE_BYTES)):
        yield pa.record_batch(
            [part.column("lang"), pa.array(_logits(part.column("text"), model).tolist(), pa.list_(pa.float64()))],
            names=["lang", "logits"],
        )


def _identify(batches: Batches, model: LanguageModel) -> Batches:
    for part in (s for batch in batches for s in slices(batch, limit=SLICE_BYTES)):
        texts = part.column("text")
        known = [bool(t) and any(map(str.isalpha, t)) for t in texts.to_pylist()]
        if model.languages:
            p = _logits(texts, model) / model.temperature
            p = np.exp(p - p.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            best, top = p.argmax(axis=1), p.max(axis=1)
        else:
            known, best, top = [False] * len(texts), [0] * len(texts), np.zeros(len(texts))
        names = [model.languages[b] if k else UNDETERMINED for k, b in zip(known, best)]
        arrays = [*part.columns, pa.array(names, pa.string()), pa.array(np.where(known, top, 0.0))]
        yield pa.record_batch(arrays, names=[*part.schema.names, "lang_pred", "lang_score"])


def train_language_model(labelled: DataFrame, sample_documents: int = 12_000) -> LanguageModel:
    """Fit a model on `labelled` (text, lang).

    Document frequencies come from all rows; weights and temperature from a
    sample of at most `sample_documents`, and beyond them as many of rare
    languages as make LEAST_DOCUMENTS of each. So the model knows every
    language that occurs. Rows without text or language take no part; without
    any rows the model knows no language.
    """
    usable = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = map_batches(usable.select("text"), _document_counts, "bucket long, documents long")
    frequency = np.zeros(BUCKETS)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("documents")).collect():
        frequency[bucket] = n
    idf = np.log((1 + frequency.max()) / (1 + frequency)) + 1
    sample = sample_of_each(usable, "lang", sample_documents, LEAST_DOCUMENTS).withColumn("hash", F.xxhash64("text"))
    sample = sample.repartition(TRAINING_TASKS).persist()
    first = dict(sample.groupBy("lang").agg(F.min("hash")).collect())
    languages = sorted(first)
    if not languages:
        sample.unpersist()
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    # One text of every language trains, however few there are.
    trains = (F.col("hash") % CALIBRATION_SHARE != 0) | F.col("hash").isin(*first.values())
    train = partial(_train, languages=languages, idf=idf)
    parts = map_batches(sample.where(trains).select("text", "lang"), train, "weights binary, documents long").collect()
    shape = BUCKETS + 1, len(languages)
    mean = np.zeros(shape)
    for weights, documents in parts:
        mean += np.frombuffer(weights, np.float32).reshape(shape) * (documents / sum(p.documents for p in parts))
    table = (mean[:-1] * idf[:, None] * SCALE).astype(np.float32)
    model = LanguageModel(languages, table, mean[-1])
    kept_out = map_batches(
        sample.where(~trains).select("text", "lang"), partial(_label_logits, model=model), "lang string, logits array<double>"
    ).collect()
    sample.unpersist()
    return LanguageModel(languages, table, mean[-1], fit_temperature(kept_out, languages))


def fit_temperature(rows: list, languages: list[str]) -> float:
    """The temperature under which labelled logits are likeliest; 1 without rows."""
    if not rows:
        return 1.0
    logits = np.array([r.logits for r in rows])
    labels = np.array([languages.index(r.lang) for r in rows])

    def loss(temperature: float) -> float:
        s = logits / temperature
        s -= s.max(axis=1, keepdims=True)
        return float((np.log(np.exp(s).sum(axis=1)) - s[np.arange(len(s)), labels]).mean())

    return float(min(np.geomspace(0.05, 20, 121), key=loss))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `lang_score` (0 to 1) to rows with a `text`.

    A text that is null or has no letter is `und` with score 0. All other
    columns are kept; those named `lang_pred` and `lang_score` are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return map_batches(docs, partial(_identify, model=model), f"{schema}, lang_pred string, lang_score double")
