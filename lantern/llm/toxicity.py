"""Toxicity scores from boosted trees over dense text features.

A lexicon of words that mark toxic texts is learnt from labelled documents.
Each whole text then gives rates: words of the lexicon, those near a word
that addresses the reader, capitals, punctuation and words written to dodge
filters. Gradient-boosted trees turn these into a margin, and an isotonic
regression on documents kept from the trees turns the margin into a score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lantern.llm.samples import bounded_sample
from lantern.llm.tasks import Batches, map_batches
from lantern.llm.word_ids import slices, split_words

FEATURES = [
    "words", "lexicon_words", "lexicon_rate", "lexicon_weight", "strongest", "near_address", "address_rate",
    "capitals_rate", "punctuation_rate", "obfuscated_rate",
]
#: Words that address the reader, in English, German, French and Spanish.
ADDRESS = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch sie tu toi te ton ta tes vous votre vos "
    "tú ti usted ustedes vosotros su".split()
)
#: Signs that stand for letters in words written to dodge filters.
DISGUISE = str.maketrans("013457@$!", "oleastasi")
#: Words counted on each side when looking for an address.
NEARBY = 4
#: A lexicon word occurs in at least so many toxic sample documents, and is so much likelier there (natural logarithm).
LEAST_DOCUMENTS, LEAST_LOG_ODDS, LEXICON_WORDS = 5, 1.5, 2_000
#: At most so many labelled documents are looked at to fit a model.
SAMPLE_DOCUMENTS = 30_000
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_INNER = re.compile(r"[^\W\d_][^\w\s'’-]+[^\W\d_]|[^\W\d_]\d+[^\W\d_]|[^\W\d_]@|\$[^\W\d_]")


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    rate: float  # of toxic documents, the score without trees


def _without_marks(word: str) -> tuple[str, bool]:
    """The word without marks at its ends, and whether signs stand for letters in what is left.

    Most words are letters only, for which no pattern has to be searched.
    """
    if word.isalpha():
        return word, False
    inner = _EDGES.sub("", word)
    return inner, not inner.isalpha() and _INNER.search(inner) is not None


def _plain(inner: str, disguised: bool) -> str:
    return (inner.translate(DISGUISE) if disguised else inner).lower()


def plain_word(word: str) -> str:
    """Lower case, without marks at its ends, and with letters for the signs that stand for them."""
    return _plain(*_without_marks(word))


def _distinct_words(batches: Batches) -> Batches:
    for part in (s for batch in batches for s in slices(batch)):
        words, codes, bounds = split_words(part.column("text"))
        plain = pa.array(map(plain_word, words), pa.string()).dictionary_encode()
        word = plain.indices.to_numpy()[codes.to_numpy()]
        document = np.repeat(np.arange(len(part)), np.diff(bounds))
        pairs = np.unique(document * len(plain.dictionary) + word)
        toxic = part.column("toxic").to_numpy()[pairs // len(plain.dictionary)]
        n = np.bincount(pairs % len(plain.dictionary), minlength=len(plain.dictionary))
        bad = np.bincount(pairs % len(plain.dictionary), weights=toxic, minlength=len(plain.dictionary))
        yield pa.record_batch(
            [plain.dictionary, pa.array(n.astype(np.int64)), pa.array(bad.astype(np.int64))], names=["word", "n", "bad"]
        )


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Words with their log odds of standing in a toxic text rather than in another."""
    total, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    counts = map_batches(labelled.select("text", "toxic"), _distinct_words, "word string, n long, bad long")
    odds = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("bad") + 0.5) / (total - toxic + 1))
    words = (
        counts.groupBy("word")
        .agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        .where((F.col("bad") >= LEAST_DOCUMENTS) & (F.length("word") > 1))
        .select("word", odds.alias("weight"), (odds * F.sqrt("bad")).alias("support"))
        .where(F.col("weight") >= LEAST_LOG_ODDS)
    )
    return {r.word: r.weight for r in words.orderBy(F.desc("support"), "word").limit(LEXICON_WORDS).collect()}


def _word_values(word: str, lexicon: dict[str, float]) -> tuple[float, ...]:
    inner, disguised = _without_marks(word)
    plain = _plain(inner, disguised)
    letters = len(inner) if inner.isalnum() else sum(map(str.isalnum, word))
    return (
        float(word != ""),
        lexicon.get(plain, 0.0),
        float(plain in ADDRESS),
        float(len(word) > 2 and word.isupper()),
        float(len(word) - letters),
        float(disguised),
    )


def text_features(texts: pa.Array, lexicon: dict[str, float]) -> np.ndarray:
    """One row of FEATURES for each text; a text without words gives zeros."""
    words, codes, bounds = split_words(texts)
    table = np.array([_word_values(w, lexicon) for w in words], np.float32).reshape(-1, 6)
    values = table[codes.to_numpy()]
    listed, address = values[:, 1] > 0, np.r_[0, np.cumsum(values[:, 2])]
    at, text = np.arange(len(values)), np.repeat(np.arange(len(texts)), np.diff(bounds))
    low, high = np.maximum(at - NEARBY, bounds[:-1][text]), np.minimum(at + NEARBY + 1, bounds[1:][text])
    near = listed & (address[high] > address[low])

    def total(x: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(x, dtype=np.float64)]
        return sums[bounds[1:]] - sums[bounds[:-1]]

    n, weight = total(values[:, 0]), values[:, 1]
    strongest = np.maximum.reduceat(weight, bounds[:-1]) if len(weight) else np.zeros(len(texts))
    rates = [total(x) / np.maximum(n, 1) for x in (listed, weight, values[:, 2], values[:, 3], values[:, 4], values[:, 5])]
    return np.stack([n, total(listed), rates[0], rates[1], strongest, total(near), *rates[2:]], axis=1)


def _features(batches: Batches, lexicon: dict[str, float]) -> Batches:
    for part in (s for batch in batches for s in slices(batch)):
        columns = text_features(part.column("text"), lexicon).T
        others = [n for n in part.schema.names if n != "text"]
        yield pa.record_batch([*map(part.column, others), *map(pa.array, columns)], names=[*others, *FEATURES])


def with_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """The rows with their text replaced by its features, also as the vector `features`."""
    others = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != "text"]
    schema = ", ".join([*others, *(f"{name} double" for name in FEATURES)])
    rows = map_batches(docs, partial(_features, lexicon=lexicon), schema)
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def _margins(rows: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(rows).withColumn("margin", vector_to_array("rawPrediction")[1]).drop("prediction")


def train_toxicity_model(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fit a model on `labelled` (text, toxic) from a sample of at most `sample_documents`.

    Rows without text or label take no part. If all labels are alike, every
    text gets their value as its score.
    """
    usable = labelled.selectExpr("text", "cast(toxic as int) toxic").where("text is not null and toxic in (0, 1)")
    sample = bounded_sample(usable, sample_documents).withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(4)))
    sample = sample.repartition(sample.sparkSession.sparkContext.defaultParallelism).persist()
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if toxic in (0, n):
        sample.unpersist()
        return ToxicityModel({}, None, None, toxic / max(n, 1))
    lexicon = learn_lexicon(sample.where("fold < 2"))
    rows = with_features(sample, lexicon).persist()
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=4, stepSize=0.3, seed=1).fit(rows.where("fold in (1, 2)"))
    scored = _margins(rows.where("fold = 3"), trees)
    calibration = IsotonicRegression(featuresCol="margin", labelCol="toxic").fit(scored) if scored.take(1) else None
    rows.unpersist()
    sample.unpersist()
    return ToxicityModel(lexicon, trees, calibration, toxic / n)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace `text` by `toxicity`, from 0 to 1; null and empty texts are scored as texts without words.

    Other columns are kept, but one named `toxicity` is replaced.
    """
    docs = docs.drop("toxicity")
    if model.trees is None:
        return docs.drop("text").withColumn("toxicity", F.lit(model.rate))
    kept = [c for c in docs.columns if c != "text"]
    # Numbered, they cannot clash with the names of features.
    docs = docs.toDF(*(c if c == "text" else f"_{i}" for i, c in enumerate(docs.columns)))
    rows = _margins(with_features(docs, model.lexicon), model.trees)
    if model.calibration:
        score = model.calibration.setPredictionCol("toxicity").transform(rows)
    else:
        score = rows.withColumn("toxicity", vector_to_array("probability")[1])
    return score.select(*(c for c in docs.columns if c != "text"), "toxicity").toDF(*kept, "toxicity")
