"""Incident category classifier over report text.

Trained on earlier reports and applied to later ones: title and summary are
split on white space and punctuation (so accented Vietnamese words stay whole),
expanded with word pairs and hashed. Headlines mix category words with filler
shared by every category. So the words and pairs of all training texts are first
counted per category, and those that tell categories apart are kept; their term
frequencies, weighted by IDF, are fed to a multinomial logistic regression. A row
keeps a few terms then, and the optimiser's passes over the rows stay short.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, IndexToString, StringIndexer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_FEATURES = 1 << 16
#: Terms kept at most. Their spread over the categories (chi-squared) must be more than chance, and more than a trifle for each use.
TELLING_TERMS = 1 << 12
LEAST_SPREAD = 40.0
LEAST_SPREAD_PER_USE = 0.05
MAX_ITERATIONS = 20
REGULARIZATION = 0.01
TOKEN_GAPS = r"[\s\p{P}$+<=>^`|~]+"
VECTOR_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("label", T.StringType()), T.StructField("tf", VectorUDT())])


def _text(df: DataFrame) -> DataFrame:
    return df.select("id", "label", F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("summary", F.lit(""))).alias("text"))


def _hashed_terms(texts: pa.Array, num_features: int) -> tuple[np.ndarray, np.ndarray]:
    """The words and word pairs of all texts: the text's position and the term's number below ``num_features``."""
    words = pc.split_pattern_regex(pc.utf8_lower(texts), TOKEN_GAPS)
    rows, words = pc.list_parent_indices(words), pc.list_flatten(words)
    filled = pc.not_equal(words, "")
    rows, words = rows.filter(filled).to_numpy(), words.filter(filled).dictionary_encode()
    codes = np.array([crc32(word.encode()) for word in words.dictionary.to_pylist()], np.uint64)[words.indices.to_numpy()]
    together = rows[1:] == rows[:-1]
    pairs = (codes[:-1] * np.uint64(1_000_003) + codes[1:] + np.uint64(1))[together]
    mixed = np.concatenate([codes, pairs]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return np.concatenate([rows, rows[1:][together]]), (mixed % np.uint64(num_features)).astype(np.int64)


def _count_terms(batches: Iterator[pa.RecordBatch], num_features: int) -> Iterator[pa.RecordBatch]:
    """How often each term occurs under each label in these rows."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        rows, terms = _hashed_terms(batch["text"], num_features)
        labels = batch["label"].dictionary_encode()
        codes = labels.indices.to_numpy()[rows]
        for code, label in enumerate(labels.dictionary.to_pylist()):
            counts[label] = counts.get(label, 0) + np.bincount(terms[codes == code], minlength=num_features)
    for label, n in counts.items():
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"label": pa.array([label] * len(used), pa.string()), "term": used, "n": n[used]})


def telling_terms(train: DataFrame, num_features: int = TEXT_FEATURES, most: int = TELLING_TERMS) -> list[int]:
    """Terms whose counts differ between the labels by more than chance, those that differ most first."""
    counted = train.where("label IS NOT NULL").select("label", "text").mapInArrow(partial(_count_terms, num_features=num_features), "label string, term bigint, n bigint")
    counts = counted.groupBy("label", "term").agg(F.sum("n").cast("double").alias("n")).persist()
    totals = counts.groupBy("label").agg(F.sum("n").alias("total"))
    everything = sum(row["total"] for row in totals.collect())
    spread = F.sum(F.col("n") * F.col("n") / F.col("total")) * everything / F.sum("n") - F.sum("n")
    terms = counts.join(F.broadcast(totals), "label").groupBy("term").agg(spread.alias("spread"), F.sum("n").alias("uses"))
    found = terms.where((F.col("spread") >= LEAST_SPREAD) & (F.col("spread") >= LEAST_SPREAD_PER_USE * F.col("uses"))).orderBy(F.desc("spread"), "term").limit(most).collect()
    counts.unpersist()
    return [row["term"] for row in found]


def _term_frequencies(batches: Iterator[pa.RecordBatch], chosen: list[int], num_features: int) -> Iterator[pa.RecordBatch]:
    """Each row's id and label with the frequencies of the ``chosen`` terms as a sparse vector."""
    size, place = len(chosen), np.full(num_features, -1)
    place[chosen] = np.arange(size)
    for batch in batches:
        rows, terms = _hashed_terms(batch["text"], num_features)
        places = place[terms]
        used, n = np.unique((rows * size + places)[places >= 0], return_counts=True)
        ends = pa.array(np.searchsorted(used, np.arange(len(batch) + 1) * size), pa.int32())
        vectors = pa.StructArray.from_arrays(
            [
                pa.array(np.zeros(len(batch), np.int8)),  # sparse
                pa.array(np.full(len(batch), size, np.int32)),
                pa.ListArray.from_arrays(ends, pa.array((used % size).astype(np.int32))),
                pa.ListArray.from_arrays(ends, pa.array(n.astype(np.float64))),
            ],
            ["type", "size", "indices", "values"],
        )
        yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], vectors], VECTOR_SCHEMA.names)


def classify_incident_types(
    train: DataFrame,
    test: DataFrame,
    num_features: int = TEXT_FEATURES,
    max_iterations: int = MAX_ITERATIONS,
    regularization: float = REGULARIZATION,
) -> DataFrame:
    """Fit on ``train`` (title, summary, label) and label every ``test`` row.

    Returns id, label and predicted_label, which is always one of the labels
    seen in training.
    """
    # Without a telling term every text is the same to the model, which then knows how frequent the labels are.
    chosen = telling_terms(_text(train), num_features) or [0]
    frequencies = partial(_term_frequencies, chosen=chosen, num_features=num_features)
    rows = _text(train).mapInArrow(frequencies, VECTOR_SCHEMA).persist()
    features = IDF(inputCol="tf", outputCol="features").fit(rows)
    indexer = StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="skip").fit(rows)
    model = LogisticRegression(
        featuresCol="features",
        labelCol="label_index",
        maxIter=max_iterations,
        regParam=regularization,
        standardization=False,
        family="multinomial",
    ).fit(indexer.transform(features.transform(rows)))
    rows.unpersist()
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=indexer.labels)
    # Test rows skip the label indexer, so a label unseen in training is still scored.
    scored = model.transform(features.transform(_text(test).mapInArrow(frequencies, VECTOR_SCHEMA)))
    return to_label.transform(scored).select("id", "label", "predicted_label")
