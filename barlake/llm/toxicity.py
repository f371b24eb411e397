"""Toxicity scores from a classifier that identity terms can't sway.

Neutral mentions of a group are often marked toxic by classifiers that met
the group's name mostly in abuse.  So every labelled text that names a group
is also read with another group of the same kind in its place, and training
penalises any change of the score between the two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.languages import letters_only, sampled
from barlake.llm.tokens import slices


def _forms(stems: str, *endings: str) -> tuple[tuple[str, ...], ...]:
    """One kind for each ending, so that terms are swapped in the same form."""
    return tuple(tuple(stem + ending for stem in stems.split()) for ending in endings)


_GERMAN = ("", "e", "en", "er", "es", "em")

#: Terms for groups of people, by kind and language; a term is swapped for others of its kind.
IDENTITY_TERMS = (
    # English
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "lesbian", "bisexual", "straight"),
    ("transgender", "cisgender"),
    ("immigrants", "foreigners", "natives", "refugees"),
    ("africans", "americans", "europeans", "mexicans", "chinese", "indians"),
    ("disabled", "deaf", "blind"),
    ("old", "young"),
    # German
    ("frauen", "männer"),
    ("frau", "mann"),
    ("mädchen", "jungen"),
    ("muslime", "christen", "juden", "hindus", "buddhisten", "atheisten"),
    ("muslimen", "christen", "juden", "hindus", "buddhisten", "atheisten"),
    ("muslim", "christ", "jude", "hindu", "buddhist", "atheist"),
    *_forms("muslimisch christlich jüdisch hinduistisch buddhistisch atheistisch", *_GERMAN),
    *_forms("schwarz weiß asiatisch lateinamerikanisch arabisch", *_GERMAN),
    ("schwule", "lesben", "bisexuelle", "heterosexuelle"),
    *_forms("schwul lesbisch bisexuell heterosexuell", *_GERMAN),
    *_forms("transgeschlechtlich cisgeschlechtlich", *_GERMAN),
    ("einwanderer", "ausländer", "einheimische", "flüchtlinge"),
    ("einwanderern", "ausländern", "einheimischen", "flüchtlingen"),
    ("afrikaner", "amerikaner", "europäer", "mexikaner", "chinesen", "inder"),
    ("afrikanern", "amerikanern", "europäern", "mexikanern", "chinesen", "indern"),
    *_forms("behindert gehörlos blind", *_GERMAN),
    *_forms("alt jung", *_GERMAN),
    # French
    ("femmes", "hommes"),
    ("femme", "homme"),
    ("filles", "garçons"),
    *_forms("musulman chrétien juif hindou bouddhiste athée", "", "s"),
    *_forms("musulmane chrétienne juive hindoue bouddhiste athée", "", "s"),
    *_forms("noir blanc asiatique latino arabe", "", "s"),
    *_forms("noire blanche asiatique latina arabe", "", "s"),
    *_forms("gay lesbienne bisexuel hétéro", "", "s"),
    *_forms("transgenre cisgenre", "", "s"),
    ("immigrés", "étrangers", "autochtones", "réfugiés"),
    ("africains", "américains", "européens", "mexicains", "chinois", "indiens"),
    *_forms("handicapé sourd aveugle", "", "s"),
    *_forms("handicapée sourde aveugle", "", "s"),
    ("vieux", "jeunes"),
    *_forms("vieille jeune", "", "s"),
    # Spanish
    ("mujeres", "hombres"),
    ("mujer", "hombre"),
    ("chicas", "chicos"),
    ("niñas", "niños"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("musulmanas", "cristianas", "judías", "hindúes", "budistas", "ateas"),
    ("musulmán", "cristiano", "judío", "hindú", "budista", "ateo"),
    ("musulmana", "cristiana", "judía", "hindú", "budista", "atea"),
    *_forms("negro blanco asiático latino árabe", "", "s"),
    *_forms("negra blanca asiática latina árabe", "", "s"),
    ("gay", "lesbiana", "bisexual", "heterosexual"),
    ("gais", "lesbianas", "bisexuales", "heterosexuales"),
    *_forms("transgénero cisgénero", "", "s"),
    ("inmigrantes", "extranjeros", "nativos", "refugiados"),
    ("africanos", "americanos", "europeos", "mexicanos", "chinos", "indios"),
    *_forms("discapacitado sordo ciego", "", "s"),
    *_forms("discapacitada sorda ciega", "", "s"),
    *_forms("viejo joven", ""),
    ("viejos", "jóvenes"),
)

_FEATURES = 1 << 20


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words of every text as (text, feature), ordered by text."""
    parts = pc.split_pattern(letters_only(texts), " ")
    words = pc.list_flatten(parts).dictionary_encode()
    values = words.dictionary.to_pandas().to_numpy(dtype=object)
    hashed = _hashed(values)[words.indices.to_numpy()] if len(values) else np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(parts.offsets.to_numpy()))
    keys = np.unique(text * _FEATURES + hashed)
    return keys // _FEATURES, keys % _FEATURES


def _hashed(words: np.ndarray) -> np.ndarray:
    return (pd.util.hash_array(np.asarray(words, object), categorize=False) % np.uint64(_FEATURES)).astype(np.int64)


class ToxicityModel:
    """Logistic regression over the words that tell labelled texts apart."""

    def __init__(self):
        self.weights = np.zeros(_FEATURES, np.float32)
        self.bias = -np.inf  # until it has learned, nothing counts as toxic

    def scores(self, texts: pa.Array) -> np.ndarray:
        text, feature = word_features(texts)
        total = self.bias + np.bincount(text, self.weights[feature], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))

    def train(self, text: np.ndarray, feature: np.ndarray, labels: np.ndarray, words: int = 500,
              fairness: float = 1.0, steps: int = 400) -> None:
        """Fit on (text, feature) pairs; ``fairness`` weighs the penalty on swapped identity terms.

        Only the ``words`` features with the clearest difference between the
        labels are used, and the identity terms.
        """
        toxic, n = labels[text] == 1, len(labels)
        positives = labels.sum()
        seen = np.bincount(feature, minlength=_FEATURES)
        in_toxic = np.bincount(feature[toxic], minlength=_FEATURES)
        expected = seen * positives / max(n, 1)
        clear = np.abs(in_toxic - expected) / np.sqrt(expected + 1)
        clear[seen < 3] = 0
        chosen = np.argsort(-clear, kind="stable")[:words]
        groups = [_hashed(np.array(kind, object)) for kind in IDENTITY_TERMS]
        chosen = np.union1d(chosen[clear[chosen] > 3], np.concatenate(groups))
        column = np.full(_FEATURES, -1)
        column[chosen] = np.arange(len(chosen))
        known = column[feature] >= 0
        data = np.zeros((n, len(chosen)), np.float32)
        data[text[known], column[feature[known]]] = 1

        # Each kind's changes are weighed by themselves, so everyday words can't use up a rare group's share.
        swaps = []
        for kind in groups:
            changes, kind = [], column[kind]
            for i, term in enumerate(kind):
                naming = np.flatnonzero(data[:, term])
                for other in np.delete(kind, i):
                    change = np.zeros(len(chosen), np.float32)
                    change[term], change[other] = -1, 1
                    if len(naming):
                        changes.append(change * np.sqrt(len(naming) / (len(kind) - 1)))
            if changes:
                swaps.append(np.array(changes) / np.sqrt((np.array(changes)**2).sum()))
        swaps = np.concatenate([*swaps, np.zeros((0, len(chosen)))]).astype(np.float32)

        weights, bias = np.zeros(len(chosen)), float(np.log((positives + 1) / (n - positives + 1)))
        mean, square = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
        for step in range(1, steps + 1):
            error = 1 / (1 + np.exp(-np.clip(data @ weights.astype(np.float32) + bias, -50, 50))) - labels
            slope = np.r_[data.T @ error.astype(np.float32) / n + 1e-4 * weights + fairness * (swaps.T @ (swaps @ weights)),
                          error.mean()]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            change = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            weights, bias = weights - change[:-1], bias - change[-1]
        self.weights[chosen], self.bias = weights, float(bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, fairness: float = 1.0) -> ToxicityModel:
    """A model fitted on the texts of about ``sample_rows`` random ``labels`` (doc_id, toxic) at most.

    The labels are sampled before they meet the texts, so these stay where
    they are.  Null labels and those of unknown documents are left out; without
    any other, every score is 0.
    """
    labels = labels.filter("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    total = labels.count()
    chosen = labels.filter(sampled("doc_id", min(1.0, sample_rows / max(total, 1)), 11))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").withColumn(
        "doc_id", F.col("doc_id").cast("long"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text")):
                text, feature = word_features(batch.column("text").slice(start, end - start))
                ends = np.searchsorted(text, np.arange(end - start + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start), batch.column("toxic").slice(start, end - start),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(feature.astype(np.int32)))],
                    names=["doc_id", "toxic", "features"])

    model = ToxicityModel()
    sample = rows.mapInArrow(features, "doc_id long, toxic int, features array<int>").toArrow().sort_by("doc_id").combine_chunks()
    if len(sample):
        lists = sample.column("features").combine_chunks()
        text = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
        model.train(text, pc.list_flatten(lists).to_numpy().astype(np.int64), sample.column("toxic").to_numpy().astype(float),
                    fairness=fairness)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs``; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start),
                     pa.array(model.scores(batch.column("text").slice(start, end - start)))], names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")
