"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the UTF-8 bytes of fixed-length windows.
The strongest response of each filter in a window feeds a softmax over the
languages.  A document's scores are the mean over all its windows, so long
texts are judged whole.  The network is trained in numpy on labelled text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.tokens import slices

#: What a text without letters is called.
UNDETERMINED = "und"

WINDOW = 192
_WIDTHS = (2, 3, 4)
_FILTERS = 12
_BATCH = 1024


def letters_only(texts: pa.Array) -> pa.Array:
    """Texts in lower case with every run of other characters as one space; without a letter, nothing is left."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pM]+", " ")
    return pc.if_else(pc.match_substring_regex(plain, r"\pL"), pc.utf8_trim(plain, " "), "")


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all windows, padded with spaces, and which text each is from."""
    texts = texts.cast(pa.large_string())
    raw = np.frombuffer(b" ".join(texts.cast(pa.large_binary()).to_pylist()) + b" " * WINDOW, np.uint8)
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    times = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), times)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(times) - times, times)
    at = starts[text] + nth * WINDOW
    out = raw[at[:, None] + np.arange(WINDOW)]
    out[np.arange(WINDOW) >= (sizes[text] - nth * WINDOW)[:, None]] = ord(" ")
    return out, text


class LanguageModel:
    """Filters over one-hot bytes, max pooling and a softmax layer."""

    def __init__(self, languages: list[str], seed: int = 0):
        chance = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [chance.normal(0, 0.3, (width, 256, _FILTERS)).astype(np.float32) for width in _WIDTHS]
        self.weights = chance.normal(0, 0.1, (_FILTERS * len(_WIDTHS), len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def _respond(self, data: np.ndarray) -> Iterator[np.ndarray]:
        """Responses of each width's filters at every position: (windows, positions, filters)."""
        for table in self.filters:
            positions = data.shape[1] - len(table) + 1
            out = table[0][data[:, :positions]]
            for k in range(1, len(table)):
                out += table[k][data[:, k:k + positions]]
            yield out

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.weights + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def predict(self, data: np.ndarray) -> np.ndarray:
        """Probability of each language for every window."""
        parts = [self._softmax(np.hstack([r.max(axis=1) for r in self._respond(data[i:i + 64])]))
                 for i in range(0, len(data), 64)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)))

    def train(self, data: np.ndarray, labels: np.ndarray, steps: int = 600, batch: int = 96, rate: float = 0.01) -> None:
        """Adam on the cross-entropy of random batches of windows."""
        chance = np.random.default_rng(1)
        values = [*self.filters, self.weights, self.bias]
        means, squares = ([np.zeros_like(v) for v in values] for _ in range(2))
        for step in range(1, steps + 1):
            pick = chance.integers(0, len(data), batch)
            x = data[pick]
            responses = list(self._respond(x))
            best = [r.argmax(axis=1) for r in responses]
            pooled = np.hstack([np.take_along_axis(r, b[:, None], 1)[:, 0] for r, b in zip(responses, best, strict=True)])
            error = self._softmax(pooled)
            error[np.arange(batch), labels[pick]] -= 1
            error /= batch
            back = (error @ self.weights.T) * (pooled > 0)
            slopes = []
            for i, (table, b) in enumerate(zip(self.filters, best, strict=True)):
                slope = np.zeros_like(table)
                for k in range(len(table)):
                    byte = np.take_along_axis(x, b + k, 1)
                    np.add.at(slope[k], (byte, np.arange(_FILTERS)), back[:, i * _FILTERS:(i + 1) * _FILTERS])
                slopes.append(slope)
            slopes += [np.maximum(pooled, 0).T @ error + 1e-4 * self.weights, error.sum(axis=0)]
            for value, slope, mean, square in zip(values, slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                value -= rate * (1 - step / steps) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)


def sampled(key: str, share: Column | float, seed: int) -> Column:
    """Whether a row is in a random ``share`` of all, by its ``key`` alone and not by where it is stored."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 30)) < F.lit(1 << 30) * share


def fit_languages(labelled: DataFrame, rows_per_language: int = 1_000, windows_per_text: int = 5) -> LanguageModel:
    """A model fitted on a sample of ``labelled`` (doc_id, text, lang).

    Of each language about ``rows_per_language`` random texts are used, with up
    to ``windows_per_text`` random windows each, from anywhere in the text.
    Rows without a letter or a language are left out.  Without any row left the
    model knows no language.
    """
    rows = labelled.filter("lang is not null and text is not null").select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, rows_per_language / n))]), F.col("lang")) \
        if counts else F.lit(0.0)

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text")):
                part = batch.slice(start, end - start)
                plain = letters_only(part.column("text"))
                data, text = windows(plain)
                chance = [np.random.default_rng(zlib.crc32(t.encode())) for t in plain.to_pylist()]
                chosen = [c.permutation(np.flatnonzero(text == i))[:windows_per_text] for i, c in enumerate(chance)]
                at = np.concatenate([*chosen, np.zeros(0, np.int64)]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(text[at])), part.column("lang").take(pa.array(text[at])),
                     pa.array([x.tobytes() for x in data[at]], pa.binary())], names=["doc_id", "lang", "window"])

    sample = rows.filter(sampled("doc_id", share, 5)).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string"), "text")
    found = sorted(tuple(r) for r in sample.mapInArrow(drawn, "doc_id long, lang string, window binary").collect()) if counts else []
    model = LanguageModel(sorted({lang for _, lang, _ in found}))
    if found:
        data = np.frombuffer(b"".join(x for _, _, x in found), np.uint8).reshape(-1, WINDOW)
        model.train(data, np.array([model.languages.index(lang) for _, lang, _ in found]))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (mean probability) of every row of ``docs``.

    Null texts and those without a letter are ``und`` with a score of 0, and so
    are all texts if the model knows no language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text")):
                texts = letters_only(batch.column("text").slice(start, end - start))
                if not model.languages:
                    texts = pa.array([""] * len(texts), pa.string())
                data, text = windows(texts)
                sums = np.zeros((len(texts), max(1, len(model.languages))))
                for i in range(0, len(data), _BATCH):
                    np.add.at(sums, text[i:i + _BATCH], model.predict(data[i:i + _BATCH]))
                count = np.bincount(text, minlength=len(texts))
                best = sums.argmax(axis=1)
                names = np.where(count > 0, np.array(model.languages or [UNDETERMINED], object)[best], UNDETERMINED)
                score = sums[np.arange(len(texts)), best] / np.maximum(count, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start), pa.array(names, pa.string()),
                     pa.array(np.clip(score, 0, 1))], names=["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
