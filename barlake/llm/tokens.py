"""Token ids of whole texts, and token files.

Texts are cut where no token can span, each distinct part of a batch is
encoded once, and the parts' ids are joined again.  Long-tailed text repeats
most of its words, so this does the library's work several times over on far
fewer characters, with the same ids.
"""

from __future__ import annotations

import sys
import types
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.files import create, open_file, saved

#: Ids are handled as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_CACHED_WORDS = 700_000
_BATCH_CHARS = 2 << 20


class WordTokenizer:
    """Encodes with a ``tokenizers`` model that drops white space and lower-cases.

    Such a model encodes every white-space separated word by itself, so words
    are encoded once and remembered, up to a bound.  Texts that may hold a
    special token go to the model whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, ID_TYPE).tobytes() for e in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word; those of letters alone are encoded as one text and told apart again.

        The model cuts between words, and rarely inside one, where normalising
        puts a mark in.  The cuts then outnumber the words, which go one by one.
        """
        if not all(map(str.isalpha, words)):
            return self._encode(words)
        line = self.model.encode(" ".join(words), add_special_tokens=False)
        ends = np.flatnonzero(np.diff(np.array(line.word_ids, np.int64), append=-1)) + 1
        if len(ends) != len(words):
            return self._encode(words)
        ids, ends = np.array(line.ids, ID_TYPE).tobytes(), (ends * ID_TYPE.itemsize).tolist()
        return [ids[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text; null counts as empty."""
        texts = pc.fill_null(texts, "")
        special = pc.match_substring(texts, "<|").to_numpy(zero_copy_only=False)
        plain = pc.ascii_lower(texts)
        # A run of marks between a letter and a space is a token run of its own.  Only letters that
        # stay letters in lower case count: İ ends in a mark then, which joins the run.
        plain = pc.replace_substring_regex(plain, r"([a-zÀ-ÖØ-öø-įА-я])([.,:;!?$%&*#]+)([ \n]|$)", r"\1 \2\3")
        parts = pc.split_pattern(pc.replace_substring(plain, "\n", " "), " ")
        words = pc.list_flatten(parts).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > _CACHED_WORDS:
            self.known, new = {}, distinct
        new.sort(key=str.isalpha)
        for i in range(0, len(new), 500):
            self.known.update(zip(new[i:i + 500], self._encode_words(new[i:i + 500]), strict=True))
        ids = np.array([self.known[w] for w in distinct] or [b""], object)[words.indices.to_numpy()]
        ends = parts.offsets.to_numpy()
        out = [b"".join(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        for i in np.flatnonzero(special):
            out[i] = self._encode([texts[i].as_py()])[0]
        return out


class PlainWordTokenizer(WordTokenizer):
    """The same, but special tokens written out in a text are text like any other.

    Their ids then never come from a text and can separate documents.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self.model.encode_special_tokens = True


def opened(kind: Callable, path: str):
    """The tokenizer at ``path``, loaded once per worker process.

    Spark hands this package's functions to workers by value, with globals of
    their own for each task, so what tasks share hangs on the interpreter.
    """
    shared = sys.modules.setdefault("_barlake_worker", types.ModuleType("_barlake_worker")).__dict__
    key = f"{kind.__name__} {path}"
    if key not in shared:
        shared[key] = kind(path)
    return shared[key]


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of bounded size, so long texts don't pile up in memory.

    What Arrow freed during a range goes back to the system: Spark keeps its
    workers, and they would hold it through all later jobs.
    """
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + _BATCH_CHARS)))
        yield start, min(end, len(texts))
        pa.default_memory_pool().release_unused()
        start = end


def encoded(batches: Iterator[pa.RecordBatch], tokenizer: str, kind: type[WordTokenizer] = WordTokenizer
            ) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Batches of (doc_id, text) with the ids of each text.

    Words are forgotten when the task ends: Spark keeps its workers, and what
    they remember would take memory from all later jobs.
    """
    model = opened(kind, tokenizer)
    try:
        for batch in batches:
            for start, end in slices(batch.column("text")):
                part = batch.slice(start, end - start)
                yield part, model.encode(part.column("text"))
    finally:
        model.known = {}


def in_id_order(docs: DataFrame) -> DataFrame:
    """doc_id and text in ranges of ascending doc_id, sorted within each."""
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id"))


def token_starts(files: DataFrame) -> DataFrame:
    """``files`` (path, first_id, tokens) with ``start``: the tokens of all files before each.

    Only one row per file is ordered, never one per document.
    """
    rows = sorted(files.select("first_id", "path", "tokens").collect())
    starts = np.cumsum([0] + [r.tokens for r in rows]).tolist()
    table = [(r.path, start) for r, start in zip(rows, starts, strict=False)]
    spark = files.sparkSession
    return files.join(spark.createDataFrame(table, "path string, start long"), "path")


# --- compressed token files -------------------------------------------------
#
# layout   one zstandard frame per document | doc ids (int64) | frame offsets
#          (int64, one more than documents) | token counts (int64) | footer
# footer   magic, CRC-32 of the dictionary, number of documents, bytes per id

FOOTER = np.dtype([("magic", "S8"), ("dictionary", "<u8"), ("documents", "<u8"), ("width", "<u8")])
FILE_MAGIC = b"TOKZSTD1"
_FILES = "path string, first_id long, documents long, tokens long"


def train_dictionary(docs: DataFrame, tokenizer: str, width: int, sample_rows: int = 2_000, longest_text: int = 20_000,
                     dictionary_bytes: int = 64 << 10) -> bytes:
    """A shared dictionary from a random sample of about ``sample_rows`` documents.

    The dictionary only affects how small the files become.  It is trained on
    documents of up to ``longest_text`` characters, since long ones compress
    well alone.
    A sample too small to train on gives an empty dictionary, which
    compresses without one.
    """
    import zstandard

    rows = docs.filter(F.length("text") <= longest_text).select("text")
    total = docs.select("doc_id").count()
    sample = rows.sample(min(1.0, 1.2 * sample_rows / max(total, 1)), seed=7).limit(sample_rows)
    texts = pa.array([r.text for r in sample.collect()], pa.string())
    ids = opened(WordTokenizer, tokenizer).encode(texts)
    samples = [np.frombuffer(x, ID_TYPE).astype(f"<u{width}").tobytes() for x in ids if x]
    try:
        return zstandard.train_dictionary(dictionary_bytes, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _codec(dictionary: bytes) -> dict:
    import zstandard

    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, dictionary: bytes,
                      width: int) -> DataFrame:
    """Encode ``docs`` and write compressed token files in ascending doc_id order.

    Each document ends with ``end_id`` and is a frame of its own, so one short
    document can be read without its neighbours.  Returns one row per file.
    """
    end = np.array([end_id], ID_TYPE).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        packer = zstandard.ZstdCompressor(level=1, **_codec(dictionary))
        path = out = None
        doc_ids, sizes, counts = [], [0], []
        for batch, ids in encoded(batches, tokenizer):
            for doc_id, tokens in zip(batch.column("doc_id").to_pylist(), ids, strict=True):
                if out is None:
                    path, out = create(folder, ".tokens")
                frame = packer.compress(np.frombuffer(tokens + end, ID_TYPE).astype(f"<u{width}").tobytes())
                out.write(frame)
                doc_ids.append(doc_id)
                sizes.append(len(frame))
                counts.append(len(tokens) // ID_TYPE.itemsize + 1)
        if out is None:
            return
        for column in (doc_ids, np.cumsum(sizes), counts):
            out.write(np.asarray(column, "<i8").tobytes())
        out.write(np.array([(FILE_MAGIC, zlib.crc32(dictionary), len(doc_ids), width)], FOOTER).tobytes())
        out.close()
        yield pa.RecordBatch.from_pydict({"path": [path], "first_id": [doc_ids[0]], "documents": [len(doc_ids)],
                                          "tokens": [int(sum(counts))]})

    return saved(in_id_order(docs).mapInArrow(write, _FILES), "token-files")


class TokenFile:
    """Random access to the documents of one compressed token file."""

    def __init__(self, path: str, dictionary: bytes):
        import zstandard

        self.source = open_file(path)
        size = self.source.size()
        self.source.seek(size - FOOTER.itemsize)
        footer = np.frombuffer(self.source.read(FOOTER.itemsize), FOOTER)[0]
        if footer["magic"] != FILE_MAGIC:
            raise ValueError(f"{path} is not a token file")
        if footer["dictionary"] != zlib.crc32(dictionary):
            raise ValueError(f"{path} was written with another dictionary")
        n = int(footer["documents"])
        self.width = int(footer["width"])
        self.source.seek(size - FOOTER.itemsize - 8 * (3 * n + 1))
        index = np.frombuffer(self.source.read(8 * (3 * n + 1)), "<i8")
        self.doc_ids, self.offsets, self.counts = index[:n], index[n:2 * n + 1], index[2 * n + 1:]
        self.unpack = zstandard.ZstdDecompressor(**_codec(dictionary)).decompress

    def read(self, first: int, last: int) -> list[np.ndarray]:
        """Ids of the documents at positions ``first`` to ``last``, with one read."""
        offsets = self.offsets[first:last + 2].tolist()
        self.source.seek(offsets[0])
        frames = memoryview(self.source.read(offsets[-1] - offsets[0]))
        return [np.frombuffer(self.unpack(frames[a - offsets[0]:b - offsets[0]]), f"<u{self.width}").astype(ID_TYPE)
                for a, b in zip(offsets[:-1], offsets[1:], strict=True)]

    def document(self, doc_id: int) -> np.ndarray:
        """Ids of one document, found through the index."""
        position = int(np.searchsorted(self.doc_ids, doc_id))
        if position == len(self.doc_ids) or self.doc_ids[position] != doc_id:
            raise KeyError(doc_id)
        return self.read(position, position)[0]

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self.source.close()


def read_token_files(files: DataFrame, dictionary: bytes) -> DataFrame:
    """doc_id, start, n_tokens and ids (little-endian, 32 bits each) of every document."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in batch.itertuples(index=False):
                with TokenFile(path, dictionary) as file:
                    starts = start + np.cumsum(file.counts) - file.counts
                    held = np.cumsum(file.counts) * ID_TYPE.itemsize // _BATCH_CHARS
                    for part in np.split(np.arange(len(held)), np.flatnonzero(np.diff(held)) + 1):
                        yield pd.DataFrame({"doc_id": file.doc_ids[part], "start": starts[part],
                                            "n_tokens": file.counts[part],
                                            "ids": [x.tobytes() for x in file.read(part[0], part[-1])]})

    tasks = token_starts(files).select("path", "start")
    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tasks.repartition(n, "path").mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")
