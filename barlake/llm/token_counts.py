"""Tokens per document of flat token files, found by their end-of-document ids.

A flat token file is nothing but ids: no index tells where a document starts.
Every task searches one block of a file for the end-of-document id.  Documents
that span blocks are stitched with a prefix scan over one row per block: the
last end found in earlier blocks is where a block's first document starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.files import create, open_file, saved
from barlake.llm.tokens import ID_TYPE, PlainWordTokenizer, encoded
from barlake.session import scratch_path


def id_type(tokenizer: str) -> np.dtype:
    """The smallest little-endian unsigned integers that hold every id of the vocabulary."""
    from tokenizers import Tokenizer

    largest = max(Tokenizer.from_file(tokenizer).get_vocab().values())
    return np.dtype("<u2" if largest < 1 << 16 else ID_TYPE)


def write_flat_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, kind: np.dtype = ID_TYPE) -> DataFrame:
    """Write the ids of ``docs`` to flat files of ``kind`` integers, each document followed by ``end_id``.

    ``end_id`` is a special token's id; a text that spells the token out doesn't get it.
    Returns doc_id, path and position (which document of its file it is).
    """
    end = np.array([end_id], kind).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = out = None
        written = 0
        for batch, ids in encoded(batches, tokenizer, PlainWordTokenizer):
            if not len(ids):
                continue
            if out is None:
                path, out = create(folder, ".ids")
            for tokens in ids:
                out.write(np.frombuffer(tokens, ID_TYPE).astype(kind).tobytes() + end)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "path": [path] * len(ids),
                "position": pa.array(range(written, written + len(ids)), pa.int64())})
            written += len(ids)
        if out is not None:
            out.close()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return saved(rows.mapInArrow(write, "doc_id long, path string, position long"), "flat-tokens")


def count_tokens(files: DataFrame, end_id: int, block_tokens: int = 4 << 20, kind: np.dtype = ID_TYPE) -> DataFrame:
    """path, position, start and n_tokens of each document of flat ``files`` (path).

    ``start`` counts the ids before the document in its file and ``n_tokens``
    excludes ``end_id``.  Ids after the last ``end_id`` belong to no finished
    document and aren't returned.
    """
    spark = files.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                with open_file(path) as source:
                    blocks = np.arange(-(-source.size() // (block_tokens * kind.itemsize)))
                yield pd.DataFrame({"path": path, "block": blocks})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, block in batch.itertuples(index=False):
                with open_file(path) as source:
                    source.seek(block * block_tokens * kind.itemsize)
                    ids = np.frombuffer(source.read(block_tokens * kind.itemsize), kind)
                yield pd.DataFrame({"path": [path], "block": [block],
                                    "ends": [np.flatnonzero(ids == end_id) + block * block_tokens]})

    blocks = files.select("path").distinct().mapInPandas(sizes, "path string, block long")
    found = saved(blocks.repartition(n, "path", "block").mapInPandas(search, "path string, block long, ends array<long>")
                  .filter(F.size("ends") > 0), "separators")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("path", "block", F.size("ends").alias("n"), F.element_at("ends", -1).alias("last")).select(
        "path", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("previous"))
    starts = F.concat(F.array("previous"), F.slice("ends", F.lit(1), F.size("ends") - 1))
    return (found.join(carried, ["path", "block"])
            .select("path", "before", F.posexplode(F.arrays_zip(starts.alias("previous"), F.col("ends").alias("end"))))
            .select("path", (F.col("before") + F.col("pos")).alias("position"),
                    (F.col("col.previous") + 1).alias("start"),
                    (F.col("col.end") - F.col("col.previous") - 1).alias("n_tokens")))


def document_token_counts(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id and n_tokens of ``docs``, counted in the flat files they are written to.

    Null texts count as empty: no tokens.
    """
    kind = id_type(tokenizer)
    written = write_flat_tokens(docs, scratch_path(docs.sparkSession, "flat"), tokenizer, end_id, kind)
    counted = count_tokens(written.select("path"), end_id, kind=kind)
    return written.join(counted, ["path", "position"]).select("doc_id", "n_tokens")
