"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Encoding keeps an agenda of adjacent symbol pairs ordered by the score of the
piece they form, leftmost first among equals, and merges the best pair until
none forms a piece.  Text is cut between characters that no piece holds side
by side, where no merge can span, so each distinct part is merged once.  The
agendas of all short parts advance together in arrays; long parts use a heap.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.tokens import ID_TYPE, opened, slices

SPACE = "▁"

_CACHED_PARTS = 300_000
_NO_PIECE = np.iinfo(np.int32).max
#: Parts of more characters are merged with a heap of their own.
_LONG = 64


class PieceTokenizer:
    """Ids of texts under the model file at ``path``."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = sp = SentencePieceProcessor(model_file=path)
        size = sp.get_piece_size()
        pieces = {sp.id_to_piece(i): i for i in range(size)
                  if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))}
        self.bytes = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], ID_TYPE)
        if (self.bytes == sp.unk_id()).any():
            raise ValueError(f"{path}: the vocabulary has no pieces for single bytes")
        # Characters that occur only inside longer pieces get ids beyond the vocabulary.
        letters = sorted({c for p in pieces for c in p})
        symbols = pieces | {c: size + i for i, c in enumerate(c for c in letters if c not in pieces)}
        self.size, self.stride = size, len(symbols) + size
        self.symbol = np.full(0x110000, -1, np.int64)
        for c in letters:
            self.symbol[ord(c)] = symbols[c]

        scores = np.array([sp.get_score(i) for i in range(size)])
        rank = np.unique(-scores, return_inverse=True)[1]
        pairs = {symbols[p[:k]] * self.stride + symbols[p[k:]]: i for p, i in pieces.items()
                 for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.forms = np.array([pairs[k] for k in self.pairs.tolist()], np.int64)
        self.ranks = rank[self.forms].astype(np.int32)

        joined = {p[i:i + 2] for p in pieces for i in range(len(p) - 1)}
        inside = sorted({c for pair in joined for c in pair})
        self.letter = np.zeros(0x110000, np.int32)
        self.letter[[ord(c) for c in inside]] = np.arange(1, len(inside) + 1)
        self.together = np.zeros((len(inside) + 1, len(inside) + 1), bool)
        for a, b in joined:
            self.together[self.letter[ord(a)], self.letter[ord(b)]] = True
        self.known: dict[str, bytes] = {}

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the pieces that pairs form; the rank is _NO_PIECE where they form none."""
        keys = np.where((left < 0) | (right < 0), -1, left * self.stride + right)
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], _NO_PIECE), self.forms[at]

    def _merge_together(self, symbols: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge all parts at once, one pair of each part a turn.

        Returns the symbols left and the position of each one's first character.
        """
        at = np.arange(len(symbols))
        done: list[tuple[np.ndarray, np.ndarray]] = []

        def rank(i: np.ndarray) -> np.ndarray:
            after = np.minimum(i + 1, len(symbols) - 1)
            found = self._look_up(symbols[i], symbols[after])[0]
            return np.where((after > i) & (part[i] == part[after]), found, _NO_PIECE)

        ranks = rank(at)
        while len(symbols):
            first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            best = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.r_[first, len(part)]))
            live = best < _NO_PIECE
            done.append((symbols[~live], at[~live]))
            symbols, part, at, ranks, best = symbols[live], part[live], at[live], ranks[live], best[live]
            if not len(symbols):
                break
            left = np.flatnonzero(ranks == best)
            left = left[np.r_[True, part[left[1:]] != part[left[:-1]]]]
            symbols[left] = self._look_up(symbols[left], symbols[left + 1])[1]
            kept = np.ones(len(symbols), bool)
            kept[left + 1] = False
            symbols, part, at, ranks = symbols[kept], part[kept], at[kept], ranks[kept]
            left = left - np.arange(len(left))
            changed = np.r_[left, left[left > 0] - 1]
            ranks[changed] = rank(changed)
        symbols, at = (np.concatenate(column) for column in zip(*done, strict=True))
        order = np.argsort(at)
        return symbols[order], at[order]

    def _merge_long(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for one part, in time that hardly grows with its length."""
        held: list[int | None] = symbols.tolist()
        after, before = list(range(1, len(held) + 1)), list(range(-1, len(held) - 1))
        ranks, forms = self._look_up(symbols[:-1], symbols[1:])
        agenda = [(r, i, held[i], held[i + 1], f) for i, (r, f) in enumerate(zip(ranks.tolist(), forms.tolist(), strict=True))
                  if r < _NO_PIECE]
        heapq.heapify(agenda)
        table = dict(zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.forms.tolist(), strict=True), strict=True))
        while agenda:
            _, i, left, right, form = heapq.heappop(agenda)
            j = after[i]
            if held[i] != left or j >= len(held) or held[j] != right:
                continue
            held[i], held[j] = form, None
            after[i] = after[j]
            if after[i] < len(held):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(held) and held[a] >= 0 and held[b] >= 0:
                    found = table.get(held[a] * self.stride + held[b])
                    if found:
                        heapq.heappush(agenda, (found[0], a, held[a], held[b], found[1]))
        at = np.array([i for i, s in enumerate(held) if s is not None])
        return np.array([held[i] for i in at], np.int64), at

    def _ids(self, codes: np.ndarray, symbols: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of merged symbols and their positions; characters without a piece become bytes."""
        lacking = np.flatnonzero((symbols < 0) | (symbols >= self.size))
        if not len(lacking):
            return symbols.astype(ID_TYPE), at
        spelt = [self.bytes[list(chr(codes[at[i]]).encode())] for i in lacking]
        times = np.ones(len(symbols), np.int64)
        times[lacking] = [len(x) for x in spelt]
        ids, at = np.repeat(symbols, times), np.repeat(at, times)
        ids[np.repeat(np.isin(np.arange(len(symbols)), lacking), times)] = np.concatenate(spelt)
        return ids.astype(ID_TYPE), at

    def _encode_parts(self, parts: list[str]) -> dict[str, bytes]:
        out: dict[str, bytes] = {"": b""}
        for part in (p for p in parts if len(p) > _LONG):
            codes = np.frombuffer(part.encode("utf-32-le"), "<u4")
            out[part] = self._ids(codes, *self._merge_long(self.symbol[codes]))[0].tobytes()
        short = [p for p in parts if 0 < len(p) <= _LONG]
        if short:
            codes = np.frombuffer("".join(short).encode("utf-32-le"), "<u4")
            lengths = np.fromiter(map(len, short), np.int64, len(short))
            part = np.repeat(np.arange(len(short)), lengths)
            ids, at = self._ids(codes, *self._merge_together(self.symbol[codes], part))
            ends = (np.searchsorted(part[at], np.arange(len(short) + 1)) * ID_TYPE.itemsize).tolist()
            data = ids.tobytes()
            out.update((p, data[a:b]) for p, a, b in zip(short, ends[:-1], ends[1:], strict=True))
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, without begin or end ids."""
        spaced = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        data = "".join(spaced)
        if not data:
            return [b""] * len(texts)
        codes = np.frombuffer(data.encode("utf-32-le"), "<u4")
        letters = self.letter[codes]
        cut = np.r_[True, ~self.together[letters[:-1], letters[1:]]]
        ends = np.cumsum(np.fromiter(map(len, spaced), np.int64, len(spaced)))
        cut[ends[ends < len(codes)]] = True
        starts = np.flatnonzero(cut)
        size = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
        offsets = np.r_[0, np.cumsum(size)][np.r_[starts, len(codes)]]
        parts = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data.encode()))
        parts = parts.dictionary_encode()
        distinct = parts.dictionary.to_pylist()
        new = [p for p in distinct if p not in self.known]
        if len(self.known) + len(new) > _CACHED_PARTS:
            self.known, new = {}, distinct
        self.known.update(self._encode_parts(new))
        ids = np.array([self.known[p] for p in distinct], object)[parts.indices.to_numpy()]
        bounds = np.searchsorted(starts, np.r_[0, ends])
        return [b"".join(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def checked_ids(tokenizer: PieceTokenizer, texts: list[str]) -> list[list[int]]:
    """Ids of each text, which the library encodes too; a difference is an error."""
    lists = [np.frombuffer(x, ID_TYPE).tolist() for x in tokenizer.encode(texts)]
    if lists != tokenizer.library.encode(texts, num_threads=1):
        raise ValueError("ids differ from those of the sentencepiece library")
    return lists


def encode_and_decode(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, ids and decoded text of ``docs`` under the model file ``model``.

    A null text counts as empty and has no ids.  The library encodes every
    text too, and a difference stops the job.  Decoding is the library's own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = opened(PieceTokenizer, model)
        for batch in batches:
            for start, end in slices(batch.column("text")):
                texts = pc.fill_null(batch.column("text").slice(start, end - start), "").to_pylist()
                lists = checked_ids(tokenizer, texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start), pa.array(lists, pa.list_(pa.int32())),
                     pa.array(tokenizer.library.decode(lists), pa.string())],
                    names=["doc_id", "ids", "decoded"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>, decoded string")
