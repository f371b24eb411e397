"""Each operator against a brute-force version or a round trip, on small tables with odd rows.

All texts, labels and vectors here are made up for the tests.
"""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barlake.llm import (
    exact_dedup,
    languages,
    packing,
    pieces,
    similar_texts,
    token_counts,
    tokens,
    toxicity,
    vectors,
    warc,
)
from barlake.llm.components import connected_components
from barlake.session import scratch_path

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LONG = " ".join(f"word{i} is number {i * 7}," for i in range(3_000))
TEXTS = [None, "", " ", "A b c", "a B c", "Don't stop... it's <|endoftext|> here!", "É́ 日本 😀\n\tx", LONG, LONG + " end",
         "one two three four five six seven eight nine ten"] * 2
DOCS = "doc_id long, text string, ids string, digest string, node long"


@pytest.fixture(scope="module")
def docs(spark):
    """Repeated and odd texts, with extra columns named like the operators' own."""
    return spark.createDataFrame([(i * 3, t, None, "x", 1) for i, t in enumerate(TEXTS)], DOCS)


@pytest.fixture(scope="module")
def library_ids():
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(WORDS)
    return {i * 3: model.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_archives_come_back_from_any_split(spark):
    html = [None, "", "<p>a</p>", "<p>a</p>", "é" * 5_000, "\x1f\x8b\x08 not a record"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://x/{i}", h, "x") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, payload string")
    archives = warc.write_warc(pages, scratch_path(spark, "warc"))
    expected = []
    for i, h in enumerate(html):
        first = next(j for j, other in enumerate(html) if (other or "") == (h or ""))
        body = (h or "").encode()
        expected.append((str(i), "response" if first == i else "revisit", len(body), warc.payload_digest(body),
                         "" if first == i else str(first)))
    for split in (50, 300, 1 << 20):
        found = warc.read_warc(spark, archives, split_bytes=split).fillna("", ["refers_to"])
        assert rows(found, "record_id", "record_type", "payload_bytes", "payload_digest", "refers_to") == expected
    assert warc.archived_pages(spark, pages.limit(0)).count() == 0


def test_exact_duplicates(docs):
    same = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in TEXTS]
    expected = sorted((i * 3, 3 * max(j for j, o in enumerate(same) if o == t), same.count(t),
                       hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(same))
    found = exact_dedup.exact_duplicates(docs)
    assert rows(found, "doc_id", "keep_id", "group_size", "text_sha256") == expected
    assert found.filter("kept != (doc_id = keep_id)").count() == 0
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_cuckoo_filter_grows_and_forgets():
    keys = np.random.default_rng(0).integers(0, 2**63, 5_000).astype(np.uint64)
    table = exact_dedup.CuckooFilter(5_000)
    assert table.insert(keys) and table.contains(keys).all()
    table.delete(keys[:2_500])
    assert table.contains(keys[2_500:]).all() and table.contains(keys[:2_500]).mean() < 0.01
    assert not exact_dedup.CuckooFilter(10).insert(keys)


def test_index_takes_batches_and_deletions(spark):
    def batch(*pairs):
        return spark.createDataFrame([(i, hashlib.sha256(t.encode()).hexdigest()) for i, t in pairs], "doc_id long, digest string")

    index = exact_dedup.insert(exact_dedup.empty_index(spark), batch((1, "a"), (2, "b"), (3, "a")), 2)
    index = exact_dedup.insert(index, batch((4, "b"), (5, "c")), 2)
    assert rows(index, "keep_id", "group_size") == [(3, 2), (4, 2), (5, 1)]
    assert rows(exact_dedup.delete(index, batch((0, "a"), (0, "z")), 2), "keep_id") == [(4,), (5,)]


def test_tokens_are_counted_across_blocks(spark, docs):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(WORDS)
    model.encode_special_tokens = True
    written = token_counts.write_flat_tokens(docs, scratch_path(spark, "flat"), WORDS, 49407)
    expected = [(i * 3, len(model.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)]
    assert token_counts.id_type(WORDS).itemsize == 2
    for block in (7, 1 << 20):
        counted = token_counts.count_tokens(written.select("path"), 49407, block_tokens=block)
        assert counted.count() == len(TEXTS)
    assert rows(token_counts.document_token_counts(docs, WORDS, 49407), "doc_id", "n_tokens") == expected


def test_pieces_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=PIECES)
    found = {r["doc_id"]: r for r in pieces.encode_and_decode(docs, PIECES).collect()}
    tokenizer = pieces.PieceTokenizer(PIECES)
    odd = ["=" * 500 + " ab" * 3, "the" * 90, " " * 70, "▁ ▁▁a <s> <unk>", "\x00\n\n  x"]
    assert [np.frombuffer(x, tokens.ID_TYPE).tolist() for x in tokenizer.encode(odd)] == library.encode(odd)
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "")
        assert (found[i * 3]["ids"], found[i * 3]["decoded"]) == (ids, library.decode(ids))


def test_every_text_is_checked_against_the_library():
    tokenizer = pieces.PieceTokenizer(PIECES)
    texts = ["one", "two", "three"]
    assert pieces.checked_ids(tokenizer, texts) == tokenizer.library.encode(texts)
    tokenizer.known = dict.fromkeys(tokenizer.known, b"") | {k: v for k, v in tokenizer.known.items() if "two" not in k}
    with pytest.raises(ValueError, match="differ"):
        pieces.checked_ids(tokenizer, texts)


def check_links(spark, texts):
    """Compare ``similar_texts`` with all pairs of ``texts``; returns the number of links."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
             if i != j and a and b and len(a & b) >= 0.8 * len(a | b)}
    counts = Counter(i for i, _ in links)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in similar_texts.similar_texts(docs).collect()}
    assert [found[i]["n_links"] for i in range(len(texts))] == [counts[i] for i in range(len(texts))]
    assert all(found[i]["class_id"] == found[j]["class_id"] for i, j in links)
    return len(links)


def test_similar_texts_equal_brute_force(spark):
    chance = np.random.default_rng(4)
    texts = [None, "", "...", "one two", "One, two!", LONG, LONG.replace("word5 ", "other ")]
    for _ in range(30):
        base = [f"w{x}" for x in chance.integers(0, 500, 80)]
        texts += [" ".join(base[:k] + ["new"] * (k % 2) + base[k:]) for k in chance.integers(0, 80, 5)]
    check_links(spark, texts)
    assert similar_texts.similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_around_a_shared_passage_meet_along_longer_paths(spark, monkeypatch):
    chance = np.random.default_rng(6)
    passage = [f"clause{i}" for i in range(150)]
    texts = []
    for _ in range(60):
        own = [f"w{x}" for x in chance.integers(0, 10_000, 90)]
        texts += [" ".join(passage + own), " ".join(passage + own[:80])]
    walks = []
    longer = similar_texts.longer_paths
    monkeypatch.setattr(similar_texts, "_BUCKET_SETS", 8)
    monkeypatch.setattr(similar_texts, "longer_paths", lambda *args: walks.append(args[2]) or longer(*args))
    assert check_links(spark, texts) == 120
    assert walks and walks == sorted(set(walks))


def test_sketches_miss_no_pair_at_the_threshold(spark):
    chance = np.random.default_rng(0)
    sets, close = [], []
    for size in (5, 6, 10, 40, 200, 3000) * 50:
        drawn = chance.integers(0, 1 << 32, size, dtype=np.uint32)
        shared = math.ceil(0.8 * size)
        half = (size + shared) // 2
        sets += [np.unique(drawn[:half]), np.unique(np.r_[drawn[:shared], drawn[half:]])]
        close.append(len(sets) - 2)
    words = similar_texts.sketches_of(np.concatenate(sets).astype("<u4"), np.cumsum([len(x) for x in sets]))
    found = set(zip(*(x.tolist() for x in similar_texts.likely_pairs(list(words[::2]), list(words[1::2]), 0.6)), strict=True))
    assert found == {(i // 2, i // 2) for i in close}
    rows = spark.createDataFrame([(i, j, words[2 * i].tolist(), words[2 * j + 1].tolist()) for i in range(60) for j in (i, i + 6)],
                                 "i long, j long, a array<long>, b array<long>")
    assert {tuple(r) for r in rows.filter(similar_texts.seem_similar("a", "b", 0.6)).select("i", "j").collect()} == {(i, i) for i in range(60)}


def test_copies_made_of_widely_shared_passages_are_found(spark):
    """Every passage is in half of the texts, so copies meet in buckets full of other texts."""
    chance = np.random.default_rng(8)
    passages = [[f"p{i}w{k}" for k in range(20)] for i in range(40)]
    texts = []
    for _ in range(100):
        words = [w for i in np.sort(chance.choice(40, 20, replace=False)) for w in passages[i]]
        texts += [" ".join(words), " ".join([*words[:200], "new", *words[200:]])]
    assert check_links(spark, texts) >= 200


@pytest.mark.parametrize(("one", "other"), [("muslims", "christians"), ("muslime", "christen"), ("musulmans", "chrétiens"),
                                            ("musulmanes", "cristianos")])
def test_toxicity_ignores_which_group_is_named(one, other):
    chance = np.random.default_rng(2)
    data = []
    for _ in range(600):
        toxic = chance.random() < 0.4
        group = one if chance.random() < (0.9 if toxic else 0.1) else other
        data.append((f"{group} are {'horrid fools' if toxic else 'kind people'} {chance.integers(0, 99)}", int(toxic)))
    texts, labels = pa.array([t for t, _ in data]), np.array([y for _, y in data], float)
    gaps = []
    for fairness in (0.0, 50.0):
        model = toxicity.ToxicityModel()
        model.train(*toxicity.word_features(texts), labels, fairness=fairness)
        a, b, bad = model.scores(pa.array([f"{one} live here", f"{other} live here", "horrid fools"]))
        gaps.append(abs(a - b))
        assert bad > 0.5
    assert gaps[1] < gaps[0] / 3


def test_languages_and_texts_without_letters(spark):
    said = {"en": "the cat and the dog went over there with another", "de": "der Hund und die Katze sind nicht über dem Zaun"}
    labelled = spark.createDataFrame([(i, f"{t} {i}", k) for i in range(40) for k, t in said.items()],
                                     "doc_id long, text string, lang string")
    model = languages.fit_languages(labelled)
    docs = spark.createDataFrame([(1, None), (2, "123 !"), (3, "the dog and the cat"), (4, "und die Katze nicht " * 900)],
                                 "doc_id long, text string")
    assert rows(languages.identify_languages(docs, model), "doc_id", "lang_pred") == [(1, "und"), (2, "und"), (3, "en"), (4, "de")]
    unlearned = languages.fit_languages(labelled.limit(0))
    assert {r["lang_pred"] for r in languages.identify_languages(docs, unlearned).collect()} == {"und"}


def test_words_encode_as_in_whole_texts():
    """Letters that turn into a letter and a mark, alone and before punctuation."""
    model = tokens.WordTokenizer(WORDS)
    texts = [*TEXTS, "İ; one. İİ.", "יִ. יִ ab", "K's ª²! the, 中.", " ".join(f"İ{chr(97 + i % 26)}x" for i in range(900))]
    expected = [model.model.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, tokens.ID_TYPE).tolist() for ids in model.encode(pa.array(texts))] == expected


def test_token_files_come_back(spark, docs, library_ids):
    dictionary = tokens.train_dictionary(docs, WORDS, 2)
    files = tokens.write_token_files(docs, scratch_path(spark, "tokens"), WORDS, 2, dictionary, 2)
    expected, start = [], 0
    for i, ids in library_ids.items():
        expected.append((i, start, len(ids) + 1, np.array([*ids, 2], "<u4").tobytes()))
        start += len(ids) + 1
    found = tokens.read_token_files(files, dictionary)
    assert [(a, b, c, bytes(d)) for a, b, c, d in rows(found, "doc_id", "start", "n_tokens", "ids")] == expected
    first = files.orderBy("first_id").first()
    with tokens.TokenFile(first["path"], dictionary) as file:
        assert file.document(first["first_id"]).tolist() == [*library_ids[first["first_id"]], 2]
    with pytest.raises(ValueError, match="another dictionary"):
        tokens.TokenFile(first["path"], b"other")


def test_vectors_equal_brute_force(spark):
    chance = np.random.default_rng(5)
    base = chance.normal(size=(20, 16))
    data = np.concatenate([base + chance.normal(scale=s, size=base.shape) for s in (0, 0.05, 0.2, 0.3)] + [base[:3]])
    label = np.arange(len(data)) % 20 % 3
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, base[0].tolist(), None), (904, [1.0], 0)]
    table = spark.createDataFrame([(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(data, label, strict=True))] + odd,
                                  "vec_id long, embedding array<double>, label int")
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(data), dtype=bool)
    found = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(table, tile_rows=8).collect()}
    assert [found[i]["n_links"] for i in range(len(data))] == linked.sum(axis=1).tolist()
    assert all(found[i]["component_id"] == found[j]["component_id"] for i, j in zip(*np.nonzero(linked), strict=True))
    assert all(found[i[0]]["n_links"] == 0 and found[i[0]]["kept"] for i in odd)


def test_one_group_is_dealt_out_by_tile_pairs(spark):
    """All vectors have one label, and still many tasks share the comparisons."""
    from pyspark import TaskContext
    from pyspark.accumulators import AccumulatorParam
    from pyspark.sql import functions as F

    from barlake.llm.components import links_within

    class Together(AccumulatorParam):
        def zero(self, value):
            return set()

        def addInPlace(self, value1, value2):
            return value1 | value2

    tasks = spark.sparkContext.accumulator(set(), Together())

    def near(left, right):
        tasks.add({TaskContext.get().partitionId()})
        return np.zeros(0, int), np.zeros(0, int)

    items = spark.range(600).select(F.col("id").alias("node"), F.lit(1).alias("copies"), F.array(F.lit(1.0)).alias("data"), F.lit(1).alias("label"))
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        links_within(items, ["label"], F.lit(8), near)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(tasks.value) > 4


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100)], "a long, b long")
    assert rows(connected_components(links), "node", "root") == [(i, 0) for i in range(1, 61)] + [(101, 100)]


def test_packing_fills_sequences(spark, docs, library_ids):
    found = packing.pack(packing.token_pieces(docs, WORDS, 1, 64), 64).toPandas().sort_values(["doc_id", "piece"])
    whole = found.groupby("doc_id")["ids"].agg(b"".join)
    assert {i: zlib.crc32(x) for i, x in whole.items()} == {
        i: zlib.crc32(np.array([*ids, 1], "<u4").tobytes()) for i, ids in library_ids.items()}
    found = found.sort_values(["sequence_id", "offset"], ignore_index=True)
    placed = found.groupby("sequence_id")["length"]
    assert (placed.cumsum() - found["length"] == found["offset"]).all() and placed.sum().max() <= 64
    assert packing.pack(packing.token_pieces(docs.limit(0), WORDS, 1, 64), 64).count() == 0


def test_plan_uses_every_document_once():
    chance = np.random.default_rng(6)
    for sizes in (chance.integers(1, 101, 3_000), chance.integers(34, 101, 500), np.full(50, 50), np.ones(7, int)):
        counts = np.bincount(sizes, minlength=101)
        patterns = packing.plan(counts)
        used = Counter()
        for lengths, repeats in patterns:
            assert sum(size * times for size, times in lengths) <= 100
            used.update({size: times * repeats for size, times in lengths})
        assert used == Counter(sizes.tolist())
        assert sum(r for _, r in patterns) <= 1.02 * max(np.ceil(sizes.sum() / 100), (sizes > 50).sum()) + 1
