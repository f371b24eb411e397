"""The reports over whole folders of tables: odd rows, folds and empty tables. All rows are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from barlake.llm import queries

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, ids string, score string, node long",
    "labels": "doc_id long, quality int, toxic int, text string",
    "embeddings": "vec_id long, embedding array<float>, label int, data string, node long",
    "pages": "page_id long, url string, html string, payload string",
}
REPORTS = [queries.warc_archive, queries.exact_duplicates, queries.document_token_counts, queries.piece_encoding,
           queries.near_duplicate_texts, queries.document_toxicity, queries.document_languages, queries.compressed_token_files,
           queries.near_duplicate_vectors, queries.packed_sequences, queries.mixed_sources, queries.clustered_vectors]


def text_of(chance, lang):
    letters = {"en": "thing", "de": "über", "fr": "était"}[lang]
    return " ".join(letters[chance.randrange(len(letters))] + letters[::chance.choice([1, -1])] for _ in range(60))


def tables(spark, folder, rows):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    chance = random.Random(3)
    docs, labels = [], []
    for i in range(400):
        lang, toxic = chance.choice(["en", "de", "fr"]), chance.random() < 0.3
        docs.append((i, text_of(chance, lang) + " vile scum" * toxic, lang, f"s{i % 3}", 1, "x", "y", 7))
        labels.append((i, 1, int(toxic), "x"))
    docs += [(1000 + k, t, None, None, None, None, None, None) for k, t in enumerate([None, "", "12 !", "❤️", "a " * 40_000, docs[0][1]])]
    labels += [(0, None, None, None), (5000, 1, 1, None)]
    vectors = [(i, [chance.random()] * 64, 1, "x", 1) for i in range(5)] + [(9, None, None, None, None)]
    pages = [(1, None, None, None), (2, "u", "<p>", "x"), (3, "u", "<p>", "x")]
    return tables(spark, str(tmp_path_factory.mktemp("odd")), {"documents": docs, "labels": labels, "embeddings": vectors, "pages": pages})


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_empty_tables_give_no_rows(spark, tmp_path, report):
    assert report(spark, tables(spark, str(tmp_path), {})).count() == 0


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_every_row_gets_a_result(spark, odd_tables, report):
    found = report(spark, odd_tables)
    key = found.columns[0]
    want = {"doc_id": 406, "page_id": 3, "vec_id": 5 + (report is queries.near_duplicate_vectors)}[key]
    assert found.select(key).distinct().count() == want
    assert found.filter(f"{key} is null").count() == 0


def test_held_out_languages_and_toxicity(spark, odd_tables):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{odd_tables}/documents.parquet").collect()}
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{odd_tables}/labels.parquet").collect() if r.doc_id}
    found = queries.document_languages(spark, odd_tables).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in found)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {1000, 1001, 1002, 1003}
    assert np.mean([r.lang_pred == docs[r.doc_id].lang for r in found if r.held_out and r.doc_id < 1000]) > 0.95
    found = queries.document_toxicity(spark, odd_tables).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in found)
    assert np.mean([r.predicted == labels[r.doc_id] for r in found if r.held_out and 0 < r.doc_id < 1000]) > 0.95


def test_samples_do_not_depend_on_files(spark, odd_tables, tmp_path):
    for name in SCHEMAS:
        spark.read.parquet(f"{odd_tables}/{name}.parquet").repartition(5).write.parquet(f"{tmp_path}/{name}.parquet")
    for report in (queries.document_languages, queries.document_toxicity):
        first, second = ({tuple(r) for r in report(spark, folder).drop("score").collect()} for folder in (odd_tables, str(tmp_path)))
        assert first == second


def test_missing_labels_drop_nothing(spark, odd_tables):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet").filter("doc_id < 50")
    unlabelled = docs.withColumn("lang", docs.lang.substr(9, 9)).replace("", None, ["lang"])
    assert corpus_pipeline.clear_language(spark, unlabelled, odd_tables).count() == 50
    later = docs.withColumn("doc_id", docs.doc_id + 20_000)
    assert corpus_pipeline.not_toxic(spark, later, odd_tables).count() == 50


def test_pipeline_stages(spark, odd_tables, tmp_path):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, odd_tables)
        assert 0 < kept.select("doc_id").distinct().count() <= docs.count()
        if name != "packed_sequences":
            assert sorted(kept.columns) == sorted(docs.columns)
        assert stage(spark, docs.limit(0), odd_tables).count() == 0
    assert corpus_pipeline.run(spark, tables(spark, os.path.join(tmp_path, "none"), {})).count() == 0
