"""The queries and the pipeline, from the tables of a data folder to their results."""

import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from claimsieve.llm import queries
from claimsieve.session import materialize
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import make_document_table, generate_text
from tests.llm.test_neighbours import brute_force_knn, recall

TABLES = ("documents", "embeddings", "pages", "benchmark")
COLUMNS = {
    queries.personal_data: "doc_id n_email n_ip n_card n_phone base_sha256 spans",
    queries.document_shards: "doc_id size text_crc32 law shard slot grown_shard curve_index",
    queries.nearest_neighbours: "query_id rank vec_id score",
    queries.near_duplicates: "doc_id fingerprint component_id",
    queries.benchmark_leaks: "doc_id item_id start end edits item_share",
    queries.document_languages: "doc_id held_out lang_pred score",
    queries.packed_pieces: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    queries.url_verdicts: "page_id host path rule verdict",
    queries.document_licenses: "doc_id licenses categories notices",
    queries.document_scores: "doc_id held_out n_tokens n_known train_tokens base_score score",
    corpus_pipeline.run: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
}


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return collect_sorted_rows(connection.sql(statement).to_arrow_table())


@pytest.fixture(scope="module")
def on_empty_tables(start_cases, sample_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("no_corpus")
    for name in TABLES:
        empty = pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table()
        pq.write_table(empty, folder / f"{name}.parquet")
    test = test_empty_tables_give_the_columns_and_no_rows
    return start_cases(
        test, lambda session, query: query(session, str(folder)).toArrow()
    )


@pytest.mark.parametrize("query", COLUMNS)
def test_empty_tables_give_the_columns_and_no_rows(on_empty_tables, request, query):
    result = on_empty_tables[request.node.name].result()
    assert (result.column_names, len(result)) == (COLUMNS[query].split(), 0)


def test_url_verdicts_match_their_statement(spark, sample_dir):
    expected = run_sql(queries.URL_VERDICTS_SQL, sample_dir)
    assert collect_sorted_rows(queries.url_verdicts(spark, sample_dir)) == expected


def test_shards_list_the_size_and_checksum_of_every_text(spark, sample_dir):
    texts = run_sql("SELECT doc_id, encode(text) FROM documents", sample_dir)
    found = collect_sorted_rows(queries.document_shards(spark, sample_dir))
    assert [row[:3] for row in found] == [
        (n, len(own) + 8, zlib.crc32(own)) for n, own in texts
    ]
    assert np.ptp(np.bincount([row[4] for row in found], minlength=24)) <= 1


def test_the_search_finds_nine_in_ten_true_neighbours(spark, sample_dir):
    ids, vectors = zip(*run_sql("SELECT vec_id, embedding FROM embeddings", sample_dir))
    expected = brute_force_knn(np.array(vectors), ids[::50])
    assert (
        recall(
            collect_sorted_rows(queries.nearest_neighbours(spark, sample_dir)), expected
        )
        >= 0.9
    )


def test_held_out_documents_get_their_language(spark, sample_dir):
    labels = dict(run_sql("SELECT doc_id, lang FROM documents", sample_dir))
    rows = collect_sorted_rows(queries.document_languages(spark, sample_dir))
    assert [row[:2] for row in rows] == [
        (n, zlib.crc32(b"%d" % n) % 3 == 1) for n in labels
    ]
    assert (
        np.mean([lang == labels[n] for n, held_out, lang, _ in rows if held_out]) > 0.97
    )


def test_the_model_beats_the_unigrams_on_held_out_documents(spark, sample_dir):
    scores = collect_sorted_rows(
        queries.document_scores(spark, sample_dir).filter("held_out"),
        "base_score",
        "score",
    )
    assert np.mean([score > base for base, score in scores]) > 0.95


def test_every_verbatim_leak_and_every_license_line_is_found(spark, sample_dir):
    copies = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    leaks = collect_sorted_rows(
        queries.benchmark_leaks(spark, sample_dir), "doc_id", "item_id"
    )
    assert set() < set(run_sql(copies, sample_dir)) <= set(leaks)
    lines = "SELECT doc_id FROM documents WHERE regexp_matches(text, '(?i)license|rights reserved')"
    licensed = queries.document_licenses(spark, sample_dir).filter("categories <> ''")
    assert collect_sorted_rows(licensed, "doc_id") == run_sql(lines, sample_dir)


def test_each_stage_of_the_pipeline_takes_effect(spark, tmp_path):
    item = generate_text(30, "item")
    rows = [
        (n, generate_text(80, n, lang), lang)
        for n, lang in enumerate(["en", "de", "fr"] * 10)
    ]
    # The address is made up for this test.
    rows += [
        (30, f"{generate_text(40, 30)} nobody@mail.example", None),
        (31, f"{generate_text(40, 31)} {item}", "en"),
    ]
    rows += [
        (32, rows[0][1].upper(), "en"),
        rows[1],
        (33, "12345", "en"),
        (34, None, None),
    ]
    table = make_document_table(rows).append_column("row", pa.array(range(len(rows))))
    pq.write_table(table, tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [item]}), tmp_path / "benchmark.parquet"
    )

    docs, kept = queries.read_documents(spark, str(tmp_path)), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.columns == table.column_names
        kept.append([doc_id for doc_id, in collect_sorted_rows(docs, "doc_id")])
    assert kept == [sorted([*range(33), 1]), [*range(32)], [*range(31)], [*range(31)]]
    masked = f"{generate_text(40, 30)} [EMAIL]"
    assert collect_sorted_rows(docs.filter("doc_id = 30"), "text", "n_chars") == [
        (masked, len(masked))
    ]
    pieces = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert collect_sorted_rows(pieces, "doc_id") == collect_sorted_rows(docs, "doc_id")
