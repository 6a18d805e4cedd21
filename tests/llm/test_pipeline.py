"""The corpus pipeline and the jobs over whole tables.  All documents here are made up."""

from __future__ import annotations

import pytest

import corpus_pipeline
from solvency.llm import jobs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, number int, copies int"


def words(name: str, count: int = 80) -> str:
    return " ".join(f"{name}{i}" for i in range(count))


def test_one_document_of_each_group_stays(spark):
    texts = [(4, words("a")), (2, words("a") + " end"), (2, words("a") + " end"), (None, words("a")), (None, words("b")),
             (None, words("b")), (None, words("c")), (9, words("d")), (8, None), (7, ""), (6, words("e")), (6, words("f"))]
    docs = spark.createDataFrame([(i, t, "en", "s", 1, 0, 0) for i, t in texts], SCHEMA)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == corpus_pipeline.COLUMNS
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted(
        [(2, words("a") + " end"), (None, words("b")), (None, words("c")), (9, words("d")), (8, None), (7, ""),
         (6, words("e")), (6, words("f"))], key=str)
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_pipeline_packs_what_its_stages_keep(spark, small_dir):
    docs = {r.doc_id: r.text for r in jobs.table(spark, small_dir, "documents").collect()}
    packed = corpus_pipeline.run(spark, small_dir).collect()
    kept = {r.doc_id for r in packed}
    assert kept and kept < docs.keys() and len({docs[i] for i in kept}) == len(kept)
    filled = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 1024


COLUMNS = {
    jobs.document_byte_tokens: "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, starts_sha256 string",
    jobs.sharded_documents: "doc_id long, size long, text_crc32 long, law string, shard int, slot long, grown_shard int",
    jobs.archived_pages: "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long",
    jobs.rated_documents: "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                          "n_repeat_words long, base_failed boolean, kept boolean",
    jobs.nearest_vectors: "query_id long, rank int, vec_id long, score double",
}


@pytest.mark.parametrize("job", COLUMNS, ids=lambda job: job.__name__)
def test_jobs_return_their_columns(spark, small_dir, job):
    columns = job(spark, small_dir).schema
    wanted = spark.createDataFrame([], COLUMNS[job]).schema
    assert [(f.name, f.dataType) for f in columns] == [(f.name, f.dataType) for f in wanted]
