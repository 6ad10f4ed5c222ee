"""End-to-end tests for the corpus pipeline. The added documents are synthetic."""

from collections import Counter

import corpus_pipeline
from reelrank.llm import queries
from tests.llm import brute_force
from tests.llm.helpers import sort_rows, prose, table, with_extra_columns

DOCUMENTS_SCHEMA = queries.TABLE_SCHEMAS["documents"]


def _run_stages_separately(spark, docs, output_dir):
    outputs = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        stage(spark, docs, str(output_dir)).write.parquet(str(output_dir / name))
        outputs.append(docs := spark.read.parquet(str(output_dir / name)))
    return outputs


def test_each_stage_processes_previous_stage_output(spark, documents, tmp_path):
    texts = {doc["doc_id"]: doc["text"] for doc in documents}
    rows = [tuple(doc.values()) for doc in documents]
    long_text = " ".join(doc["text"] for doc in documents if doc["lang"] == "en")
    edge_cases = [
        (-1, None, "en", "a", 0),
        (-2, "", None, None, None),
        (-3, "1 2 3", "de", "a", 5),
    ]
    edge_cases += [
        (-4, long_text, None, None, None),
        (None, f"{long_text} end", "en", "a", 0),
        *rows[:3],
    ]
    docs = with_extra_columns(
        table(spark, rows + edge_cases, DOCUMENTS_SCHEMA),
        "score doc kept size copies ids",
    )
    outputs = _run_stages_separately(spark, docs, tmp_path)
    assert all(output.columns == docs.columns for output in outputs[:-1])
    identified, exact_deduped, near_deduped, mixed, encoded = (
        output.collect() for output in outputs
    )

    identified_ids = {row.doc_id for row in identified}
    assert (
        identified_ids - texts.keys() == {-4, None}
        and len(texts.keys() - identified_ids) <= 2
    )
    max_id_by_text = {
        row.text: row.doc_id
        for row in sorted(identified, key=lambda row: row.doc_id or 0)
    }
    assert sort_rows((row.text, row.doc_id) for row in exact_deduped) == sort_rows(
        max_id_by_text.items()
    )

    deduped_texts = {
        row.doc_id: row.text for row in exact_deduped if row.doc_id is not None
    }
    component_ids = {
        component_id
        for _, _, component_id in brute_force.find_connected_components(
            deduped_texts, 5, "0.8"
        )
    }
    assert Counter(row.doc_id for row in near_deduped) == Counter(
        [*component_ids, None]
    )
    assert len(near_deduped) < len(exact_deduped)

    copy_counts = Counter(row.doc_id for row in mixed)
    assert (
        copy_counts.keys() < {*component_ids, None}
        and 1 < max(copy_counts.values()) <= 3
    )
    assert sort_rows((row.doc_id, row.decoded_sha256) for row in encoded) == sort_rows(
        (row.doc_id, brute_force.sha256(row.text.encode())) for row in mixed
    )


def test_unlabelled_documents_are_not_rejected(spark):
    docs = table(
        spark,
        [(1, prose(1, 9), None, "a", 0), (2, "?", None, "a", 0)],
        DOCUMENTS_SCHEMA,
    )
    filtered = corpus_pipeline.keep_identified_languages(spark, docs, "")
    assert sort_rows(filtered.select("doc_id")) == [(1,)]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
