"""Each stage acts on its planted cases alone. Insults and credentials are made up for the tests."""

import base64
from collections import Counter
from functools import partial

import numpy as np
import pytest

import corpus_pipeline
from cartload.llm import queries
from cartload.session import run_concurrently
from tests.comparison import collect_sorted_tuples
from tests.llm.corpora import (
    make_edge_case_documents,
    reference_token_ids,
    generate_text,
    write_tables,
)

RESULT_SCHEMAS = {
    queries.secret_scan: (
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
        "spans string"
    ),
    queries.addressable_tokens: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.article_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.simhash_components: "doc_id bigint, fingerprint string, component_id bigint",
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    queries.benchmark_contamination: (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
        "contaminated boolean"
    ),
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
} | dict.fromkeys(
    [queries.packed_sequences, corpus_pipeline.run],
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, "
    "offset bigint",
)


def test_every_stage_takes_effect_and_leaves_clean_documents_alone(spark, tmp_path):
    passage = generate_text(900, 30)
    encoded = base64.b64encode(b"password=made-up-for-tests").decode()
    clean = [(n, generate_text(100 + n, 60)) for n in range(120) if n % 4]
    toxic = [(n, f"{generate_text(100 + n, 60)} blockhead") for n in range(0, 160, 4)]
    planted = {
        200: generate_text(901, 3000),
        201: generate_text(901, 3000) + " more",
        202: clean[0][1],
        203: f"{generate_text(902, 100)} {passage}",
        204: f"{generate_text(903, 1000)} {passage}",
        205: f"{generate_text(904, 50)} token=abcdef123 and {encoded}",
    }
    labels = [(n, 1, int(n % 4 == 0)) for n in range(120)]
    rows = [*clean, *toxic, *planted.items(), *make_edge_case_documents()]
    folder = write_tables(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, passage)]
    )

    docs = given = queries.table(spark, folder, "documents")
    dropped, ids = {}, [doc_id for doc_id, _ in rows]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == given.dtypes
        kept = [doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")]
        dropped[name], ids = sorted((Counter(ids) - Counter(kept)).elements()), kept
    assert dropped == {
        "toxicity": [doc_id for doc_id, _ in toxic],
        "simhash_near_dedup": [201, 202, 1001, 1002, 1020],
        "benchmark_decontamination": [203],
        "secret_scans": [],
    }

    texts = collect_sorted_tuples(docs, "doc_id", "text")
    redacted = f"{generate_text(904, 50)} token=[REDACTED] and cGFzc3dvcmQ9[REDACTED]="
    assert set(texts) - set(rows) == {(205, redacted)}
    pieces = corpus_pipeline.run(spark, folder).collect()
    wanted = [
        np.array(reference_token_ids("word_bpe_49k.json", text, 0), "<u4")
        for _, text in texts
    ]
    cut = [
        ids[at : at + 2048].tobytes()
        for ids in wanted
        for at in range(0, len(ids), 2048)
    ]
    assert sorted(row.ids for row in pieces) == sorted(cut)


@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["no rows", "only nulls"])
def test_empty_and_null_tables_give_typed_results(spark, tmp_path, rows):
    folder = write_tables(
        tmp_path, documents=rows, labels=rows, pages=rows, benchmark=rows
    )

    def check(query):
        result = query(spark, folder)
        assert ", ".join(map(" ".join, result.dtypes)).startswith(RESULT_SCHEMAS[query])
        assert len(result.collect()) == len(rows)

    run_concurrently(
        spark, {query.__name__: partial(check, query) for query in RESULT_SCHEMAS}
    )
