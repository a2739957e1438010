"""End-to-end tests for the corpus pipeline. The credential is fake."""

from hashlib import sha1

import corpus_pipeline
from airledger.session import materialize
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, table


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    item = generate_text(500, 30)
    secret = sha1(b"made up").hexdigest()
    clean_rows = [
        (n, generate_text(n, 80, lang), lang, "web", 1)
        for n, lang in enumerate(["north", "south", "east"] * 10)
    ]
    mixed_lang_text = " ".join(
        generate_text(501, 40, lang) for lang in ("north", "south", "east")
    )
    dirty_texts = [
        mixed_lang_text,
        clean_rows[0][1].upper(),
        f"{generate_text(502)} {item}",
        f'{generate_text(503)} token = "{secret}"',
    ]
    table(spark, "item_id long, text string", [(1, item)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    docs_df, ids_by_stage = (
        documents(
            spark, [*clean_rows, *enumerate(dirty_texts, 100), *make_edge_case_rows()]
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        ids_by_stage.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")
                if doc_id != 904
            ][30:]
        )
    assert ids_by_stage[0] == [101, 102, 103, 905, 950, 950, 950, None]
    assert ids_by_stage[1] == [102, 103, 905, 950, 950, None]
    assert ids_by_stage[2] == ids_by_stage[3] == [103, 905, 950, 950, None]
    redacted = dirty_texts[3].replace(secret, "<SECRET>")
    assert collect_sorted_tuples(docs_df.filter("doc_id <= 103")) == [
        *clean_rows,
        (103, redacted, "north", None, len(redacted)),
    ]
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert collect_sorted_tuples(
        packed_df.filter("piece = 0"), "doc_id"
    ) == collect_sorted_tuples(docs_df, "doc_id")


def test_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, "item_id long, text string", []).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
