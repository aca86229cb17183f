import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from chargeatlas.llm import bpe
from chargeatlas.llm.tables import read_corpus_table
from chargeatlas.session import session_settings
from chargeatlas.sources.tables import table_path
from chargeatlas.storage.scratch import materialize
from tests.llm.support import TRAINING_ROWS, prose, toxic_text
from tests.support import assert_rows, collect_rows, write_parquet

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, row string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}
EDGE_CASE_DOCS = {300: prose(300, 20_000), 301: None, None: prose("nameless")}
CLEAN_DOCS = {n: text for n, text in TRAINING_ROWS if n % 4} | EDGE_CASE_DOCS
# The password is a dummy value, not a real credential.
INJECTED_DOCS = {
    400: toxic_text(400),
    401: CLEAN_DOCS[1],
    402: CLEAN_DOCS[300] + " and more",
    403: "",
    404: f"{prose(404)} {prose('item', 12)}",
    405: f"{prose(405)} password=made-up-for-tests",
}
REDACTED = f"{prose(405)} [REDACTED]"


def write_data_dir(directory, **tables):
    for name, schema in SCHEMAS.items():
        path = table_path(str(directory), name)
        write_parquet(path, StructType.fromDDL(schema), tables.get(name, []))
    return str(directory)


@pytest.fixture
def planted_dir(spark, tmp_path):
    texts = [
        *(dict(TRAINING_ROWS) | CLEAN_DOCS | INJECTED_DOCS).items(),
        (2, CLEAN_DOCS[2]),
    ]
    return write_data_dir(
        tmp_path,
        documents=[
            (n, text, None, "web", text and len(text) or None, "x") for n, text in texts
        ],
        labels=[(n, None, int(n % 4 == 0)) for n, _ in TRAINING_ROWS],
        benchmark=[(1, prose("item", 30))],
    )


def test_each_stage_drops_or_redacts_only_targeted_documents(spark, planted_dir):
    docs, affected_ids = read_corpus_table(spark, planted_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, planted_dir))
        assert output_df.dtypes == docs.dtypes
        affected_ids[name] = [
            doc_id for (doc_id,) in collect_rows(docs.exceptAll(output_df), "doc_id")
        ]
        docs = output_df
    assert affected_ids == {
        "toxicity": [*range(0, 200, 4), 400],
        "near_duplicates": [2, 401, 402, 403],
        "decontamination": [404],
        "secrets": [405],
    }
    assert collect_rows(docs.filter("doc_id = 405"), "text", "n_chars") == [
        (REDACTED, len(REDACTED))
    ]


def test_tokens_decode_to_retained_texts(spark, planted_dir):
    tokens = corpus_pipeline.run(spark, planted_dir)
    decoded = bpe.decode("token_ids", bpe.read_ranks()).cast("string")
    expected = [
        (n, text or "", True) for n, text in (CLEAN_DOCS | {405: REDACTED}).items()
    ]
    assert_rows(tokens.select("doc_id", decoded, "round_trips"), expected)


def test_empty_input_yields_no_tokens_and_preserves_batch_size_config(spark, tmp_path):
    batch_conf = {
        "spark.sql.parquet.columnarReaderBatchSize": "1000",
        "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
    }
    with session_settings(spark, batch_conf):
        assert corpus_pipeline.run(spark, write_data_dir(tmp_path)).isEmpty()
        assert {key: spark.conf.get(key) for key in batch_conf} == batch_conf
