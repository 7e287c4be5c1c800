"""Test each stage of the corpus pipeline, and every corpus query on empty tables."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from sluiceway.cli import main
from sluiceway.llm import queries
from sluiceway.llm.__main__ import COMMANDS
from sluiceway.llm.tables import PIECE_MODEL_FILE, read_table, resolve_tokenizer_path
from sluiceway.session import override_settings
from sluiceway.sources.storage import materialize
from tests.helpers import make_df, to_tuples

QUERIES = [
    queries.pii_report,
    queries.simhash_groups,
    queries.token_file_index,
    queries.sentencepiece_round_trip,
    queries.mixture_rates,
    queries.embedding_groups,
    queries.toxicity_scores,
    queries.token_lengths,
    queries.top_inner_products,
    queries.quality_scores,
    corpus_pipeline.run,
]


def test_each_stage_processes_previous_stage_output(spark, tables_dir, tmp_path):
    data_dir = tables_dir / "sf0.01"
    table = pq.read_table(data_dir / "documents.parquet")
    labels = {
        doc_id: (good, toxic)
        for doc_id, good, toxic in to_tuples(pq.read_table(data_dir / "labels.parquet"))
    }
    clean_text = max(
        (text for doc_id, text, *_ in to_tuples(table) if labels.get(doc_id) == (1, 0)),
        key=len,
    )
    # Synthetic rows: toxic text, a near-duplicate, an email address and null text.
    synthetic_texts = {
        5001: f"{clean_text[:300]} idiot moron loser.",
        5002: f"{clean_text} ",
        5003: "Ask jo@example.org.",
        5004: None,
    }
    synthetic_table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in synthetic_texts.items()],
        table.schema,
    )
    pq.write_table(
        pa.concat_tables([table, synthetic_table, synthetic_table]),
        tmp_path / "documents.parquet",
    )
    (tmp_path / "labels.parquet").symlink_to(data_dir / "labels.parquet")

    docs, stage_outputs = read_table(spark, str(tmp_path), "documents"), []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        stage_outputs.append(to_tuples(docs.select("doc_id", "text")))
    non_toxic, deduplicated, redacted, mixed, decoded = map(dict, stage_outputs)

    assert 5001 not in non_toxic and {5002, 5003, 5004} < non_toxic.keys()
    labelled_clean_ids = [doc_id for doc_id, (_, toxic) in labels.items() if not toxic]
    assert sum(doc_id in non_toxic for doc_id in labelled_clean_ids) > 0.98 * len(
        labelled_clean_ids
    )
    assert (
        5002 not in deduplicated
        and deduplicated.items() < non_toxic.items()
        and len(stage_outputs[1]) == len(set(deduplicated.values()))
    )
    assert redacted.keys() == deduplicated.keys() and redacted[5003] == "Ask [EMAIL]."
    assert all(
        redacted[doc_id] == text
        for doc_id, text in deduplicated.items()
        if not set(text or "") & set("0123456789@")
    )
    assert mixed.items() < redacted.items() and len(stage_outputs[3]) == len(
        mixed
    ) == pytest.approx(0.6 * len(redacted), rel=0.1)
    assert decoded == {doc_id: text or "" for doc_id, text in mixed.items()}
    reference_tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL_FILE).removeprefix("file://")
    )
    assert all(
        ids == reference_tokenizer.encode(text)
        for text, ids in to_tuples(docs.select("text", "ids"))
    )


def count_mixed_docs_by_source(spark, source_sizes: dict[str, int]) -> dict[str, int]:
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    rows = [(doc_id, "ka lo mi", "en", source) for doc_id, source in enumerate(sources)]
    docs = make_df(
        spark, rows, "doc_id bigint, text string, lang string, source string"
    )
    return dict(
        to_tuples(
            corpus_pipeline.mix_sources(spark, docs, "").groupBy("source").count()
        )
    )


def test_mixture_size_is_maximized_under_square_root_weights(spark):
    counts = count_mixed_docs_by_source(spark, {"large": 3600, "small": 2500})
    assert counts == {"large": pytest.approx(3000, rel=0.03), "small": 2500}


def test_tiny_source_does_not_shrink_mixture(spark):
    counts = count_mixed_docs_by_source(spark, {"large": 6400, "stray": 1})
    assert counts == {"large": pytest.approx(3840, rel=0.03), "stray": 1}


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_give_empty_results(spark, standard_dir, tmp_path, query):
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(f"{standard_dir}/{name}").empty_table(), tmp_path / name
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_operator_runs_from_cli(spark, standard_dir, tmp_path):
    with override_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        assert (
            main(
                ["--save", str(tmp_path), "token-lengths", "--data-dir", standard_dir],
                COMMANDS,
            )
            == 0
        )
    assert (
        spark.read.parquet(str(tmp_path)).count()
        == read_table(spark, standard_dir, "documents").count()
    )
