import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, length, lit, raise_error, size

import corpus_pipeline
from tests.llm.corpus import text, with_conflicting_columns
from wayleave.llm.queries import read_table
from wayleave.sources.store import Store

FIRST_DOC_ID = 10**6


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


def run_pipeline_stages(spark, docs_df, folder, tmp_path) -> dict[str, list]:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        previous_df = docs_df
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert name == "packing" or docs_df.dtypes == previous_df.dtypes
        results[name] = docs_df.collect()
    return results


def test_each_stage_removes_only_its_target_documents(spark, folder, tmp_path):
    source_df = read_table(spark, folder, "documents")
    benchmark_text = (
        read_table(spark, folder, "benchmark")
        .orderBy(desc(length("text")))
        .first()
        .text
    )
    toxic_rows = (
        source_df.join(read_table(spark, folder, "labels").where("toxic = 1"), "doc_id")
        .orderBy("doc_id")
        .take(20)
    )
    # The injected documents are synthetic test data.
    injected_docs = {
        "clean": text(1, 200),
        "toxic": " ".join(row.text for row in toxic_rows),
        "copy": text(1, 200),
        "near copy": text(1, 195),
        "quoting": f"{text(2, 200)} {text(1, 60)}",
        "excerpt": text(1, 60),
        "contaminated": f"{text(3, 30)} {benchmark_text.replace(' ', ' - ')}",
        "null": None,
        "empty": "",
        "long": text(4, 100_000),
    }
    rows = [
        (FIRST_DOC_ID + i, doc_text, None, None, None)
        for i, doc_text in enumerate(injected_docs.values())
    ]
    rows += [rows[0], (None, text(5, 50), "en", "src0", 1)]
    docs_df = with_conflicting_columns(
        source_df.union(spark.createDataFrame(rows, source_df.schema))
    )
    results = run_pipeline_stages(spark, docs_df, folder, tmp_path)

    case_by_id = dict(enumerate(injected_docs, FIRST_DOC_ID))
    removed_by_stage = {}
    before = set(injected_docs)
    for stage, output_rows in results.items():
        after = {
            case_by_id[row.doc_id] for row in output_rows if row.doc_id in case_by_id
        }
        removed_by_stage[stage], before = before - after, after
        assert any(row.doc_id is None for row in output_rows)
    assert list(removed_by_stage.values()) == [
        {"toxic"},
        {"copy", "near copy"},
        {"excerpt"},
        {"contaminated"},
        set(),
    ]
    final_docs = {
        case_by_id[row.doc_id]: row
        for row in results["decontamination"]
        if row.doc_id in case_by_id
    }
    assert (
        final_docs["clean"].text == injected_docs["clean"]
        and final_docs["quoting"].text == text(2, 200) + " "
    )
    assert final_docs["quoting"].n_chars == len(final_docs["quoting"].text)
    assert {row.doc_id for row in results["packing"]} == {
        row.doc_id for row in results["decontamination"]
    }


def test_empty_input_returns_no_rows(spark, folder, tmp_path):
    assert not any(
        run_pipeline_stages(
            spark, read_table(spark, folder, "documents").limit(0), folder, tmp_path
        ).values()
    )


def test_pipeline_packs_most_documents(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    packed_count = (
        corpus_pipeline.run(spark, folder).select("doc_id").distinct().count()
    )
    assert 0.6 < packed_count / read_table(spark, folder, "documents").count() < 0.95


def test_failed_run_resumes_and_writes_token_ids(
    spark, data_dir, tmp_path, monkeypatch, capsys
):
    folder = str(data_dir / "sf0.001")
    output_dir = str(tmp_path / "corpus")
    stages = corpus_pipeline.STAGES

    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.withColumn("text", raise_error(lit("stopped")).cast("string"))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [stages[0], (stages[1][0], failing_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main([folder, output_dir])
    assert list(Store(spark, output_dir).snapshot().tables) == ["toxicity"]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(stages[0][0], failing_stage), *stages[1:]]
    )
    corpus_pipeline.main([folder, output_dir])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        *dict(stages),
        "sequences",
    ]
    store = Store(spark, output_dir)
    token_count = store.read("sequences").agg(F.sum(size("token_ids"))).first()[0]
    assert token_count == store.read("packing").agg(F.sum("n_tokens")).first()[0] > 0
    with pytest.raises(ValueError, match="prepared from"):
        corpus_pipeline.prepare_corpus(spark, str(data_dir / "sf0.01"), output_dir)
