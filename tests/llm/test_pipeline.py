import pytest
from pyspark.sql.functions import count, expr, lit

import corpus_pipeline
from feedwright.llm import jobs
from feedwright.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_key
from tests.support import make_df

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def steps(spark, corpus):
    """Return the input (with edge-case rows and conflicting column names) and each stage's output, keyed by name."""
    clean_df = (
        corpus.documents()
        .join(corpus.labels(), "doc_id")
        .filter("quality = 1 AND toxic = 0 AND lang = 'en'")
    )
    long_text = " ".join(
        row.text for row in clean_df.orderBy("doc_id").limit(40).collect()
    )
    edge_cases = [
        (10**6 + n, text, None, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, long_text, long_text + " more"])
    ]
    documents_df = corpus.documents().union(
        make_df(
            spark,
            CORPUS_SCHEMA,
            [*edge_cases, edge_cases[-2], (None, long_text[:900], "en", "src0", 900)],
        )
    )
    results = {
        "input": documents_df.withColumns(
            {name: lit("kept") for name in ("score", "topic", "selected", "document")}
        )
    }
    documents_df = results["input"]
    for name, stage in corpus_pipeline.STAGES:
        documents_df = results[name] = materialize(
            stage(spark, documents_df, corpus.folder), name
        )
    return results


def test_each_filter_returns_proper_subset_of_input(steps):
    stage_dfs = list(steps.values())[:-1]
    for input_df, output_df in zip(stage_dfs, stage_dfs[1:]):
        assert output_df.dtypes == input_df.dtypes
        assert (
            0 < output_df.count() < input_df.count()
            and output_df.exceptAll(input_df).isEmpty()
        )


@pytest.mark.parametrize(
    "before, after, wanted",
    [("input", "quality", "quality = 1"), ("quality", "toxicity", "toxic = 0")],
)
def test_classifiers_keep_clean_documents_and_drop_the_others(
    corpus, steps, before, after, wanted
):
    retained_df = steps[after].select("doc_id", lit(1).alias("kept"))
    labelled_df = (
        steps[before]
        .join(corpus.labels(), "doc_id")
        .join(retained_df, "doc_id", "left")
    )
    retention_rates = dict(
        labelled_df.groupBy(expr(wanted)).agg(count("kept") / count("*")).collect()
    )
    assert retention_rates[True] > 0.96 and retention_rates[False] < 0.2


def test_removes_exact_and_near_duplicates(steps):
    deduplicated_df = steps["near_duplicates"]
    assert deduplicated_df.count() == deduplicated_df.select("text").distinct().count()
    assert [
        row.doc_id for row in deduplicated_df.filter("length(text) > 50000").collect()
    ] == [10**6 + len(EDGE_CASE_TEXTS)]


def test_all_mixed_documents_are_encoded(steps):
    tokenizer = jobs.load_production_codec().tokenizer
    mixed = collect_by_key(steps["mixing"])
    encoded = collect_by_key(steps["tokens"])
    assert encoded.keys() == mixed.keys()
    assert all(
        encoded[key].ids == tokenizer.encode(row.text).ids for key, row in mixed.items()
    )


def test_empty_corpus_produces_no_tokens(spark, corpus, tmp_path):
    corpus.documents().limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    corpus.labels().limit(0).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
