"""Check that operators return one row per input row, even with edge cases and extra columns."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.llm import (
    decontamination,
    jaccard,
    language,
    line_dedup,
    maxent,
    periodic,
    pieces,
    quality,
    queries,
    repeats,
    search,
    secrets,
)
from skyledger.llm.corpus import Workspace
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import make_df, sort_rows, rows

LONG_TEXT = " ".join(f"word{n}" for n in range(150_000))
SHORT_TEXT = LONG_TEXT[:700] + " end"
ROWS = [
    *((n, text, "en", "a") for n, text in enumerate(EDGE_CASE_TEXTS)),
    (-5, LONG_TEXT, None, None),
    (100, SHORT_TEXT, "de", "a"),
    (100, SHORT_TEXT, "de", "a"),
    (101, "one id", "de", "a"),
    (101, "two texts", "de", "a"),
    (None, SHORT_TEXT, "en", "b"),
    (None, None, None, None),
]
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "id variant row found s size key line block count item n_words score start kept".split()
CONFLICTING_COLUMNS += "coded entry n terms runs place length".split()

OPERATORS = {
    "lines": line_dedup.dedup_lines,
    "leaks": lambda docs: decontamination.flag_contaminated(
        docs, docs.where("doc_id = 100").withColumnRenamed("doc_id", "item_id")
    ),
    "tokens": queries.tokenized,
    "groups": jaccard.similarity_groups,
    "quality": lambda docs: quality.evaluate_quality(
        docs, docs.selectExpr("*", "1 AS quality")
    ),
    "scores": lambda docs: maxent.score_texts(docs, maxent.train(docs)),
    "repeats": repeats.remove_repeats,
    "secrets": secrets.scan_secrets,
    "languages": lambda docs: language.identify_languages(
        docs, language.train_language_model(docs)
    ),
    "runs": periodic.find_runs,
    "pieces": lambda docs: pieces.encode_documents(
        docs,
        pieces.load_codec(
            docs.sparkSession, queries.tokenizer_path(queries.PIECE_MODEL_FILE)
        ),
    ),
}


def make_edge_case_corpus(spark, records):
    docs = make_df(
        spark, records, "doc_id bigint, text string, lang string, source string"
    )
    return docs.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS), "1 AS `a.b`"
    )


@pytest.fixture(scope="module")
def results(spark):
    """Run the operators in a thread pool, since each mostly waits on small Spark jobs."""

    def run_operator(name, records):
        return rows(OPERATORS[name](make_edge_case_corpus(spark.newSession(), records)))

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: [pool.submit(run_operator, name, records) for records in (ROWS, [])]
            for name in OPERATORS
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_edge_case_rows_are_preserved_and_duplicates_get_identical_results(
    results, name
):
    result = results[name][0].result()
    assert [row[:1] for row in result] == sort_rows(row[:1] for row in ROWS)
    first, second = (row for row in result if row[0] == 100)
    assert first == pytest.approx(second) if name == "scores" else first == second


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(results, name):
    assert results[name][1].result() == []


def test_search_ranks_duplicate_rows_separately_and_null_ids_last_on_ties(spark):
    docs = make_edge_case_corpus(spark, ROWS)
    query_df = docs.where("doc_id = 100").withColumnRenamed("doc_id", "item_id")
    hits_df = search.search(search.build_index(docs), query_df)
    assert rows(hits_df, "rank", "doc_id") == [(1, 100), (2, 100), (3, None), (4, -5)]


@pytest.mark.parametrize("name", ["lines", "secrets"])
def test_sql_operator_plans_have_no_python_udfs_or_keyless_joins(
    spark, monkeypatch, name
):
    session = spark.newSession()
    step_dfs = []
    original_keep = Workspace.keep

    def record_step(workspace, df, *partition_by):
        step_dfs.append(df)
        return original_keep(workspace, df, *partition_by)

    monkeypatch.setattr(Workspace, "keep", record_step)
    step_dfs.append(OPERATORS[name](make_edge_case_corpus(session, ROWS)))
    plans = [
        str(df._jdf.queryExecution().sparkPlan())
        for df in step_dfs
        if df.sparkSession is session
    ]
    assert len(plans) > 1
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow", " ".join(plans)
    )
