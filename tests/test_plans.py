"""Plan shape: projections reach the scan, no Python in the hot path, no corpus sort."""

from quarry.operators import analysis, stats
from quarry.plans import corpus_jobs
from quarry.sources.tables import read_documents


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, data_dir):
    plan = _plan(corpus_jobs.flagship_search(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SortMergeJoin" not in plan


def test_narrow_rows_read_only_needed_columns(spark, data_dir):
    tokens = analysis.analyze_corpus(read_documents(spark, f"{data_dir}/sf0.001"))
    plan = _plan(stats.query_tf(tokens, [("tion", 1)]))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert "BatchEvalPython" not in plan


def test_scan_prunes_columns_for_lengths(spark, data_dir):
    plan = _plan(corpus_jobs.doc_lengths(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
