"""Checks on physical plans: the properties that keep the jobs cheap at scale."""

from revuelens.plans import preparation


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_split_sorts_no_whole_table_in_one_task(spark, small_dir):
    plan = _plan(preparation.review_splits(spark, small_dir))
    assert "rangepartitioning" not in plan.lower() and "broadcast" in plan.lower()


def test_scan_reads_only_needed_columns(spark, small_dir):
    from revuelens.plans import quality
    plan = _plan(quality.approx_distinct_reviewers(spark, small_dir))
    assert "ReadSchema: struct<user_id:string,business_id:string>" in plan
