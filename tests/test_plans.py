"""Physical plans: no all-pairs joins, no row-at-a-time Python, windows partitioned by location."""

from gridpanel.operators import audit
from gridpanel.plans import grid_jobs, panel_jobs
from gridpanel.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_nearest_merge_has_no_all_pairs_join(spark, sf0001):
    plan = _plan(grid_jobs.merged_panel(spark, sf0001))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_match_rate_never_broadcasts_the_points(spark, sf0001):
    assert "Broadcast" not in _plan(grid_jobs.merged_match_rate(spark, sf0001))
    assert "Broadcast" not in _plan(audit.counts_by_date(grid_jobs.merged_panel(spark, sf0001)))


def test_match_rate_computes_the_panel_once(spark, sf0001):
    # Both the dates and the overall row are read from stored counts, not from the merge.
    assert "SortMergeJoin" not in _plan(grid_jobs.merged_match_rate(spark, sf0001))


def test_features_stay_in_the_jvm_count_copies_first_and_share_one_window(spark, sf0001):
    plan = _plan(panel_jobs.wide_training_table(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Copies are counted with a partial aggregate before their exchange.  The number of exchanges does not depend on
    # the number of features, and the one location window reads the ends of months, never the rows.
    assert plan.count("Exchange hashpartitioning") == _plan(panel_jobs.rain_sum_filled(spark, sf0001)).count("Exchange hashpartitioning")
    assert plan.count("HashAggregate(keys=[date") == 4  # partial and final, on both sides of the join that reuses them
    assert plan.count("Window [") == 1 and "Window [lag(__last" in plan


def test_scans_prune_columns(spark, sf0001):
    plan = _plan(grid_jobs.swath_file_dates(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "values" not in scan and "lats" not in scan
