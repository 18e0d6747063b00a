"""Physical plan checks: no row-at-a-time Python, no cartesian products, pushed filters."""

import os

from editsurge.plans import history, live, training_set


def _plan(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_feature_plan_has_no_python_or_cartesian(spark):
    plan = _plan(training_set.training_features(spark, _folder()))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_live_plan_has_no_python_or_cartesian(spark):
    plan = _plan(live.live_revisions(spark, _folder()))
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(history.hourly_global_activity(spark, _folder()))
    for pushed in ("EqualTo(event_entity,revision)", "EqualTo(page_namespace,0)",
                   "GreaterThanOrEqual(event_timestamp", "LessThanOrEqual(event_timestamp"):
        assert pushed in plan
    assert "SortAggregate" not in plan
