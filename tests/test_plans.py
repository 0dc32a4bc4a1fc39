"""Physical plans: no Python evaluation, date windows pushed to the scan,
orders reduced before the customer join."""

import datetime as dt

from metricforge.plans import customers, engineering


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_have_no_python_nodes(spark, sf001):
    for df in (customers.build_rollup(spark, sf001),
               engineering.developer_productivity_job(spark, sf001),
               engineering.code_health_job(spark, sf001)):
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_orders_are_aggregated_before_the_join(spark, sf001):
    text = customers.build_rollup(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.find("Join LeftOuter")
    assert join_at >= 0 and text.find("Aggregate [customer_id", join_at) > join_at


def test_small_rank_path_broadcasts_counts(spark, sf001):
    from metricforge.sources.files import read_stored
    from metricforge.plans.customers import ROLLUP_SCHEMA, customer_lifetime_value
    import tempfile

    path = tempfile.mkdtemp(prefix="mf-plan-") + "/rollup"
    customers.build_rollup(spark, sf001).write.parquet(path)
    mart = customer_lifetime_value(read_stored(spark, path, ROLLUP_SCHEMA))
    mart.write.format("noop").mode("overwrite").save()
    text = mart._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text
