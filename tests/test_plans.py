"""Physical plans of the jobs: no Python evaluation, no pair-producing joins, pruned scans."""

import re

import pytest

from starmart.plans import jobs, runs
from starmart.plans.jobs_sql import SQL_BY_JOB
from starmart.plans.star import RawSources, StarBuild

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
LAZY_JOBS = sorted(set(SQL_BY_JOB) | {"orders_by_state_approx", "star_constraints"})


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS)
def test_job_plan_stays_in_the_jvm_without_pair_joins(spark, root, job):
    plan = physical_plan(getattr(jobs, job)(spark, f"{root}/sf0.001"))
    for node in FORBIDDEN:
        assert node not in plan, f"{job} plans a {node}"


@pytest.mark.parametrize(
    "history",
    ["run_audit_log", "run_quarantine_log", "run_scan_counts", "late_order_rows", "revenue_by_month_after_runs"],
)
def test_history_plans_have_no_pair_joins(spark, root, history):
    plan = physical_plan(getattr(runs, history)(spark, f"{root}/sf0.001"))
    for node in FORBIDDEN:
        assert node not in plan, f"{history} plans a {node}"


def test_fact_scans_read_only_needed_columns(spark, root):
    plan = physical_plan(jobs.order_item_fact(spark, f"{root}/sf0.001"))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    read = set()
    for s in schemas:
        read |= {f.split(":")[0] for f in s.split(",")}
    assert "order_approved_at" not in read
    assert "order_estimated_delivery_date" not in read
    assert "shipping_limit_date" not in read


def test_a_first_load_shuffles_orders_once_for_the_fact(spark, root):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        build = StarBuild(RawSources(spark, f"{root}/sf0.001"))
        build.tagged("items")
        plan = build.fact()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    # Orders by id; items by their key, then by order id.
    assert plan.count("Exchange hashpartitioning") == 3
