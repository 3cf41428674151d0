"""Every job with a SQL statement of its result matches DuckDB on that SQL."""

import pytest

from compare import assert_same_rows, duck, duck_rows, spark_rows
from starmart.plans import jobs, jobs_sql, runs
from starmart.plans.jobs_sql import SQL_BY_JOB


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", sorted(SQL_BY_JOB))
def test_job_matches_sql(spark, root, dataset, job):
    source_dir = f"{root}/{dataset}"
    df = getattr(jobs, job)(spark, source_dir)
    want = duck_rows(duck(source_dir), SQL_BY_JOB[job])
    got = spark_rows(df)
    assert_same_rows(got, want)


RUN_SQL = {
    "full_load_fact": jobs_sql.ORDER_ITEM_FACT_SQL,
    "full_load_quarantine": jobs_sql.QUARANTINED_ROWS_SQL,
    "stored_customer_dimension": jobs_sql.CUSTOMER_DIMENSION_SQL,
    "stored_product_dimension": jobs_sql.PRODUCT_DIMENSION_SQL,
    "stored_seller_dimension": jobs_sql.SELLER_DIMENSION_SQL,
    "stored_date_dimension": jobs_sql.DATE_DIMENSION_SQL,
    "restarted_load_fact": jobs_sql.ORDER_ITEM_FACT_SQL,
    "upserted_customers": jobs_sql.CUSTOMER_DIMENSION_SQL,
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", sorted(RUN_SQL))
def test_run_matches_sql(spark, root, dataset, job):
    source_dir = f"{root}/{dataset}"
    df = getattr(runs, job)(spark, source_dir)
    assert_same_rows(spark_rows(df), duck_rows(duck(source_dir), RUN_SQL[job]))
