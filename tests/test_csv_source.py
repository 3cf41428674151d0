"""Sources delivered as CSV give what the same sources in Parquet give."""

from pyspark.sql import functions as F

from compare import assert_same_rows, duck, duck_rows, spark_rows
from starmart.plans import jobs_sql, runs
from starmart.sources.raw import ALL_SOURCES, SOURCES, csv_options, landing_order, read_source, source_path, source_profile


def deliver(df, path):
    df.write.options(
        header="true", escape='"', quoteAll="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(path)


def test_csv_round_trip_keeps_raw_values(spark, root, workdir):
    source = f"{root}/odd"
    for name in ("orders", "customers", "reviews"):
        deliver(spark.read.parquet(source_path(source, name)), source_path(workdir, name, "csv"))
        got = read_source(spark, workdir, name, fmt="csv")
        assert_same_rows(spark_rows(got), spark_rows(read_source(spark, source, name)))


def test_star_from_csv_without_landing_columns(spark, root, workdir):
    source = f"{root}/odd"
    for name in ("customers", "products", "sellers", "orders", "items"):
        raw = spark.read.parquet(source_path(source, name)).orderBy("row_seq")
        deliver(raw.select(*SOURCES[name].columns), source_path(workdir, name, "csv"))
    got = runs.full_load_fact(spark, workdir, fmt="csv")
    assert_same_rows(spark_rows(got), duck_rows(duck(source), jobs_sql.ORDER_ITEM_FACT_SQL))


def test_later_files_and_rows_land_later(spark, workdir):
    folder = f"{workdir}/raw_sellers.csv"
    header = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"
    spark.sparkContext._jvm.java.io.File(folder).mkdirs()
    for name, rows in (("2024 a.csv", "s,1,x,SP\ns,2,y,SP\n"), ("2024 b.csv", "s,3,z,SP\n"), ("2023.csv", "s,4,w,SP\n" * 50)):
        with open(f"{folder}/{name}", "w") as f:
            f.write(header + rows)
    rows = read_source(spark, workdir, "sellers", fmt="csv").orderBy("row_seq").collect()
    assert [r.seller_zip_code_prefix for r in rows] == ["4"] * 50 + ["1", "2", "3"]
    assert len({r.row_seq for r in rows}) == len(rows)


def test_one_large_file_is_read_by_several_tasks_in_order(spark, workdir):
    """Sellers made up for the test; the second file has a line break in a value."""
    for name, city in (("plain", "town"), ("broken", '"line\nbreak"')):
        with open(f"{workdir}/{name}.csv", "w") as f:
            f.write("seller_id,seller_zip_code_prefix,seller_city,seller_state\n" + "".join(f's{n},{n},"a ""{n}""",SP\n' for n in range(5000)) + f"last,5000,{city},SP\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        for name, tasks in (("plain", 4), ("broken", 1)):
            df = spark.read.options(**csv_options(spark, f"{workdir}/{name}.csv")).csv(f"{workdir}/{name}.csv")
            assert (df.rdd.getNumPartitions() >= tasks) and (tasks > 1 or df.rdd.getNumPartitions() == 1)
            rows = landing_order(df, df.inputFiles()).orderBy("row_seq").collect()
            assert [int(r.seller_zip_code_prefix) for r in rows] == list(range(5001)) and len({r.row_seq for r in rows}) == 5001
            assert rows[7].seller_city == 'a "7"' and rows[-1].seller_city in ("town", "line\nbreak")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_profile_counts_every_column(spark, root, workdir):
    source = f"{root}/odd"
    con = duck(source)
    want = []
    for name in ALL_SOURCES:
        deliver(spark.read.parquet(source_path(source, name)).select(*SOURCES[name].columns), source_path(workdir, name, "csv"))
        for c in SOURCES[name].columns:
            value = jobs_sql.m(c)
            counts = f"SELECT count(*), count(*) - count({value}), count(DISTINCT {value}) FROM {SOURCES[name].table}"
            want += [(name, c, *r) for r in con.execute(counts).fetchall()]
    assert_same_rows(spark_rows(source_profile(spark, workdir)), want)


def test_profile_of_a_source_without_rows(spark, workdir):
    with open(f"{workdir}/raw_sellers.csv", "w") as f:
        f.write("seller_id,seller_state\n")
    rows = sorted(tuple(r) for r in source_profile(spark, workdir).collect())
    assert rows == [("sellers", "seller_id", 0, 0, 0), ("sellers", "seller_state", 0, 0, 0)]


def test_csv_rows_get_their_landing_order_without_a_shuffle(spark, workdir):
    rows = spark.range(4).select(F.col("id").cast("string").alias("seller_id"), F.lit("SP").alias("seller_state"))
    rows.repartition(2).write.option("header", True).csv(source_path(workdir, "sellers", "csv"))
    read = read_source(spark, workdir, "sellers", fmt="csv")
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and read.select("row_seq").distinct().count() == 4
