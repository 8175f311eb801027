from pyspark.sql import functions as F

from strata.plans import retail
from strata.sources.tables import SCHEMAS
from strata.streaming.purge import current_version
from tests.conftest import assert_matches_sql


def test_mirror_survives_restart_without_duplicates(spark, sf01, tmp_path):
    raw = retail.read_table(spark, sf01, "retail_txn")
    month = F.date_format("loaded_at", "yyyy")
    years = sorted(r[0] for r in raw.select(month.alias("m")).distinct().collect())
    land = str(tmp_path / "land" / "retail_txn.parquet")
    target, ckpt = str(tmp_path / "mirror"), str(tmp_path / "ckpt")
    raw.filter(month == years[0]).write.mode("append").parquet(land)
    retail.stream_mirror(spark, str(tmp_path / "land"), target, ckpt)
    for y in years[1:]:
        raw.filter(month == y).write.mode("append").parquet(land)
    out = retail.stream_mirror(spark, str(tmp_path / "land"), target, ckpt)   # restart: only new files
    again = retail.stream_mirror(spark, str(tmp_path / "land"), target, ckpt)  # nothing new
    assert again.count() == out.count() == raw.count()
    assert out.select("transactions_id").distinct().count() == raw.count()
    assert out.exceptAll(raw.select(*retail.REQUIRED[:1], "customer_id", "sale_date")).count() == 0


def test_mirror_query_equals_batch_projection(spark, sf01):
    assert_matches_sql(retail.retail_stream_mirror(spark, sf01), sf01, retail.RETAIL_STREAM_MIRROR_SQL)


def test_a_merge_leaves_the_files_of_earlier_batches_alone(spark, odd, tmp_path):
    """So that a batch costs its own size, not that of the table."""
    raw = retail.read_table(spark, odd, "retail_txn")
    retail.incremental_clean(spark, raw, str(tmp_path), period="month", max_batches=4)
    before = set((tmp_path / "table").rglob("*.parquet"))
    retail.incremental_clean(spark, raw, str(tmp_path), period="month", max_batches=4)
    assert before and before < set((tmp_path / "table").rglob("*.parquet"))


def test_replacing_the_only_row_of_a_month_leaves_one_row(spark, tmp_path):
    schema = SCHEMAS["retail_txn"]
    months = [("2022-01-05", "2022-01-06 08:00:00"), ("2022-03-07", "2022-02-01 00:00:00"), ("2022-03-09", "2022-02-28 23:59:59")]
    values = {"transactions_id": 1, "customer_id": 7, "quantiy": 1, "cogs": 2, "total_sale": 5, "gender": "Male",
              "category": "Beauty", "sale_time": "10:00:00"}
    raw = None
    for i, (sold, loaded) in enumerate(months):
        row = {**values, "transactions_id": 2 if i == 2 else 1, "sale_date": sold, "loaded_at": loaded}
        fields = [f.strip().split(" ", 1) for f in schema.split(",")]
        one = spark.range(1).select(*[F.lit(row.get(name)).cast(kind).alias(name) for name, kind in fields])
        raw = one if raw is None else raw.unionByName(one)
    out = retail.incremental_clean(spark, raw, str(tmp_path / "t"), period="month")
    assert sorted((r.transactions_id, str(r.sale_date)) for r in out.collect()) == [(1, "2022-03-07"), (2, "2022-03-09")]


def test_purge_is_idempotent(spark, odd, tmp_path):
    from strata.streaming.purge import publish, read_current

    table = str(tmp_path / "t")
    publish(spark, retail.read_table(spark, odd, "retail_txn"), table)
    assert retail.retention_purge(spark, table) is True
    v = current_version(spark, table)
    assert retail.retention_purge(spark, table) is False
    assert current_version(spark, table) == v
    assert_matches_sql(read_current(spark, table), odd, retail.RETAIL_RETENTION_PURGE_SQL)
