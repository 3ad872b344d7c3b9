"""Command-line jobs: paths in, tables out."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillroll.cli import main
from tillroll.sources.feeds import SALES, table_path


def test_prepare_sales_writes_prepared_and_quarantine(spark, data_root, scratch):
    src = table_path(os.path.join(data_root, "sf0.001"), SALES)
    out, q = os.path.join(scratch, "prepared"), os.path.join(scratch, "quarantine")
    assert main(["prepare-sales", "--input", src, "--output", out, "--quarantine", q]) == 0
    prepared = spark.read.parquet(out)
    rejected = spark.read.parquet(q)
    raw = spark.read.parquet(src)
    assert prepared.count() + rejected.count() == raw.count()


def test_prepare_sales_fails_without_writing_when_nothing_survives(spark, scratch):
    # made-up sales rows that all fail the payment rule
    rows = {
        "TransactionID": [1, 2],
        "SaleDate": ["2024-01-01", "2024-01-02"],
        "CustomerID": [10, 11],
        "ProductID": [20, 21],
        "StoreID": [401, 402],
        "CampaignID": [0.0, 1.0],
        "SaleAmount": ["10.00", "12.50"],
        "DiscountPercent": [5.0, 0.0],
        "PaymentMethod": ["Bitcoin", "WireTransfer"],
    }
    src = os.path.join(scratch, "sales_data.parquet")
    pq.write_table(pa.table(rows), src)
    out = os.path.join(scratch, "prepared")
    with pytest.raises(ValueError):
        main(["prepare-sales", "--input", src, "--output", out])
    assert not os.path.exists(out)


def test_restore_refuses_to_overwrite_its_input(spark, data_root, scratch):
    src = table_path(os.path.join(data_root, "sf0.001"), SALES)
    with pytest.raises(ValueError):
        main(["restore", "--table", "sales_data", "--input", src, "--output", src])
    out = os.path.join(scratch, "restored")
    assert main(["restore", "--table", "sales_data", "--input", src, "--output", out]) == 0
    assert spark.read.parquet(out).columns == [
        "TransactionID", "SaleDate", "CustomerID", "ProductID", "StoreID", "CampaignID", "SaleAmount"
    ]


def test_preparation_removes_its_staging_tables(spark, data_root, scratch):
    from tillroll.staging import checkpoint_dir

    root = checkpoint_dir(spark).replace("file:", "")
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    src = os.path.join(data_root, "sf0.001", "customers_data.parquet")
    assert main(["prepare-customers", "--input", src, "--output", os.path.join(scratch, "c")]) == 0
    after = set(os.listdir(root)) if os.path.isdir(root) else set()
    assert not [p for p in after - before if p.startswith(("stage-", "quantile-brackets-"))]


def test_csv_feeds_prepare_like_parquet(spark, data_root, scratch):
    import pyarrow.csv as pacsv

    src = os.path.join(data_root, "sf0.001", "customers_data.parquet")
    csv_path = os.path.join(scratch, "customers_data.csv")
    pacsv.write_csv(pq.read_table(src), csv_path)
    a, b = os.path.join(scratch, "from_csv"), os.path.join(scratch, "from_parquet")
    assert main(["prepare-customers", "--input", csv_path, "--output", a]) == 0
    assert main(["prepare-customers", "--input", src, "--output", b]) == 0
    def rows(p):
        return sorted(tuple(r) for r in spark.read.parquet(p).collect())

    assert rows(a) == rows(b)


def test_csv_sales_feed_prepares_like_parquet(spark, data_root, scratch):
    import pyarrow.csv as pacsv

    src = os.path.join(data_root, "sf0.001", "sales_data.parquet")
    csv_path = os.path.join(scratch, "sales_data.csv")
    pacsv.write_csv(pq.read_table(src), csv_path)
    a, b = os.path.join(scratch, "from_csv"), os.path.join(scratch, "from_parquet")
    assert main(["prepare-sales", "--input", csv_path, "--output", a]) == 0
    assert main(["prepare-sales", "--input", src, "--output", b]) == 0

    def rows(p):
        return sorted(tuple(r) for r in spark.read.parquet(p).drop("_ord").collect())

    assert rows(a) == rows(b)


@pytest.mark.parametrize("literal_limit", [1000, 1])
def test_multi_file_feed_keeps_file_order(spark, data_root, scratch, monkeypatch, literal_limit):
    from tillroll.plans.customers import prepare_customers_frame
    from tillroll.sources import feeds

    monkeypatch.setattr(feeds, "LITERAL_RANK_FILES", literal_limit)
    src = os.path.join(data_root, "sf0.001", "customers_data.parquet")
    table = pq.read_table(src)
    folder = os.path.join(scratch, "customers_parts")
    os.makedirs(folder)
    step = table.num_rows // 3 + 1
    for i in range(3):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    whole = prepare_customers_frame(feeds.read_feed(spark, src, feeds.CUSTOMERS, snake_case=True))
    parts = prepare_customers_frame(feeds.read_feed(spark, folder, feeds.CUSTOMERS, snake_case=True))
    assert sorted(tuple(r) for r in parts.collect()) == sorted(tuple(r) for r in whole.collect())
