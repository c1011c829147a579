from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfwright.plans.orders.documents import order_headers
from shelfwright.plans.snapshot.ingest import SnapshotError, shop_tables_ingest
from shelfwright.sources.stored import VersionedOutput
from tests.support.frames import collect_sorted_tuples
from tests.support.rows import order, payment, reservation


def test_key_violations_leave_previous_snapshot_current(spark, add_rows, output_dir):
    shop_tables_ingest(spark, add_rows(order(1), payment(1)), output_dir)
    data_dir = add_rows(order(1), order(2), payment(2), reservation(None, -1))
    with pytest.raises(SnapshotError) as exc_info:
        shop_tables_ingest(spark, data_dir, output_dir)
    assert "sales_order.entity_id repeats 1 value(s), e.g. 1" in str(exc_info.value)
    assert "inventory_reservation.sku is null in 1 row(s)" in str(exc_info.value)
    snapshot_path = VersionedOutput(spark, f"{output_dir}/snapshot").current_path()
    assert collect_sorted_tuples(order_headers(spark, snapshot_path), "id") == [(1,)]


def test_ingest_reports_all_schema_mismatches_before_writing(
    spark, add_rows, output_dir
):
    data_dir = add_rows()
    invalid_table = pa.table({"product_id": [1], "qty": [1.5], "extra": ["x"]})
    pq.write_table(
        invalid_table, f"{data_dir}/cataloginventory_stock_status.parquet/0000.parquet"
    )
    error_pattern = "qty is double.*stock_status is absent.*extra is string"
    with pytest.raises(SnapshotError, match=error_pattern):
        shop_tables_ingest(spark, data_dir, output_dir)
    assert not Path(output_dir).exists()
