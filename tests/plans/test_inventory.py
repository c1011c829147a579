from functools import partial
from pathlib import Path

from shelfwright.plans.inventory.ledger import reservation_compensation
from shelfwright.plans.inventory.report import reservation_report_csv
from shelfwright.sources.stored import VersionedOutput, StoredTable
from tests.support.frames import collect_sorted_tuples
from tests.support.rows import order, product, reservation, stock


def test_csv_report_quotes_commas_writes_nulls_as_empty_and_is_replaced_on_rerun(
    spark, add_rows, output_dir
):
    data_dir = add_rows(
        [
            *product(1, "007", status=1),
            stock(1, 1234.5, None),
            reservation("007", -0.4),
        ],
        [*product(2, "12a", status=1), stock(2, 5), reservation("12a", -1)],
    )
    for _ in range(2):
        reservation_report_csv(spark, data_dir, output_dir)
    report_dir = Path(
        VersionedOutput(spark, f"{output_dir}/reservation_report_csv").current_path()
    )
    assert [
        line
        for file in report_dir.glob("*.csv")
        for line in file.read_text().splitlines()
    ] == [
        "SKU,Quantity,Reserved Quantity,Stock Status,Enabled Status",
        '007,"1,235",0,,1',
    ]


def test_compensation_is_applied_exactly_once_after_interrupted_run(
    spark, add_rows, output_dir, stopper
):
    data_dir = add_rows(
        [order(1, state="complete"), order(2)],
        [reservation("held", -2), reservation("released twice", 1)],
        reservation("still open", -1, number="000000002"),
        # Synthetic metadata with deliberately truncated JSON.
        reservation("illegible", -1, metadata='{"object_increment_id": "0000'),
    )
    run_compensation = partial(reservation_compensation, spark, data_dir, output_dir)
    assert stopper.stops(run_compensation, after_writing=f"{output_dir}/compensations")
    assert collect_sorted_tuples(run_compensation(), "sku", "compensation") == [
        ("held", 2),
        ("released twice", -1),
    ]
    assert run_compensation().isEmpty()

    reservation_ids = collect_sorted_tuples(
        StoredTable(spark, f"{output_dir}/ledger").read(), "reservation_id"
    )
    assert len(reservation_ids) == len(set(reservation_ids)) == 6
    quarantine_df = StoredTable(spark, f"{output_dir}/entries_without_order").read()
    assert collect_sorted_tuples(quarantine_df, "sku") == [("illegible",)]


def test_manifest_at_fixed_path_lists_current_report_files(spark, add_rows, output_dir):
    data_dir = add_rows(product(1, "7", status=1), stock(1, 5), reservation("7", -2))
    for _ in range(2):
        reservation_report_csv(spark, data_dir, output_dir)
    report_root = Path(output_dir, "reservation_report_csv")
    relative_paths = (report_root / "_current.txt").read_text().splitlines()
    lines = [
        line
        for path in relative_paths
        for line in (report_root / path).read_text().splitlines()[1:]
    ]
    assert lines == ["7,5,-2,1,1"]
