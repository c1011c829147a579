from datetime import datetime, timedelta

import pytest

from shelfwright import cli
from shelfwright.jobs import all_jobs
from shelfwright.sources.stored import StoredTable
from tests.support.comparison import collect_as_map
from tests.support.frames import create_df, collect_sorted_tuples
from tests.support.rows import NOW, delivery, item, message


def test_every_job_has_a_help_page(capsys):
    parser = cli.build_parser()
    for name in all_jobs():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0
    assert "--files-per-batch" in capsys.readouterr().out


def test_options_are_passed_to_job(spark, add_rows, output_dir):
    data_dir = add_rows(
        delivery(message(Sku="fresh"), NOW - timedelta(minutes=29)),
        delivery(message(Sku="stale"), NOW - timedelta(minutes=30)),
    )
    options = [
        "--as-of",
        "2024-07-01T02:00+02:00",
        "--lifetime",
        "30m",
        "--result",
        output_dir,
    ]
    cli.main(["cache_live", data_dir, *options])
    expiry_by_sku = collect_as_map(spark.read.parquet(output_dir), "sku", "expires_at")
    assert expiry_by_sku == {"fresh": NOW + timedelta(minutes=1)}


def test_stream_processes_available_data_and_prints_result(
    spark, add_rows, output_dir, capsys
):
    data_dir = add_rows(item(1, "sold-sku"))
    cli.main(["recent_products_stream", data_dir, "--output-dir", output_dir])
    assert "sold-sku" in capsys.readouterr().out


def test_reads_and_compacts_table_without_specifying_key(spark, output_dir, capsys):
    table = StoredTable(spark, output_dir, key=["key"])
    for value in ("old value", "new value"):
        table.upsert(create_df(spark, [(1, value)], "key value"))
    cli.main(["table_rows", output_dir])
    stdout = capsys.readouterr().out
    assert "new value" in stdout and "old value" not in stdout
    cli.main(["compact_table", output_dir])
    assert capsys.readouterr().out.count("false") == 2
    assert collect_sorted_tuples(spark.read.parquet(table.current_path())) == [
        (1, "new value")
    ]


def test_parses_list_options_and_defaults_as_of_to_now():
    parser = cli.build_parser()
    assert parser.parse_args(
        ["warehouse_pick_list", "in", "--hours", "6", "18"]
    ).hours == [6, 18]
    assert parser.parse_args(["cache_live", "in"]).as_of > datetime.now() - timedelta(
        days=2
    )


@pytest.mark.parametrize(
    "arguments",
    [["order_documents", "in"], ["cache_live", "in", "--lifetime", "soon"], ["other"]],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 2
