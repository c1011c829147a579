import pytest

from shelfwright.operators.spans import build_pruning_filter


@pytest.mark.parametrize(
    "key",
    [
        "format_string('T%06d', id)",
        "id + 1000000",
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2024-01-01 00:00:00')",
    ],
)
def test_pruning_filter_is_selective_and_pushed_down_despite_outlier_keys(
    spark, tmp_path, key, capsys
):
    spark.range(50_000).selectExpr("id", f"{key} AS key").write.parquet(
        str(tmp_path / "history")
    )
    history_df = spark.read.parquet(str(tmp_path / "history"))
    batch_df = history_df.filter("id IN (17, 23456) OR id >= 48000")
    pruned_df = history_df.filter(build_pruning_filter(batch_df, "key"))
    assert sorted(row.id for row in pruned_df.collect()) == [
        17,
        23456,
        *range(48_000, 50_000),
    ]
    pruned_df.explain("formatted")
    assert "PushedFilters: [Or(" in capsys.readouterr().out


def test_pruning_filter_keeps_all_non_null_keys_when_string_order_differs(spark):
    batch_df = spark.range(-900, 900).selectExpr("nullif(id * id * id, 8) AS key")
    assert batch_df.filter(build_pruning_filter(batch_df, "key")).count() == 1799
