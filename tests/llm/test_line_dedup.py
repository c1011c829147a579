from pyspark.sql.functions import col

from shelfwright.llm.line_dedup import drop_boilerplate, extract_host
from tests.llm.corpus import to_multiset, table, with_conflicting_columns

PAGES_SCHEMA = "source string, text string"


def run_line_dedup(pages_df, **thresholds):
    result_df = drop_boilerplate(pages_df, col("source"), **thresholds)
    return to_multiset(result_df.select("source", "text", "n_lines", "n_dropped"))


def test_drops_line_only_when_host_page_ratio_exceeds_threshold(spark):
    rows = [
        ("a", "menu\nhalf\nfirst\n\nmenu"),
        ("a", " menu\r\nhalf\n"),
        ("a", "menu"),
        ("a", "own\nown\nown\n"),
        *[("b", "menu\nb")] * 2,
        *[("b", None)] * 2,
        ("c", "alone"),
        *[(None, "menu"), ("d", "")] * 3,
    ]
    assert run_line_dedup(
        table(spark, rows, PAGES_SCHEMA), max_ratio=0.5, min_pages=2
    ) == to_multiset(
        [
            ("a", "half\nfirst\n", 5, 2),
            ("a", "half\n", 3, 1),
            ("a", "", 1, 1),
            ("a", "own\nown\nown\n", 4, 0),
            *[("b", "menu\nb", 2, 0)] * 2,
            *[("b", None, 0, 0)] * 2,
            ("c", "alone", 1, 0),
            *[(None, "menu", 1, 0), ("d", "", 1, 0)] * 3,
        ]
    )


def test_drops_boilerplate_from_very_long_pages(spark):
    template = "\n".join(f"line {i}" for i in range(40_000))
    pages_df = table(
        spark, [("a", f"{template}\nown {i}") for i in range(2)], PAGES_SCHEMA
    )
    assert run_line_dedup(pages_df, min_pages=2) == to_multiset(
        ("a", f"own {i}", 40_001, 40_000) for i in range(2)
    )


def test_groups_by_url_host_and_preserves_extra_columns(spark):
    urls = ["https://WWW.Example.org/a", "http://example.org:80/b?c", "not a url", None]
    pages_df = table(spark, [(url, "nav") for url in urls], "url string, text string")
    pages_df = with_conflicting_columns(pages_df, "site known lines kept host")
    result_df = drop_boilerplate(pages_df, extract_host("url"), min_pages=2).select(
        pages_df.columns
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, *["mine"] * 5) for row in zip(urls, ["", "", "nav", "nav"])
    )


def test_empty_input_returns_no_rows(spark):
    assert not run_line_dedup(table(spark, [], PAGES_SCHEMA))
