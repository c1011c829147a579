"""Boilerplate removal: drop lines that appear on too large a fraction of a host's pages.

Only built-in Spark expressions are used. Counting shuffles just the line hashes, after map-side
partial aggregation, so neither a very large host nor a very frequent line causes task skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    get,
    lit,
    log2,
    lower,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
    zeroifnull,
)

from shelfwright.llm.frames import unique_column_name
from shelfwright.operators.joins import lookup
from shelfwright.runtime.scratch import checkpoint_to_parquet

MAX_RATIO = 0.05
MIN_PAGES = 5

# Equivalent DuckDB query over the `documents` table, using `source` as the host.
BOILERPLATE_FREE_TEXTS_SQL = f"""
WITH lines AS (
    SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS number
    FROM documents
), keyed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines
), boilerplate AS (
    SELECT source, content, true AS dropped
    FROM keyed JOIN (SELECT source, count(*) AS total FROM documents GROUP BY source) USING (source)
    WHERE content <> ''
    GROUP BY source, content, total
    HAVING count(DISTINCT doc_id) >= {MIN_PAGES} AND count(DISTINCT doc_id) / total > {MAX_RATIO}
)
SELECT doc_id, source,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (dropped IS NULL), '') AS text,
       count(*) AS n_lines, count(dropped) AS n_dropped
FROM keyed LEFT JOIN boilerplate USING (source, content)
GROUP BY doc_id, source
"""


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without `www.`, or null if it is missing or unparseable."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def find_boilerplate_lines(
    pages: DataFrame,
    host: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return the `pages` count and host `total` per `host` and boilerplate `line` (64-bit hash)."""
    pages = pages.select(host.alias("host"), "text").filter(col("host").isNotNull())
    line_hashes = array_distinct(transform(split("text", "\n"), _hash_line))
    lines = pages.select("host", explode_outer(line_hashes).alias("line")).dropna(
        subset="line"
    )
    line_counts = lines.groupBy("host", "line").agg(count("*").alias("pages"))
    host_totals = pages.groupBy("host").agg(count("*").alias("total"))
    line_stats = lookup(
        line_counts.filter(col("pages") >= min_pages), host_totals, "host", "inner"
    )
    return line_stats.filter(col("pages") / col("total") > max_ratio)


def drop_boilerplate(
    pages: DataFrame,
    host: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove boilerplate lines from `text` and add `n_lines` and `n_dropped` columns.

    A line is boilerplate if it appears on more than `max_ratio` of its host's pages and on at least
    `min_pages`, which stops small sites from losing all their content. Lines are split on line feeds
    and compared after trimming spaces, tabs and carriage returns. Blank lines are always kept.

    Every row counts as a page, including duplicates. Other columns are preserved, unless an output
    column overwrites them. A null text stays null and has zero lines. The text of a page with a
    null host is left unchanged.
    """
    host_col, hashes_col, lines_col, retained_col = (
        unique_column_name(pages, name) for name in ("site", "known", "lines", "kept")
    )
    # The size of a host's hash array is bounded by its mean lines per page divided by `max_ratio`.
    boilerplate = find_boilerplate_lines(pages, host, max_ratio, min_pages).groupBy(
        "host"
    )
    boilerplate = checkpoint_to_parquet(
        boilerplate.agg(sort_array(collect_list("line"))).toDF(host_col, hashes_col)
    )
    joined_df = lookup(pages.withColumn(host_col, host), boilerplate, host_col)
    joined_df = joined_df.withColumn(lines_col, split("text", "\n"))
    joined_df = joined_df.withColumn(
        retained_col,
        F.filter(
            lines_col, lambda line: ~_sorted_contains(col(hashes_col), _hash_line(line))
        ),
    )
    output_columns = {
        "text": array_join(retained_col, "\n"),
        "n_lines": zeroifnull(array_size(lines_col)).cast("long"),
        "n_dropped": zeroifnull(array_size(lines_col) - array_size(retained_col)).cast(
            "long"
        ),
    }
    return joined_df.withColumns(output_columns).drop(
        host_col, hashes_col, lines_col, retained_col
    )


def _hash_line(line: Column) -> Column:
    content = btrim(line, lit(" \t\r"))
    return when(content != "", xxhash64(content))


def _sorted_contains(values: Column, target: Column) -> Column:
    """Test membership by binary search, avoiding quadratic cost for long pages and large arrays."""

    def search_step(state: Column, bit: Column) -> Column:
        probe_index = state["at"] + F.pow(2, bit).cast("int")
        index = when(
            get(values, probe_index) <= state["wanted"], probe_index
        ).otherwise(state["at"])
        return struct(index.alias("at"), state["wanted"].alias("wanted"))

    bits = sequence(log2(array_size(values) + 1).cast("int"), lit(0), lit(-1))
    initial_state = struct(lit(0).alias("at"), target.alias("wanted"))
    found = aggregate(
        bits,
        initial_state,
        search_step,
        lambda state: get(values, state["at"]) == state["wanted"],
    )
    return coalesce(found, lit(False))
