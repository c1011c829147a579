from collections import Counter
from decimal import Decimal
from importlib import import_module

import pytest

from shelfwright.plans.orders.lookup import order_lookup
from shelfwright.plans.tickets.documents import pick_ticket_documents
from shelfwright.sources.stored import StoredTable
from tests.examples import EXAMPLES, orders, tickets
from tests.support.ahead import run_ahead
from tests.support.rows import write_tables

for area in ("cache", "catalog", "inventory", "orders", "sales", "tickets"):
    import_module(f"tests.examples.{area}")


def plain(value):
    """Normalize rows and lists to tuples, and decimals and floats to floats with nine places."""
    if isinstance(value, list | tuple):
        return tuple(map(plain, value))
    return round(float(value), 9) if isinstance(value, Decimal | float) else value


def stored(spark, path: str) -> Counter:
    return Counter(plain(StoredTable(spark, path).read().collect()))


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> tuple[list, list]:
        job, build_case = EXAMPLES[name]
        input_rows, expected = build_case()
        return job(spark, write_tables(root / name, *input_rows)).collect(), expected

    with run_ahead(request, run_example) as futures:
        yield futures


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_expected_rows(results, name):
    actual, expected = results[(name,)].result()
    assert Counter(plain(actual)) == Counter(plain(expected))


def test_order_lookup_writes_results(spark, add_rows, output_dir):
    input_rows, expected = orders.the_first_paid_order_of_a_number_answers()
    order_lookup(spark, add_rows(*input_rows), output_dir)
    assert stored(spark, f"{output_dir}/order_answers") == Counter(plain(expected))


def test_writes_tickets_and_rejected_files(spark, add_rows, output_dir):
    (valid, invalid), expected = (
        tickets.the_last_header_counts_and_lines_keep_their_order()
    )
    pick_ticket_documents(spark, add_rows(valid, invalid), output_dir)
    assert stored(spark, f"{output_dir}/tickets") == Counter(plain(expected))
    rejected_row = (tickets.OTHER, "BAD_INT", 2, invalid.values["content"])
    assert stored(spark, f"{output_dir}/rejected_files") == {rejected_row: 1}
