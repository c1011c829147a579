from datetime import date, datetime, timedelta
from functools import partial

from shelfwright.plans.tickets.audits import (
    pick_ticket_address_mismatches,
    pick_ticket_order_reconciliation,
    pick_ticket_quoted_comma_repair,
)
from shelfwright.plans.tickets.documents import pick_ticket_documents, pick_ticket_lines
from shelfwright.plans.tickets.feed import export_feed_gaps, pick_ticket_file_actions
from shelfwright.plans.tickets.handover import (
    order_to_warehouse_latency,
    orders_awaiting_warehouse,
    pick_ticket_double_acceptances,
    pick_ticket_retry_list,
)
from shelfwright.plans.tickets.records import pick_ticket_records
from shelfwright.plans.tickets.register import pick_ticket_resend_changes
from shelfwright.plans.tickets.runs import pick_ticket_run_summary, warehouse_pick_list
from shelfwright.plans.tickets.upload import pick_ticket_submissions
from tests.examples import HOME_ADDRESS, TICK, ago, example
from tests.support.rows import (
    TWO_HOURS_AGO,
    NOW,
    address,
    call,
    export_file,
    item,
    order,
    product,
)
from tests.support.rows import detail_record as detail
from tests.support.rows import header_record as header

FILE, OTHER = "PT_WSI_1", "PT_WSI_2"
NINE = datetime(2024, 6, 30, 9)
ELEVEN = datetime(2024, 6, 30, 11)
ORDERED_ON = date(2024, 6, 3)
warehouse_response = partial(call, "picktickets", file_name=FILE)


def make_ticket_file(*records: str, name: str = FILE, at: datetime = TWO_HOURS_AGO):
    return export_file(name, "\n".join(records), at)


INTERLEAVED_FILES = [
    make_ticket_file(
        detail("T1", "b", " +2", line="9"),
        header("T1", "superseded"),
        detail("T2", "c"),
        header("T1", "N", method="AIR"),
        detail("T1", "a"),
        "PTX,,",
    ),
    make_ticket_file(header("T1"), detail("T1", units="1.5"), name=OTHER),
]


@example(pick_ticket_documents)
def the_last_header_counts_and_lines_keep_their_order():
    return INTERLEAVED_FILES, [
        (
            FILE,
            "T1",
            "N",
            ORDERED_ON,
            HOME_ADDRESS,
            HOME_ADDRESS,
            "AIR",
            1,
            1,
            [(9, "b", 2), (1, "a", 1)],
        ),
        (FILE, "T2", None, None, None, None, None, 0, 1, [(1, "c", 1)]),
        (FILE, "", None, None, None, None, None, 0, 1, []),
    ]


@example(pick_ticket_lines)
def a_line_gets_a_header_that_follows_it():
    return INTERLEAVED_FILES, [
        (FILE, 1, "T1", "N", ORDERED_ON, "AIR", 9, "b", 2),
        (FILE, 3, "T2", None, None, None, 1, "c", 1),
        (FILE, 5, "T1", "N", ORDERED_ON, "AIR", 1, "a", 1),
    ]


@example(pick_ticket_submissions)
def status_299_is_a_success_and_300_is_not():
    return [
        INTERLEAVED_FILES,
        [
            warehouse_response("T1", status_code=code, reason="Why")
            for code in (500, 299)
        ],
        warehouse_response("T2", status_code=300, reason="Moved"),
    ], [
        (FILE, "T1", "N", 2, 3, "created", None),
        (FILE, "T2", None, 1, 1, "failed", "Moved"),
        (FILE, "", None, 0, 0, "pending", None),
    ]


@example(pick_ticket_records)
def blank_inner_lines_and_empty_fields_stay():
    return [
        export_file(FILE, '　\nA,"b,c",\r\n\r\nD\r\n '),
        export_file(OTHER, None),
    ], [
        (FILE, 1, "A", 'c"', ["A", '"b', 'c"', ""]),
        (FILE, 2, "", None, [""]),
        (FILE, 3, "D", None, ["D"]),
    ]


@example(pick_ticket_quoted_comma_repair)
def a_quoted_comma_shifts_the_fields_after_it():
    address_fields = ("Ana Test", "1 Elm St, Apt 2", *HOME_ADDRESS[2:])
    return [make_ticket_file(header("T1"), header("T2", street=address_fields[1]))], [
        (FILE, 2, "T2", 2, "", "GND", address_fields, address_fields)
    ]


@example(pick_ticket_address_mismatches)
def spacing_and_case_do_not_matter_but_accents_do():
    return [
        make_ticket_file(
            *[header(f"T{order_id}", f"{order_id:09d}") for order_id in (1, 2, 3)]
        ),
        [order(1), order(2), order(3), address(1, street=' 1\n"ELM"  st')],
        address(2, city="Téstville", postcode=None),
    ], [(FILE, "T2", 2, ["city", "zip"])]


@example(pick_ticket_order_reconciliation)
def only_the_current_version_counts():
    return [
        make_ticket_file(header("T1"), detail("T1", "old")),
        make_ticket_file(
            header("T1"), detail("T1", "a", "3"), detail("T1", "c"), name=OTHER
        ),
        make_ticket_file(
            header("T2", "nobody"),
            detail("T2", "a"),
            detail("T3", "a"),
            name="PT_WSI_3",
        ),
        [order(1), item(1, "a", 2.5), item(1, "b", 0.5), item(1, "b", 0.5)],
    ], [
        ("000000001", "b", 2, 0, "SHORT"),
        ("000000001", "c", 0, 1, "EXCESS"),
        ("nobody", "a", 0, 1, "UNKNOWN_ORDER"),
    ]


@example(pick_ticket_resend_changes)
def the_first_version_is_compared_with_the_latest():
    return [
        make_ticket_file(
            detail("T1", "same"),
            detail("T1", "gone"),
            detail("T2"),
            name=OTHER,
            at=NINE,
        ),
        make_ticket_file(detail("T1", "between"), name="PT_WSI_3", at=ELEVEN),
        make_ticket_file(
            detail("T1", "same"), detail("T1", "new", "2"), detail("T1", "new")
        ),
    ], [("T1", OTHER, FILE, "gone", 1, 0), ("T1", OTHER, FILE, "new", 0, 3)]


@example(export_feed_gaps)
def exactly_three_hours_are_no_gap():
    return [
        [
            export_file(FILE, "", ago(hours=6)),
            export_file("PT_NO_UPDATE", "", ago(hours=3)),
        ],
        [export_file("pt_wsi", ""), export_file("PT_WSI", None, is_dir=True)],
        export_file(OTHER, "", NOW + TICK),
    ], [(ago(hours=3), NOW + TICK, 10_800)]


@example(pick_ticket_file_actions)
def a_name_with_both_tags_is_archived():
    name_with_both_tags = "_PT_NO_UPDATE.PT_WSI"
    return [
        [
            export_file(name, "")
            for name in (name_with_both_tags, ".PT_NO_UPDATE", "PTxWSI")
        ],
        export_file(FILE, None, is_dir=True),
    ], [
        (name_with_both_tags, "archive", f"PT_archive/{name_with_both_tags}"),
        (".PT_NO_UPDATE", "delete", None),
        ("PTxWSI", "ignore", None),
        (FILE, "ignore", None),
    ]


@example(pick_ticket_run_summary)
def a_file_of_nine_sharp_belongs_to_that_run():
    return [
        [
            make_ticket_file(detail("T1"), detail("T2"), detail("T1"), at=NINE),
            make_ticket_file(name=OTHER, at=NINE),
        ],
        export_file("PT_NO_UPDATE", "", NINE + TICK),
        export_file("notes", "", datetime(2024, 6, 29, 21) + TICK),
    ], [(NINE, 2, 0, 1, 1, 2), (ELEVEN, 0, 1, 0, 0, 0)]


@example(warehouse_pick_list)
def a_ticket_counts_once_in_each_run():
    return [
        [
            *product(1, "a", name="Tent", upc="1"),
            make_ticket_file(detail("T1", "a", "50"), at=NINE),
        ],
        make_ticket_file(
            detail("T1", "a"),
            detail("T1", "a", "2"),
            detail("T2", "a"),
            name=OTHER,
            at=NINE,
        ),
        make_ticket_file(detail("T1", "unknown"), name="PT_WSI_3", at=NINE + TICK),
    ], [(NINE, "a", 4, 2, "Tent", "1"), (ELEVEN, "unknown", 1, 1, None, None)]


@example(order_to_warehouse_latency)
def quantiles_are_not_interpolated():
    latencies = {"1": -0.5, "2": 10.9, "3": 20, "4": 90}
    return [
        make_ticket_file(*[header(number, number) for number in latencies]),
        [order(int(number), increment_id=number) for number in latencies],
        [
            warehouse_response(n, TWO_HOURS_AGO + timedelta(seconds=s), status_code=200)
            for n, s in latencies.items()
        ],
        [
            warehouse_response("2", NOW, status_code=201),
            warehouse_response("4", TWO_HOURS_AGO, status_code=199),
        ],
    ], [(date(2024, 6, 30), 4, 10, 90, 90)]


@example(orders_awaiting_warehouse)
def an_order_is_overdue_after_exactly_24_hours():
    times = {
        1: ago(days=1),
        2: ago(days=2) + TICK,
        3: ago(days=1) + TICK,
        4: ago(days=9),
    }
    return [
        [
            order(order_id, increment_id=str(order_id), created_at=ts)
            for order_id, ts in times.items()
        ],
        [item(order_id, "a") for order_id in times],
        make_ticket_file(header("T2", "2"), header("T4", "4")),
        [
            warehouse_response("T2", status_code=300),
            warehouse_response("T4", status_code=200, file_name="another"),
        ],
    ], [(1, "1", "NO_TICKET", 24), (2, "2", "NOT_ACCEPTED", 47)]


@example(pick_ticket_double_acceptances)
def copies_of_an_answer_are_one_acceptance():
    return [
        [
            warehouse_response("T1", status_code=200),
            warehouse_response("T1", NOW, status_code=299, file_name=OTHER),
        ],
        [
            warehouse_response("T2", status_code=200),
            warehouse_response("T2", status_code=409),
        ]
        * 2,
    ], [("T1", 2, 2, TWO_HOURS_AGO, NOW)]


@example(pick_ticket_retry_list)
def a_timeout_is_the_latest_failure():
    return [
        [
            warehouse_response("T1", status_code=500, reason="Busy"),
            warehouse_response("T1", NOW, file_name=OTHER),
        ]
        * 2,
        [
            warehouse_response("T2", status_code=200),
            warehouse_response("T2", NOW, status_code=409),
        ],
    ], [("T1", 2, TWO_HOURS_AGO, NOW, OTHER, None, None)]
