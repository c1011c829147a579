"""License scanner tests. Notices are based on public licenses, with fictional copyright holders."""

import pytest

from shelfwright.llm.licenses import scan_licenses
from tests.llm.corpus import to_multiset, table, with_conflicting_columns

MIT = """/* Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Permission is hereby granted, free of charge, to any person
 * obtaining a copy of this software, subject to the following conditions:
 *
 * The above copyright notice and this permission notice shall be
 * included in all copies or substantial portions of the Software. */"""
BSD_PREAMBLE = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
# 1. Redistributions of source code must retain the above copyright notice.
"""
BSD_BINARY_CLAUSE = (
    "# 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = """# 3. Neither the name of Example Ltd. nor the names of its contributors may be used
# to endorse or promote products derived from this software without prior written permission.
"""
BSD_DISCLAIMER = (
    '# IT IS PROVIDED "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'
)
LGPL_NOTICE = """This library is free software; you can redistribute it and/or modify it under the terms of
the GNU Lesser General Public License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""
ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"

CASES = [
    (MIT, ["MIT"], "permissive"),
    (BSD_PREAMBLE + BSD_BINARY_CLAUSE + BSD_DISCLAIMER, ["BSD-2-Clause"], "permissive"),
    (
        BSD_PREAMBLE + BSD_BINARY_CLAUSE + BSD_ENDORSEMENT_CLAUSE + BSD_DISCLAIMER,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD_BINARY_CLAUSE + BSD_PREAMBLE + BSD_DISCLAIMER, [], "unknown"),
    (
        BSD_PREAMBLE
        + BSD_BINARY_CLAUSE
        + "Use at sea is not permitted.\n"
        + BSD_DISCLAIMER,
        [],
        "unknown",
    ),
    (LGPL_NOTICE, ["LGPL-2.1-or-later"], "copyleft"),
    (
        "Licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    ("Released under GPLv2 or later", ["GPL-2.0-or-later"], "copyleft"),
    (
        "Subject to the terms of the Mozilla Public Licence, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "no stop\nLicensed under the Apache License, Version 2.0.\non",
        ["Apache-2.0"],
        "permissive",
    ),
    ("Licensed under CC BY 4.0.", ["CC-BY-4.0"], "permissive"),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    ("Available under CC0.", ["CC0-1.0"], "public_domain"),
    (
        "Released under the MIT License\nAll rights\nreserved",
        ["MIT", ALL_RIGHTS_RESERVED_ID],
        "restricted",
    ),
    (
        "#!/bin/sh\n# SPDX-License-Identifier: MIT\necho this or isc",
        ["MIT"],
        "permissive",
    ),
    (
        "/* SPDX-License-Identifier: GPL-2.0-or-later */",
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: LGPL-2.1-only\nneeds 3 or later",
        ["LGPL-2.1-only"],
        "copyleft",
    ),
    (
        "SPDX-License-Identifier: (MPL-2.0 OR ISC) AND MIT",
        ["MPL-2.0", "ISC", "MIT"],
        "copyleft",
    ),
    ("SPDX-License-Identifier: MIT-0 OR Zlib", ["MIT-0", "Zlib"], "permissive"),
    ("SPDX-License-Identifier: CC-BY-NC-SA-4.0", ["CC-BY-NC-SA-4.0"], "restricted"),
    (
        "SPDX-License-Identifier: GPL-2.0+ WITH own-note",
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    ("SPDX-License-Identifier: Unlicense", ["Unlicense"], "public_domain"),
    ("SPDX-License-Identifier: LicenseRef-Own", [], "unknown"),
    ("SPDX-License-Identifier: x or " * 20_000, [], "unknown"),
    ("SPDX-License-Identifier: ISC " + "x" * 50_000, ["ISC"], "permissive"),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("Licensed under the Apache License, Version 2.1.", [], "unknown"),
    ("She studied at MIT. The table is reserved.", [], "none"),
    (
        "Some words. " * 100_000 + "ALL RIGHTS RESERVED. " * 2,
        [ALL_RIGHTS_RESERVED_ID],
        "restricted",
    ),
    ("permission" + " \n" * 100_000 + "x" * 500_000, [], "unknown"),
    ("", [], "none"),
    (None, [], "none"),
]


@pytest.fixture(scope="module")
def scanned(spark):
    documents_df = table(
        spark, [(doc_id, case[0]) for doc_id, case in enumerate(CASES)]
    )
    return {
        row.doc_id: row for row in scan_licenses(documents_df).drop("text").collect()
    }


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licenses_and_category(scanned, number):
    assert (scanned[number].licenses, scanned[number].license_category) == CASES[
        number
    ][1:]


def test_reports_matched_license_sentences(scanned):
    expected = ["Copyright", "AllRightsReserved", "MitGrant", "MitKeepNotice"]
    assert scanned[0].license_sentences == expected


def test_handles_duplicates_null_ids_extra_columns_and_empty_input(spark):
    documents_df = with_conflicting_columns(
        table(spark, [(None, MIT)] * 2), "licenses name at"
    )
    result_df = scan_licenses(documents_df).selectExpr(
        "doc_id", "licenses[0]", "name", "at"
    )
    assert to_multiset(result_df) == {(None, "MIT", "mine", "mine"): 2}
    assert scan_licenses(table(spark, [])).collect() == []
