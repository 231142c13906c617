"""Reading CSV files: typed columns by position, bad lines kept with their text."""

from __future__ import annotations

import datetime
import decimal
import os
import tempfile

from giftgrid.sources.csv_files import accepted_rows, read_csv_files, rejected_rows

# Made-up deliveries for the test: two files with headers, a quoted name with
# a comma, padded and empty fields, a bad amount, a short line, a bad date,
# a header line in the middle of a file and a blank line.
DONOR_FILES = {
    "donors_1.csv": [
        "donor_id,donor_name,donor_type",
        "1,Ada Lane,Individual",
        '2,"Hill, Brook and Co",Corporate',
        "3 , Cy Moss ,",
    ],
    "donors_2.csv": [
        "donor_id,donor_name,donor_type",
        "x4,Bad Id,Individual",
        "5,Short Line",
    ],
}
GIFT_FILES = {
    "donations_1.csv": [
        "10,1,25.50,2022-03-01,7",
        "donation_id,donor_id,amount,donation_date,assignment_id",
        "",
        "11,2,abc,2022-03-02,7",
        "12,3,100,2022-13-45,7",
        "13,,5.00,2022-03-04,",
    ],
}


def _write(files: dict[str, list[str]]) -> str:
    folder = tempfile.mkdtemp(prefix="giftgrid-csv-")
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    return folder


def test_typed_rows_and_kept_bad_lines(spark):
    rows = read_csv_files(spark, _write(DONOR_FILES), "donors", header=True)
    got = sorted(tuple(r) for r in accepted_rows(rows).collect())
    assert got == [(1, "Ada Lane", "Individual"), (2, "Hill, Brook and Co", "Corporate"), (3, "Cy Moss", None)]
    bad = sorted(r._corrupt_record for r in rejected_rows(rows).collect())
    assert bad == ["5,Short Line", "x4,Bad Id,Individual"]


def test_no_header_and_bad_values(spark):
    rows = read_csv_files(spark, _write(GIFT_FILES), "donations")
    got = sorted(tuple(r) for r in accepted_rows(rows).collect())
    assert got == [
        (10, 1, decimal.Decimal("25.50"), datetime.date(2022, 3, 1), 7),
        (13, None, decimal.Decimal("5.00"), datetime.date(2022, 3, 4), None),
    ]
    bad = sorted(r._corrupt_record for r in rejected_rows(rows).collect())
    assert bad == ["11,2,abc,2022-03-02,7", "12,3,100,2022-13-45,7"]


def test_counting_reads_a_typed_column(spark):
    rows = read_csv_files(spark, _write(GIFT_FILES), "donations")
    assert rows.count() == 4
    assert rejected_rows(rows).count() == 2
