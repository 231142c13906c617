"""Declared schemas of the fundraising tables.

Column order matters: CSV deliveries bind fields by position in this order.
"""

from __future__ import annotations

from pyspark.sql import types as T

DONORS = T.StructType(
    [
        T.StructField("donor_id", T.LongType()),
        T.StructField("donor_name", T.StringType()),
        T.StructField("donor_type", T.StringType()),
    ]
)

ASSIGNMENTS = T.StructType(
    [
        T.StructField("assignment_id", T.LongType()),
        T.StructField("assignment_name", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("budget", T.DecimalType(15, 2)),
        T.StructField("region", T.StringType()),
        T.StructField("performance_score", T.DecimalType(4, 2)),
    ]
)

DONATIONS = T.StructType(
    [
        T.StructField("donation_id", T.LongType()),
        T.StructField("donor_id", T.LongType()),
        T.StructField("amount", T.DecimalType(10, 2)),
        T.StructField("donation_date", T.DateType()),
        T.StructField("assignment_id", T.LongType()),
    ]
)

CONTACTS = T.StructType(
    [
        T.StructField("contact_id", T.LongType()),
        T.StructField("donor_id", T.LongType()),
        T.StructField("contact_date", T.DateType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("channel", T.StringType()),
    ]
)

LANDING_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Stored medal table (lower-case names); MEDALS_DECLARED is the published form.
MEDALS = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("sport", T.StringType()),
        T.StructField("discipline", T.StringType()),
        T.StructField("athlete", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("medal", T.StringType()),
    ]
)

# Declared nine-column medal schema, in declared order.
MEDALS_DECLARED = T.StructType(
    [
        T.StructField("Year", T.IntegerType()),
        T.StructField("City", T.StringType()),
        T.StructField("Sport", T.StringType()),
        T.StructField("Discipline", T.StringType()),
        T.StructField("Athlete", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Gender", T.StringType()),
        T.StructField("Event", T.StringType()),
        T.StructField("Medal", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "donors": DONORS,
    "assignments": ASSIGNMENTS,
    "donations": DONATIONS,
    "contacts": CONTACTS,
    "landing_lines": LANDING_LINES,
    "medals": MEDALS,
}

PRIMARY_KEYS = {
    "donors": "donor_id",
    "assignments": "assignment_id",
    "donations": "donation_id",
}

# Columns that may be NULL; every other column of the three tables is required.
NULLABLE = {"budget", "performance_score"}

# Names longer than this many characters are rejected.
MAX_NAME_LENGTH = 100
