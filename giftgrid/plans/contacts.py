"""What contacts with donors lead to: attribution, conversion and uplift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftgrid.functions import money, month_key, pct, standardise
from giftgrid.operators.validation import TableRules, accepted_rows, check_table
from giftgrid.plans.validate import ValidTables

#: Days after a campaign's last contact in which gifts still count for it.
RESPONSE_DAYS = 30


def usable_contacts(contacts: DataFrame) -> DataFrame:
    """Complete contacts whose id belongs to no other one, each once, with ``channel`` in one spelling."""
    rules = TableRules("contacts", "contact_id", tuple(contacts.columns))
    return accepted_rows(check_table(contacts, rules), contacts.columns).withColumn("channel", standardise("channel"))


def campaign_attribution(v: ValidTables, contacts: DataFrame) -> DataFrame:
    """Contacts, and the gifts they led to, per campaign and channel.

    A gift is credited to its donor's latest contact on or before its day; of
    several on that day, to the one with the largest id. Gifts without one form
    a row without a campaign. Gifts and contacts are first reduced to one row
    per donor and day, so a donor with a tenth of all gifts is spread over tasks
    by day and enters the window with few rows.
    """
    usable = usable_contacts(contacts)
    contact = F.struct("contact_id", "campaign", "channel")
    events = usable.select("donor_id", F.col("contact_date").alias("day"), contact.alias("contact")).unionByName(
        v.donations.select("donor_id", F.col("donation_date").alias("day"), "amount"), allowMissingColumns=True
    )
    days = events.groupBy("donor_id", "day").agg(F.max("contact").alias("contact"), F.count("amount").alias("n"), F.sum("amount").alias("total"))
    until_now = Window.partitionBy("donor_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    credited = days.withColumn("contact", F.last("contact", ignorenulls=True).over(until_now)).where(F.col("n") > 0)
    per_donor = credited.groupBy("contact.campaign", "contact.channel", "donor_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    gifts = per_donor.groupBy("campaign", "channel").agg(
        F.count("*").alias("num_donors"), F.sum("n").alias("num_donations"), F.sum("total").alias("total_amount")
    )
    made = usable.groupBy("campaign", "channel").agg(F.count("*").alias("num_contacts"))
    both = made.unionByName(gifts, allowMissingColumns=True).groupBy("campaign", "channel")
    counts = ("num_contacts", "num_donors", "num_donations")
    return both.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts],
        money(F.coalesce(F.sum("total_amount"), F.lit(0))).alias("total_amount"),
    )


def time_to_first_gift(v: ValidTables, contacts: DataFrame) -> DataFrame:
    """Per month of first contact: how many donors ever gave, and after how many days.

    The median is read off the number of donors per number of days, so no task
    holds the days of all donors of a month.
    """
    met = usable_contacts(contacts).groupBy("donor_id").agg(F.min("contact_date").alias("met"))
    gave = v.donations.groupBy("donor_id").agg(F.min("donation_date").alias("gave"))
    donors = met.join(v.donors.select("donor_id"), "donor_id").join(gave, "donor_id", "left")
    days = donors.groupBy(month_key("met").alias("month"), F.datediff("gave", "met").alias("days")).agg(F.count("*").alias("n"))

    # NULL days: no gift. Negative ones: a gift came first.
    converted = F.col("days") >= 0
    month = Window.partitionBy("month")
    up_to = month.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    placed = days.select(
        "*", F.sum(F.when(converted, F.col("n"))).over(up_to).alias("_upto"), F.sum(F.when(converted, F.col("n"))).over(month).alias("_all")
    )

    def at(place: F.Column) -> F.Column:
        """The number of days of the ``place``-th donor."""
        return F.max(F.when(converted & (place <= F.col("_upto")) & (place > F.col("_upto") - F.col("n")), F.col("days")))

    middle = (F.col("_all") + 1) / 2
    sums = placed.groupBy("month").agg(
        *[
            F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).alias(name)
            for name, which in {
                "gave_before": F.col("days") < 0,
                "num_donors": converted | F.col("days").isNull(),
                "num_converted": converted,
            }.items()
        ],
        ((at(F.floor(middle)) + at(F.ceil(middle))) / 2).alias("median_days"),
    )
    return sums.select("month", "gave_before", "num_donors", "num_converted", pct("num_converted", "num_donors").alias("conversion_pct"), "median_days")


def appeal_uplift(v: ValidTables, contacts: DataFrame) -> DataFrame:
    """Per campaign: how many contacted donors gave, and how many of the others on file.

    A campaign's window runs from its first contact to ``RESPONSE_DAYS`` after
    its last. On file are valid donors with any contact before it. How many
    they are is read off the number of donors per day of first contact; only
    donors who gave in a window are joined to its campaign, by day.
    """
    usable = usable_contacts(contacts).join(v.donors.select("donor_id"), "donor_id", "left_semi")
    met = usable.groupBy("donor_id").agg(F.min("contact_date").alias("met"))
    windows = usable_contacts(contacts).groupBy("campaign").agg(
        F.min("contact_date").alias("start"), F.date_add(F.max("contact_date"), RESPONSE_DAYS).alias("end")
    )

    # Both are small: a row per campaign and one per day.
    starts = windows.select(F.col("start").alias("day"), "campaign").unionByName(
        met.groupBy(F.col("met").alias("day")).agg(F.count("*").alias("n")), allowMissingColumns=True
    )
    earlier = Window.partitionBy(F.lit(0)).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = Window.partitionBy("day")
    counted = starts.withColumn("_on_file", F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.coalesce(F.sum("n").over(same_day), F.lit(0)))
    on_file = counted.where("campaign IS NOT NULL").select("campaign", "_on_file")

    days = windows.select("campaign", "start", F.explode(F.sequence("start", "end")).alias("day"))
    giving = v.donations.groupBy("donor_id", F.col("donation_date").alias("day")).agg(F.lit(True).alias("gave"))
    gave = giving.join(met, "donor_id").join(days, "day").where(F.col("met") < F.col("start"))
    contacted = usable.select("campaign", "donor_id").join(met, "donor_id").join(windows, "campaign").where(F.col("met") < F.col("start"))
    flags = gave.select("campaign", "donor_id", "gave").unionByName(
        contacted.select("campaign", "donor_id", F.lit(True).alias("contacted")), allowMissingColumns=True
    )
    donors = flags.groupBy("campaign", "donor_id").agg(F.max("gave").alias("gave"), F.max("contacted").alias("contacted"))
    counts = donors.groupBy("campaign").agg(
        F.count("contacted").alias("num_contacted"),
        F.count_if(F.col("contacted") & F.col("gave")).alias("contacted_gave"),
        F.count_if(F.col("contacted").isNull() & F.col("gave")).alias("others_gave"),
    )
    none = F.lit(0).cast("long")
    result = on_file.join(counts, "campaign", "left").select(
        "campaign",
        F.coalesce("num_contacted", none).alias("num_contacted"),
        F.coalesce("contacted_gave", none).alias("contacted_gave"),
        (F.col("_on_file") - F.coalesce("num_contacted", none)).alias("num_others"),
        F.coalesce("others_gave", none).alias("others_gave"),
    )
    # One fraction, so that it is rounded once.
    crossed = F.col("contacted_gave") * F.col("num_others") - F.col("others_gave") * F.col("num_contacted")
    return result.select(
        "*",
        pct("contacted_gave", "num_contacted").alias("contacted_pct"),
        pct("others_gave", "num_others").alias("others_pct"),
        pct(crossed, F.col("num_contacted") * F.col("num_others")).alias("uplift_points"),
    )
