"""Driver payouts and conformed names on rows made up for the test."""

from __future__ import annotations

from ridefold import jobs
from ridefold.plans import payouts, silver
from tests.helpers import assert_same_rows, spark_rows

TRIPS = "Trip_ID long, Driver_ID long, Fare_Amount double, Trip_Status string"


def test_later_changes_are_settled_with_the_next_payout(spark):
    tables = jobs.new_tables(spark, "test_payouts")
    first = spark.createDataFrame([(1, 7, 100.0, "COMPLETED"), (2, 7, 50.0, "COMPLETED"), (3, 7, 10.0, "ONGOING"),
                                   (4, 8, 0.0, "COMPLETED"), (None, 8, 5.0, "COMPLETED"), (5, None, 5.0, "COMPLETED")], TRIPS)
    payouts.pay_drivers(tables, first, 7)
    paid = [(7, 7, 150.0, 0.0, 150.0), (8, 7, 0.0, 0.0, 0.0)]
    assert_same_rows(spark_rows(payouts.driver_payouts(tables)), paid)

    # One fare corrected, one trip cancelled, one completed late, one passed on to another driver.
    second = spark.createDataFrame([(1, 7, 90.25, "COMPLETED"), (2, 7, 50.0, "CANCELLED"), (3, 7, 10.0, "COMPLETED"),
                                    (4, 9, 20.0, "COMPLETED")], TRIPS)
    payouts.pay_drivers(tables, second, 7)  # paid already
    assert_same_rows(spark_rows(payouts.driver_payouts(tables)), paid)
    payouts.pay_drivers(tables, second, 14)
    payouts.pay_drivers(tables, second, 21)  # nothing has changed
    assert_same_rows(spark_rows(payouts.driver_payouts(tables)), paid + [
        (7, 14, 10.0, -59.75, -49.75), (8, 14, 0.0, 0.0, 0.0), (9, 14, 20.0, 0.0, 20.0)])

    # A trip that is completed again after its fare was taken back counts as new.
    payouts.pay_drivers(tables, second.replace("CANCELLED", "COMPLETED"), 28)
    assert (7, 28, 50.0, 0.0, 50.0) in spark_rows(payouts.driver_payouts(tables))


def test_names_match_by_their_letters(spark):
    city = {"bengaluru": "Bangalore", "12, M.G. Road, NEW  delhi 110001": "Delhi", "Kōchí": "Kochi", "CAL-CUTTA": "Kolkata",
            "Delhi, Gate 3": "Delhi, Gate 3", "Punee": "Punee", "": "", ",": ",", None: None, "पुणे": "पुणे", "Pune पुणे": "Pune पुणे"}
    status = {"CANCELED": "CANCELLED", "\tCOMPLETE": "COMPLETED", "UNKNOWN": "UNKNOWN", None: None}
    payment = {"Upi": "UPI", "E-wallet": "Wallet", "Netbanking": "Net Banking", "Credit-card": "Card", "Gift Card": "Gift Card"}
    rows = ([(k, None, None, None) for k in city] + [(None, k, None, None) for k in city]
            + [(None, None, k, None) for k in status] + [(None, None, None, k) for k in payment])
    frame = spark.createDataFrame(rows, "Pickup_City string, Drop_City string, Trip_Status string, Payment_Method string")
    found = silver.trips_conformed(frame)
    want = [(city[a], city[b], status[c], payment.get(d)) for a, b, c, d in rows]
    assert_same_rows(spark_rows(found), want)
    assert_same_rows(spark_rows(silver.trips_conformed(found)), want)
