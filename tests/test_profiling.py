"""Reports of rejected rows."""

from stockmart.plans.profiling import explain_rejects, run_reject_summary, run_rejected_rows


def test_reasons_of_rejected_values(spark):
    cases = [
        ("unit_price_eur", None, "amount missing or not positive", "missing"),
        ("unit_price_eur", " N/A ", "amount missing or not positive", "missing"),
        ("unit_price_eur", "-3,50", "amount missing or not positive", "out of range"),
        ("unit_price_eur", "12 EUR", "amount missing or not positive", "unreadable"),
        ("qty_on_hand", "-12", "quantity below -1", "out of range"),
        ("lead_time_days", "0 days", "days missing or not positive", "out of range"),
        ("lead_time_days", "7.5", "days missing or not positive", "unreadable"),
        ("lead_time_days", "-2", "days missing or not positive", "unreadable"),
        ("order_ts", "", "unparsable timestamp", "unreadable"),
    ]
    rows = [("t", i, column, value, rule, "f") for i, (column, value, rule, _) in enumerate(cases)]
    rejects = spark.createDataFrame(rows, "table_name string, row_id bigint, column_name string, raw_value string, rule string, raw_file_path string")
    assert [r.reason for r in explain_rejects(rejects).orderBy("row_id").collect()] == [c[3] for c in cases]


def test_every_rejected_row_is_listed(spark, odd):
    listed = {r.table_name: r["count"] for r in run_rejected_rows(spark, odd).groupBy("table_name").count().collect()}
    assert listed == {r.table_name: r.rejected_rows for r in run_reject_summary(spark, odd).collect() if r.rejected_rows}
