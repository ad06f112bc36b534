from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from filingdesk import clean_items, invoice_summary
from filingdesk.analytics.accounts import account_filing_priorities
from filingdesk.analytics.timing import late_responses
from filingdesk.sources.tables import read_items
from tests.support import create_df, item, values


@pytest.mark.parametrize("first_day", [datetime(1969, 12, 22), datetime(2024, 3, 18)])
def test_deadline_counts_working_days_only(spark, first_day):
    days = [first_day + timedelta(days=n) for n in range(30)]
    holidays = [days[n].date() for n in (3, 4, 5, 10)]
    rows, expected = [], []
    for objection_date in days[:14]:
        working_dates = [
            d
            for d in days
            if d > objection_date and d.weekday() < 5 and d.date() not in holidays
        ]
        for response_date in days:
            name = f"{objection_date} {response_date}"
            rows.append(
                item(
                    len(rows),
                    nom_terce=name,
                    gl_fecha=objection_date,
                    fecha_gl=response_date,
                )
            )
            expected.append((name, int(response_date > working_dates[2])))
    result_df = late_responses(
        clean_items(create_df(spark, rows)), working_days=3, holidays=holidays
    )
    assert values(result_df, "entity", "n_late") == sorted(expected)


def test_response_after_report_date_is_ignored(spark):
    items = clean_items(create_df(spark, [item(1, fecha_gl=datetime(2024, 6, 1))]))
    for report_date, n_overdue in [(date(2024, 1, 31), 0), (date(2024, 2, 1), 1)]:
        result_df = late_responses(items, report_date=report_date)
        assert values(result_df, "n_late", "n_open", "n_overdue") == [
            (0, 1 - n_overdue, n_overdue)
        ]


def test_filing_account_completes_predicted_number_of_invoices(spark, odd_dir):
    def count_filed_invoices(df):
        return invoice_summary(df, first=()).filter(F.col("category") == "T1").count()

    items = read_items(spark, odd_dir)
    top_account = account_filing_priorities(items).orderBy(F.desc("n_invoices")).first()
    new_filing_date = F.when(
        F.col("account_no") == top_account.account_no, F.lit(date(2025, 1, 2))
    )
    updated_df = items.withColumn(
        "filing_date", F.coalesce("filing_date", new_filing_date)
    )
    assert (
        count_filed_invoices(updated_df) - count_filed_invoices(items)
        == top_account.n_invoices
        > 1
    )
