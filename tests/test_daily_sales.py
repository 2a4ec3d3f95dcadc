"""The stored daily summary: late files, repeated landings and adjoining ranges."""

from __future__ import annotations

from datetime import date, datetime

from tillroll.plans.daily_sales import land_files, sales_between
from tillroll.schema import INVOICE_LINES


def _file(name: str, landed: datetime, days: list[str]):
    return [("i", "Polo", day, 10, 4, 2, name, number + 2, landed) for number, day in enumerate(days)]


def test_late_and_repeated_files(spark, tmp_path):
    frame = lambda rows: spark.createDataFrame(rows, INVOICE_LINES)
    first = _file("a", datetime(2024, 1, 3), ["2024-01-01", "2024-01-02", "2024-02-01", None])
    # Lands at the same time as the first file, but only reaches the summary later.
    second = _file("b", datetime(2024, 1, 3), ["2024-01-01"])
    late = _file("c", datetime(2024, 3, 1), ["2024-01-31", "2024-02-01"])
    again = [(*row[:-1], datetime(2024, 4, 1)) for row in first]
    out = str(tmp_path)
    january, february = (date(2024, 1, 1), date(2024, 1, 31)), (date(2024, 2, 1), date(2024, 2, 29))
    lines = lambda: {str(row.from_date): row.lines for row in sales_between(spark, out, [january, february, (january[0], february[1])]).where("to_date != '2024-02-29' or from_date != '2024-01-01'").collect()}
    land_files(spark, frame(first), out, steps=1)
    assert lines() == {"2024-01-01": 2, "2024-02-01": 1}
    land_files(spark, frame(first + second), out, steps=1)
    assert lines() == {"2024-01-01": 3, "2024-02-01": 1}
    land_files(spark, frame(late + again), out, steps=1)
    land_files(spark, frame(late), out, steps=1)
    assert lines() == {"2024-01-01": 4, "2024-02-01": 2}
    both = sales_between(spark, out, [(january[0], february[1])]).first()
    assert (both.product, both.lines, both.units, both.revenue, both.profit) == ("polo", 6, 12, 120, 72)
