"""Tests that the README example runs and produces the documented result."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

from tests.rows import table


def test_readme_example_cleans_orders(spark):
    rows = [(1, " Ann", "2024-3-5", 0.5, "ONLINE"), (2, "ann", "2024-3-5", 9.0, "Web")]
    orders_df = table(
        spark,
        "order_id int, customer string, ordered_on string, price double, channel string",
        rows,
    )
    orders_df.createOrReplaceTempView("orders")
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    namespace: dict = {}
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert namespace["cleaned"].collect() == [
        (1, "Ann", date(2024, 3, 5), 0.5, "Web", "ODD_PRICE")
    ]
