"""The city price index returns the trend of made-up prices."""

from __future__ import annotations

import math

from serieslake.plans import price_index as P


def test_index_follows_the_trend_despite_gaps_and_misplaced_decimals(spark):
    rows, trend = [], {t: 1.01**t for t in range(36)}
    for city in (1, 2):
        for t, level in trend.items():
            for item in range(1, 7):
                if (t + item + city) % 3 and not (city == 2 and t == 20):
                    rows.append((city, item, 2020 + t // 12, t % 12 + 1, 5.0 * item * city * level))
    rows += [(1, item, 2020 + item // 4, 5, 500.0 * item) for item in range(1, 7)]
    latest = spark.createDataFrame(rows, "city_id bigint, item_code int, nu_ano int, nu_mes int, price_value double")
    found = {(r.city_id, (r.nu_ano - 2020) * 12 + r.nu_mes - 1): r for r in P.city_price_index(latest).collect()}
    assert len(found) == 72
    for (city, t), row in found.items():
        carried = city == 2 and t == 20
        assert math.isclose(row.price_index, 100 * trend[t - carried], rel_tol=1e-9)
        assert (row.n_items == 0) == carried


def test_index_of_collected_quotes_stays_in_range(spark, small_dir):
    rows = P.run_city_price_index(spark, small_dir).collect()
    assert rows and all(5 < row.price_index < 2000 for row in rows)
