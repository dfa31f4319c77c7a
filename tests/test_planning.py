import pandas as pd
import pytest

from contrail.plans import forecast as fc


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_forecast_matches_plain_smoothing(spark, request, which):
    folder = request.getfixturevalue(which)
    b = pd.read_parquet(f"{folder}/fact_booking.parquet")
    d = pd.read_parquet(f"{folder}/dim_date.parquet").dropna(subset=["date"])
    d = d.sort_values("date").drop_duplicates("date_key", keep="last")
    f = pd.read_parquet(f"{folder}/dim_flight.parquet")
    d = d[d.date_key.notna()]
    # pandas would match NULL keys to each other; SQL joins never do.
    b = b[b.booking_status.str.strip(" ").str.lower().eq("confirmed").fillna(False) & b.flight_key.notna()
          & b.booking_date_key.notna()]
    b = b.merge(d[["date_key", "date"]], left_on="booking_date_key", right_on="date_key")
    b["m"] = pd.to_datetime(b["date"]).dt.year * 12 + pd.to_datetime(b["date"]).dt.month - 1
    b = b.merge(f[["flight_key", "departure_airport_key", "arrival_airport_key"]], on="flight_key")
    b["t"] = b.number_of_tickets.fillna(0)
    monthly = b.groupby(["departure_airport_key", "arrival_airport_key", "m"], dropna=False).t.sum()
    last = int(b.m.max())

    def smooth(values):
        if not values:
            return None
        acc = float(values[0])
        for v in values[1:]:
            acc = 0.5 * v + 0.5 * acc
        return acc

    want = {}
    for (dep, arr), grp in monthly.groupby(level=[0, 1], dropna=False):
        by = {int(m): v for (_, _, m), v in grp.items()}
        series = [by.get(m, 0) for m in range(min(by), last + 1)]
        key = (None if pd.isna(dep) else int(dep), None if pd.isna(arr) else int(arr))
        want[key] = (smooth(series), int(series[-1]), smooth(series[:-1]))
    got = {(r[0], r[1]): (r.forecast_tickets, r.last_month_tickets, r.backtest_forecast)
           for r in fc.run_route_demand_forecast(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (f_, last_t, back) in want.items():
        g = got[k]
        assert abs(g[0] - f_) < 1e-9 and g[1] == last_t
        assert (g[2] is None and back is None) or abs(g[2] - back) < 1e-9
