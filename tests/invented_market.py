"""A small synthetic market dataset for tests, with an injected signal and some dirty rows."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.builders import write_table

CODES = [f"{i:06d}" for i in range(1, 36)] + ["SH000300"]
SESSIONS = [date(2020, 1, 6) + timedelta(days=14 * i) for i in range(157)]
NEW_SESSIONS = [date(2026, 1, 5), date(2026, 1, 6)]
DELISTED = "000035"


def write_synthetic_market(data_dir: Path) -> None:
    rng = Random(7)
    bars = [bar for code in CODES for bar in _generate_bars(code, rng)]
    duplicates = [
        {**bar, "ts_code": f" {bar['ts_code']}", "close": 1.0} for bar in bars[::97]
    ]
    news = [{**bar, "score": rng.uniform(-1, 1)} for bar in bars[::3] * 2]
    # The multi-factor strategy predicts every rise, even those not preceded by a long shadow.
    alpha = [
        {
            **bar,
            "strategy_name": "multi_factor_v1",
            "alpha_score": bar["will_rise"] + 0.1,
        }
        for bar in bars + bars[::50]
    ]
    tables = {
        "stock_daily": bars + duplicates,
        "stock_news_sentiment": [*news, {"score": math.nan}, {"ts_code": ""}],
        "stock_daily_alpha": [*alpha, {"alpha_score": math.inf}],
        "vendor_snapshots": _generate_snapshots(rng),
    }
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)


def _generate_bars(code: str, rng: Random) -> list[dict]:
    bars, close, will_rise = [], 20.0, False
    for trade_date in SESSIONS[:-20] if code == DELISTED else SESSIONS:
        open_price = close
        close = open_price * (
            1 + (0.06 if will_rise else -0.02) + rng.uniform(-0.01, 0.01)
        )
        has_long_shadow = rng.random() < 0.2
        will_rise = has_long_shadow or rng.random() < 0.08
        lower_shadow = (
            rng.uniform(0.05, 0.07) if has_long_shadow else rng.uniform(0, 0.01)
        )
        bar = {
            "ts_code": code,
            "trade_date": trade_date,
            "open": open_price,
            "high": max(open_price, close) * 1.005,
            "low": min(open_price, close) * (1 - lower_shadow),
            "close": close,
            "vol": rng.uniform(100, 900),
            "amount": rng.uniform(1000, 9000),
            "turnover_rate": rng.uniform(0.5, 5),
            "will_rise": will_rise,
        }
        if rng.random() < 0.02:
            bar[rng.choice(["close", "vol", "open"])] = rng.choice(
                [None, 0.0, math.nan]
            )
        if rng.random() > 0.02 or trade_date == SESSIONS[-1]:
            bars.append(bar)
    return bars


def _generate_snapshots(rng: Random) -> list[dict]:
    return [
        {
            "fetched_at": datetime(
                trade_date.year, trade_date.month, trade_date.day, hour
            ),
            "raw_code": code,
            "raw_open": "20",
            "raw_high": "21",
            "raw_low": f"{rng.uniform(18.5, 20):.2f}",
            "raw_close": "-" if code == "000002" else "20.5",
            "raw_vol": "500",
            "raw_turnover_rate": f"{rng.uniform(0.5, 5):.2f}",
        }
        for trade_date in [SESSIONS[-1], *NEW_SESSIONS]
        for hour in (15, 21)
        for code in [*CODES[:30], None, "000099"]
    ]
