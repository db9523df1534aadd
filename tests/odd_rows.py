"""Synthetic edge-case rows to append to the sample tables. Most are deliberately corrupt."""

from __future__ import annotations

from datetime import date, datetime
from math import inf, nan

_LAST_DATE = date(2025, 12, 31)
_SUNDAY = date(2024, 7, 7)
_FETCHED_AT = datetime(2026, 3, 8, 2, 30)
_CODES = [
    "",
    "  ",
    "a\\b",
    "A/B ",
    "x,y",
    'say "hi"',
    "tab\there",
    "100%",
    "a=b+c",
    "007",
    "7",
]
_NUMBERS = [
    "1e999",
    "-0",
    " +.5 ",
    "5.",
    "1E2",
    "1d",
    "0x10",
    "7\n",
    "\t7",
    "1 2",
    "1e",
    "inf",
]
_DATES = [
    "2024-1-2",
    "2024",
    "2024-01-02 00:00",
    "2023-02-29",
    " 2024-02-29 ",
    "2024-01-02\n",
]


def _make_bar(
    code: str, trade_date: date, price: float | None, **extra_fields: float
) -> dict:
    prices = dict.fromkeys(("open", "high", "low", "close"), price)
    return {"ts_code": code, "trade_date": trade_date, **prices, **extra_fields}


def _file(name: str, text: str, folder: str = "daily") -> dict:
    return {
        "folder": folder,
        "landed_on": date(2026, 1, 9),
        "file_name": name,
        "file_text": text,
    }


def _make_minute_file(name: str, text: str) -> dict:
    return {"landed_at": _FETCHED_AT, "file_name": name, "file_text": text}


def _make_run_rows(run_id: str, *returns: float | None) -> list[dict]:
    run_metadata = {"run_id": run_id, "created_at": datetime(2020, 1, 1)}
    return [
        {**run_metadata, "trade_date": date(2024, 1, day), "ret": ret, "bench": 0.01}
        for day, ret in enumerate(returns, start=1)
    ]


EDGE_CASE_ROWS = {
    "stock_daily": [
        *(
            _make_bar(code, day, 5.0)
            for code in _CODES
            for day in (_SUNDAY, _LAST_DATE)
        ),
        _make_bar("", date(2024, 7, 14), 1.0),
        _make_bar("ODD", _SUNDAY, -0.0, vol=nan),
        _make_bar("odd", _SUNDAY, 0.0, vol=inf),
        _make_bar("ODD", _LAST_DATE, -3.0, amount=1e39, turnover_rate=-inf),
        _make_bar("BLANK", _LAST_DATE, None),
        _make_bar("BLANK", _LAST_DATE, 4.0),
    ],
    "stock_news_sentiment": [
        {},
        *(
            {"ts_code": code, "trade_date": _LAST_DATE, "score": 0.25}
            for code in _CODES
        ),
        *(
            {"ts_code": "ODD", "trade_date": _LAST_DATE, "score": value}
            for value in (nan, inf, None)
        ),
    ],
    "stock_daily_alpha": [
        {"strategy_name": "never scores"},
        *(
            {
                "ts_code": code,
                "trade_date": _SUNDAY,
                "strategy_name": name,
                "alpha_score": value,
            }
            for name in ("multi_factor_v1", "sector_rotation_v1")
            for code, value in [
                ("ODD", None),
                ("ODD", 0.0),
                ("7", -0.0),
                ("", 2.0),
                ("007", inf),
            ]
        ),
    ],
    "vendor_history": [
        *(
            {
                "ts_code": "ODD",
                "raw_date": "2024-01-02",
                "raw_open": "3",
                "raw_close": text,
            }
            for text in [*_NUMBERS, None, "8"]
        ),
        *({"ts_code": "ODD", "raw_date": text, "raw_close": "1"} for text in _DATES),
    ],
    "vendor_snapshots": [
        {"fetched_at": _FETCHED_AT.replace(hour=1)},
        *(
            {"fetched_at": _FETCHED_AT, "raw_code": "ODD", "raw_close": text}
            for text in _NUMBERS
        ),
        *(
            {"fetched_at": _FETCHED_AT, "raw_code": code}
            for code in [None, "", "sh000300", "007001"]
        ),
    ],
    "vendor_index": [
        *(
            {"raw_date": "2026-03-08", "raw_open": "0", "raw_close": text}
            for text in _NUMBERS
        ),
        *({"raw_date": text} for text in _DATES),
    ],
    "bar_files": [
        _file(".csv", "date,close\n2026-01-08,1"),
        _file("upper.CSV", "date,close\n2026-01-08,1"),
        _file("late header.csv", "\ndate,close\n2026-01-08,1"),
        _file("odd.csv", " close , date ,close\r\n1,2026-01-08,2\r\n3"),
        _file("off.csv", "date\n2024-07-21\n2024-07-20"),
        _file("mixed.csv", "date,symbol\n2026-01-09\n2026-01-09, 7 ,x"),
        _file(
            "long.csv", "date,close" + "".join(f"\n2026-01-08,{n}" for n in range(2000))
        ),
        _file("7.csv", "symbol,date\nx,2030-01-01", folder="history"),
        _file("z.csv", "date\n2026-01-02", folder="elsewhere"),
    ],
    "correction_files": [
        _file("future.csv", "date,close\n2026-01-05,1\n2026-01-06,2", folder="history"),
        _file("future.csv", "date,close\n2026-01-06,3\n2026-01-08,4"),
        _file("ODD.csv", "date,close\n2024-07-07,1", folder="history"),
        _file("odd.csv", "date,close\n2025-12-31,2\n2026-01-08,3"),
    ],
    "minute_files": [
        _make_minute_file(
            "odd.csv", "DATE, a.b ,A.B,,Symbol,is_gap\n2026/03/08T02:30,1,2,3,4,5"
        ),
        _make_minute_file("odd.csv", "close,date\n7,2026-03-08\n8,2026-03-08 02:30:00"),
        _make_minute_file(
            "odd.csv", "date,unused\n2026-03-08 24:00\n2026/03-08\n2026-03-08 02:30:60"
        ),
        _make_minute_file(" .csv", "date,close\n2030-01-01,1"),
    ],
    "minute_bars": [
        {},
        {"ts_code": "", "bar_time": _FETCHED_AT, "close": nan},
        {
            "ts_code": "odd",
            "bar_time": _FETCHED_AT.replace(microsecond=999999),
            "close": 1.0,
        },
        {"ts_code": "ODD ", "bar_time": _FETCHED_AT, "close": 2.0},
        {"ts_code": "ODD", "bar_time": datetime(2025, 11, 2, 1, 30), "close": 0.0},
    ],
    "backtest_reports": [
        *_make_run_rows("wiped out at once", -1.0, 0.5),
        *_make_run_rows("in debt", 0.1, -1.5, 0.2, 0.1, 0.1),
        *_make_run_rows("steady", 0.1, 0.1, 0.1),
        *_make_run_rows("unusable", None, nan, inf),
    ],
}
