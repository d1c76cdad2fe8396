"""Reference values shared by the whole library: tickers, series and defaults."""

from __future__ import annotations

import datetime as dt

# The 15 seeded tickers in seed order, each with its wide-frame column name.
SEEDED_TICKERS: list[tuple[str, str]] = [
    ("GC=F", "gold_price"),
    ("SI=F", "silver_price"),
    ("PL=F", "platinum_price"),
    ("PA=F", "palladium_price"),
    ("DX-Y.NYB", "dxy_index"),
    ("^GSPC", "sp500"),
    ("^VIX", "vix_index"),
    ("EURUSD=X", "usd_eur"),
    ("USDCNY=X", "usd_cny"),
    ("RUB=X", "usd_rub"),
    ("GLD", "gld_price"),
    ("IAU", "iau_price"),
    ("CL=F", "wti_oil"),
    ("BZ=F", "brent_oil"),
    ("HG=F", "copper_price"),
]

# The seven US macro series in collection order, with their wide-frame columns.
MACRO_SERIES: list[tuple[str, str]] = [
    ("FEDFUNDS", "fed_rate"),
    ("CPIAUCSL", "cpi_index"),
    ("DGS10", "treasury_10y"),
    ("DGS2", "treasury_2y"),
    ("UNRATE", "unemployment"),
    ("M2SL", "m2_supply"),
    ("PPIACO", "ppi"),
]

# Tickers that land in the daily prices table (not funds, not energy).
PRICE_TICKERS: list[str] = [
    "GC=F", "SI=F", "PL=F", "PA=F", "DX-Y.NYB", "^GSPC", "^VIX", "EURUSD=X", "USDCNY=X", "RUB=X",
]

GOLD = "GC=F"
SILVER = "SI=F"
DXY = "DX-Y.NYB"
SP500 = "^GSPC"
VIX = "^VIX"
GLD = "GLD"
IAU = "IAU"

SEEDED_SYMBOLS = [s for s, _ in SEEDED_TICKERS]
TICKER_COLUMN = dict(SEEDED_TICKERS)
SERIES_COLUMN = dict(MACRO_SERIES)
MACRO_CODES = [s for s, _ in MACRO_SERIES]
MACRO_COLUMNS = [c for _, c in MACRO_SERIES]
FRAME_COLUMNS = [c for _, c in SEEDED_TICKERS] + MACRO_COLUMNS

# Collection defaults: history starts in 2000 and macro series reach 40 days earlier.
DEFAULT_START = dt.date(2000, 1, 1)
MACRO_LOOKBACK_DAYS = 40

# Feature windows and constants, counted in spine rows.
INFLATION_LAG_ROWS = 252
PREMIUM_MEDIAN_ROWS = 252
PREMIUM_MIN_VALUES = 20
ETF_SIGNAL_ROWS = 20
BASE_YEAR = 2000
WTI_WEIGHT = 0.60
COPPER_WEIGHT = 0.40
WTI_FLOOR = 1.0
BULL_MARGIN = 2.0

# View and report windows.
RETURN_ROWS = 21
SURGE_PCT = 5.0
MARGIN_MEAN_ROWS = 30

# Characters stripped from both ends of tickers and chat ids.
EDGE_WHITESPACE = " \t\r\n"
