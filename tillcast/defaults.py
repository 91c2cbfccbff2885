"""Default parameters of the forecasting domain.

They describe the shop chain the library was built for; every operator takes them as
overridable arguments.
"""

# Duplicate shop records and the canonical shop each one duplicates.
SHOP_ALIASES = {0: 57, 1: 58, 11: 10, 40: 39}

# Temporary outlets whose sales are left out of the forecast population.
EXCLUDED_SHOPS = (9, 20)

# Outlier bounds on daily rows: keep 0 < price < MAX_PRICE and units <= MAX_UNITS.
MAX_PRICE = 51000.0
MAX_UNITS = 1000.0

# Period 0 is January of ORIGIN_YEAR; periods 0-33 are history and 34 is the forecast month.
ORIGIN_YEAR = 2013
LAST_HISTORY_PERIOD = 33
HORIZON_PERIOD = 34

# Price and units given to forecast requests appended as rows of the horizon month.
HORIZON_PRICE = 0.01
HORIZON_UNITS = 0.0

# Labels and predictions are clipped to this range.
CLIP_LOW = 0.0
CLIP_HIGH = 20.0

# Lags and trailing-mean spans of the lag features.
LAGS = (1, 2, 3, 6, 12)
ROLL_SPANS = (3, 6, 12)

# Dormancy: an item is dormant at t when it sold before t but not in the last n periods.
DORMANT_LOOKBACK = 6
BACKTEST_PERIODS = tuple(range(28, 34))

# Date format of the raw sales rows.
DATE_FORMAT = "dd.MM.yyyy"

# Music categories, whose item names lead with the artist.
MUSIC_CATEGORIES = (55, 56, 57, 58, 59, 60)

# Mall-type keywords looked for in cleaned shop names, first hit wins, in this order.
SHOP_TYPE_KEYWORDS = ("мтрц", "трц", "трк", "тц", "тк")
SHOP_TYPE_UNKNOWN = "NO_DATA"

# A city token containing one of these words names the online shop.
ONLINE_MARKERS = ("online", "Online")
ONLINE_CITY = "Internet"

# Rows arriving at or after this day of the following month count as late.
LATE_DAY_OF_NEXT_MONTH = 3
