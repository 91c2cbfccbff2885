"""tillcast: retail demand forecasting on Spark.

From daily receipt lines of a shop chain, tillcast cleans the sales, densifies them into a
monthly shop-by-item panel, derives hierarchical, lagged, lifecycle and catalogue-text
features, backtests regressors walk-forward, stacks them and exports next month's forecast.

Every step is a ``DataFrame -> DataFrame`` function; keys, thresholds and mappings are
arguments with the defaults in :mod:`tillcast.defaults`.
"""

__all__ = ["defaults"]
