"""Statistical models. Spark aggregates over all rows; only a few coefficients are collected to the driver."""
