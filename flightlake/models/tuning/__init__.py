"""Vectorised forecast model tuning for batches of short series within a Spark task.

For fixed parameters, ARIMA, exponential smoothing and Theta are linear in the series. Grid search
therefore takes a few matrix products per batch instead of a loop over the series.

Each ``fit_`` function takes a (series, months) matrix and a horizon. It returns arrays with one entry
per series: the selected ``spec``, its parameters, forecasts ``y_hat`` and standard errors ``sigma``.
Series are fitted relative to their first value so that constant series are forecast exactly.
"""
