"""Fixed values of the meter domain: topics, model orders and labels."""

from __future__ import annotations

# Topic scheme of the meter bridge: a counter topic is
# TOPIC_PREFIX + metric + TOPIC_SUFFIX, e.g. linky/sensor/lixee_zlinky_tic_bbrhcjb/state.
TOPIC_PREFIX = "linky/sensor/lixee_zlinky_tic_"
TOPIC_SUFFIX = "/state"

# A subscribed topic is linky/sensor/<one level, possibly empty>/state, case-sensitive.
SUBSCRIBED_TOPIC_REGEX = r"^linky/sensor/[^/]*/state\z"

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER_REGEX = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# ASCII white space trimmed from payloads: space, tab, newline, carriage return,
# form feed and vertical tab.
ASCII_WHITESPACE = " \t\n\r\f\u000b"

# Order label written with every model, e.g. SARIMA(2, 0, 0)x(2, 1, 0, 24).
ORDER_LABEL_REGEX = (r"^\s*SARIMA\(\s*(\d+),\s*(\d+),\s*(\d+)\s*\)"
                     r"x\(\s*(\d+),\s*(\d+),\s*(\d+),\s*(\d+)\s*\)\s*$")

# Seasonal period of the hourly series (one day).
SEASON = 24

# Candidate orders searched by training, in order: (p, d, q) and (P, D, Q, s).
CANDIDATE_ORDERS = (
    ((1, 0, 0), (1, 1, 0, 24)),
    ((2, 0, 0), (1, 1, 0, 24)),
    ((2, 0, 0), (2, 1, 0, 24)),
    ((2, 0, 1), (2, 1, 0, 24)),
    ((3, 0, 0), (2, 1, 0, 24)),
)

# Order label of the seasonal naive baseline.
SEASONAL_NAIVE_ORDER = "SARIMA(0, 0, 0)x(0, 1, 0, 24)"

# Two-sided 80% Gaussian interval: the 0.9 quantile of the standard normal.
Z_80 = 1.281551565545

# Days of history used for training, forecasting and the drift windows.
HISTORY_DAYS = 21

# Share of a prepared series used for training; a double, so int(90 * 0.7) is 62.
TRAIN_RATIO = 0.70

# Outlier fence: q3 + IQR_FACTOR * (q3 - q1).
IQR_FACTOR = 3.0

# Forecast horizon in hours, and the cadence of inference runs.
HORIZON_HOURS = 72
RUN_EVERY_HOURS = 6

# Hours between training runs, and the largest lag of any candidate order.
TRAIN_EVERY_HOURS = 168
LONGEST_LAG = 75

# Significance level of the drift test, and the label of its reference window.
DRIFT_ALPHA = 0.05
DRIFT_REFERENCE_PERIOD = "21d-glissement"

# Gold refresh: it runs at minute 5 of every hour and rebuilds the last 3 hours.
GOLD_LOOKBACK_HOURS = 3
GOLD_REFRESH_MINUTE = 5

# Number of recent training runs searched when the registry has no usable model.
RECENT_RUNS_SEARCHED = 20

# Error texts are cut to this many characters in run records.
ERROR_TEXT_LIMIT = 240

# Messages that one task sorts when choosing readings: some 100 MB beside its fixed buffers.
MESSAGES_PER_TASK = 500_000
