"""Default forecasting parameters for jobs."""

# The forecast origin is December 2019 and the horizon is two months. Months use the YYYYMM format.
ORIGIN = 201912
HORIZON = 2
REPORT_YEAR = 2019

# Seasonal period in months, and the number of lag features in the lag regression.
SEASON = 12
LAGS = 12

# The manually curated product cohort that the lag regression trains on.
COHORT = "main"

# Global random seed, and the standard deviations of the optional log-normal noise.
SEED = 102191
NOISE_SIGMA = 0.3
AUTO_NOISE_SIGMA = 0.25
IDEAL_NOISE_SIGMA = 0.2

# Model selection: rolling validation windows, the time budget, and quantile levels in percent.
VALIDATION_WINDOWS = 2
TIME_LIMIT_SECONDS = 3600
QUANTILE_LEVELS = (10, 20, 30, 40, 50, 60, 70, 80, 90)

# Boosted tree hyperparameters, chosen by error on the validation windows.
NUM_TREES = 20
TREE_DEPTH = 5
