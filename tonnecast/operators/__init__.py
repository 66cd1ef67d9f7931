"""DataFrame-to-DataFrame transformations for analysis, forecasting and scoring."""
