"""DataFrame-to-DataFrame operators: star schema, analytics, quality, features,
models and recommendations.  None of them collects data to the driver."""
