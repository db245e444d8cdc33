"""Train and evaluate attendance models, and publish their forecasts."""
