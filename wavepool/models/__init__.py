"""Statistical models. Spark aggregates respondent-level data; only bounded-size summaries are solved locally."""
