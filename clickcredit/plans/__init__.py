"""End-to-end plans: the conversion feeds, the hourly run, backfills and restatements."""
