"""Non-blocking data quality checks: failed rules trigger an alert but never stop the job."""
