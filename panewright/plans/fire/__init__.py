"""Fire service call data: ingestion, analysis and prediction of advanced life support (ALS) units."""
