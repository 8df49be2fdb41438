"""The two-stage value model on Spark ML: boosting, calibration, scoring, persistence and attribution."""
