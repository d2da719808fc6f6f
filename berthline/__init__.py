"""berthline: Spark-native analytics for fertilizer import flows.

The library reconciles agents' vessel line-ups with the official import
ledger, cleans raw feeds and document grids, aligns market drivers on one
calendar, rolls up nutrient mass and forecasts many import series at once.
Every operator is a DataFrame -> DataFrame transformation keyed by series
columns, so the same plan serves one series or millions.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
