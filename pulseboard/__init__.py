"""pulseboard: Spark jobs for device telemetry and web-visit logs.

The package turns raw JSON sensor messages into typed readings, totals them per
region over sliding windows, derives board and detail-chart metrics, thins and
resamples feeds, and ranks web pages by visits and ad revenue.  Every job is a
DataFrame -> DataFrame function, so the same code serves batch tables and, where
the operation allows it, Structured Streaming.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
