"""pagetide: Spark jobs for hourly page-view counts.

Load hourly dump files into a fact table, profile and rank pages, build
per-page time series and flag unusual hours with Tukey's fences. Every
operator is a ``DataFrame -> DataFrame`` function made of built-in Spark
expressions, so Catalyst plans, prunes and distributes the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
