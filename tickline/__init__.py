"""tickline: ingestion and analysis of intraday stock trades on Spark.

Landed responses of a broker's paged trade feed and older CSV snapshots
become one typed tick table; jobs store it, report on every crawl run,
check the feed and build a consolidated trade history for analytics.
"""
