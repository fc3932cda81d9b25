"""DataFrame-to-DataFrame steps: feed to ticks, ordered scans, trades, checks, reports, analytics, sketches and models."""
