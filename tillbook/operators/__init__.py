"""DataFrame-to-DataFrame operators: routing, reports, ledger and portfolio jobs."""
