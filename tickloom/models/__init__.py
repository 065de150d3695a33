"""Statistical models fitted on trades and order books."""
