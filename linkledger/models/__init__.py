"""Rule-based alternatives to last-touch attribution that split order credit over a one-week lookback window."""
