"""Data quality audits for finding and fixing data that reports omit, double-count or split."""
