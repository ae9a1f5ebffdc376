"""DataFrame-to-DataFrame operators for both software generations and facility-wide checks."""
