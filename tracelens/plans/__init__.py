"""Path-level jobs: read stored trace tables, run one analysis, return or write it."""
