"""DataFrame-to-DataFrame jobs keyed by race, run or lap."""
