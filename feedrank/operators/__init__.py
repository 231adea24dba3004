"""DataFrame-in, DataFrame-out operators. None of them triggers a job; the
caller decides when to act, cache or write."""
