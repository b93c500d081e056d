"""DataFrame-in, DataFrame-out building blocks used by the jobs in ``tablewright.plans``."""
