"""Column-level functions: trimming, flags, guarded ratios, ids, dates."""
