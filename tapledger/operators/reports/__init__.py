"""Marketing reports over a purchase projection, in plain or folded form.

Every report aggregates before ranking, so window functions process one row per campaign, channel or day
rather than individual purchases.
"""
