"""Descriptive and root-cause analyses of platform metrics, computed from the raw tables.

Live pledges, MRR and churn are derived from each pledge's active period (see
`operators.balances`), whereas the mart uses the pledge's current status.
"""
