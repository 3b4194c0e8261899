"""Borrower and loan feature groups.

Logs are always aggregated per user before being joined to a cohort, so a hot key adds only the cost of scanning it.
``borrowers`` arguments are DataFrames of (user_id, cohort); ranks and counts across borrowers are
computed per cohort.
"""
