"""Status values used in ledger rows, reports and job results."""

COMPLETE = "COMPLETE"
# Some, but not all, of the planned baselines have a completed run.
PARTIAL = "PARTIAL"
# An attempt failed after starting, or its folds did not match the train rows.
FAILED = "FAILED"
# A step did not run because a prerequisite is missing.
BLOCKED = "BLOCKED"
# A step did not run because its input data is missing or invalid.
BLOCKED_DATA = "BLOCKED_DATA"
