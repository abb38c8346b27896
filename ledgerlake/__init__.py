"""ledgerlake: order and sales analytics on Spark DataFrames.

Revenue and margin reporting in exact integer cents, data-quality gates with
quarantine, replay-safe incremental loads from change logs, leakage-free
feature preparation and model evaluation, and governed publication with
pseudonymisation, dataset versions, diffs and tamper-evident audit chains.
"""

__version__ = "0.1.0"
