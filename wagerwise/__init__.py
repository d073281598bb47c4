"""wagerwise: customer-retention analytics for betting platforms, on Spark.

The package turns landed betting data (a bet ledger, customer profiles, wallet
movements and raw odds-service responses) into per-customer features, retention
reports, churn scores and classifiers.  Every job is a DataFrame-in,
DataFrame-out function, so Catalyst plans the work and executors do it.

Layout:

* ``sources``   -- reading landed tables, odds payloads and CSV hand-offs.
* ``functions`` -- reusable Column expressions and the fixed business constants.
* ``operators`` -- the building blocks: ledger hygiene, aggregates, reports,
  scoring, evaluation, feature preparation, oversampling, profiling.
* ``plans``     -- whole jobs over a data folder, one function per job.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
