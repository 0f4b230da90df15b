"""paisaline: Spark DataFrame jobs for a consumer-lending data platform.

The package turns raw event envelopes, partner snapshot files, gateway API pages
and fee-sheet pulls into correct current state, type-2 partner versions,
item-by-item money reconciliation and lending risk analytics.

Layout:
  functions/  column expressions (time zones, exact money, hashing, JSON numbers)
  sources/    readers and writers of the raw landing formats and tables
  operators/  generic table operators: ordering guard, dedup, incremental
              updates, SCD2, data-quality checks
  plans/      domain jobs composed from operators (events, lending, partners,
              reconciliation, external feeds, monitoring)
  streaming/  Structured Streaming forms of history and latest state
  jobs/       entry points taking (spark, folder) that read the raw tables and
              run one job each
"""

__version__ = "0.1.0"
