"""wardline: hospital-operations analytics on Apache Spark.

The package cleans raw admission, emergency-room and provincial wait-time
extracts, checks them with declarative quality rules, models them as a star
schema, answers KPI, billing, wait-time and patient-risk reports, computes
exploratory statistics, trains readmission and ER-wait models with per-row
explanations, forecasts wait trends, and runs the ingestion as restartable
Structured Streaming jobs.

Layout:
    functions/  Column expressions (text cleanup, dates, categories, exact
                decimal rounding, Student's t distribution).
    sources/    Declared schemas, raw-table readers, sinks and the shared
                working folder.
    operators/  Generic DataFrame operators (gapless keys, keep-first
                deduplication, key lookups, hash sampling, statistics,
                quality rules).
    plans/      The jobs: cleaning, warehouse, reports, profiling, quality
                gate, forecasts and the end-to-end refresh.
    ml/         Feature encoding, models, metrics and explanations.
    streaming/  Continuous ingestion, hourly load and risk scoring streams.
"""

__version__ = "0.1.0"
