"""eventlens: event analytics jobs for Spark batch and Structured Streaming.

Traffic and marketing metrics, fraud and sequence detection, payment
reconciliation, enrichment against changing dictionaries, event-time windows
with late data, and file, queue and JDBC input/output, written as DataFrame
functions so that Spark plans and distributes the work.
"""
