"""starmart: raw marketplace extracts to a validated, cleaned star schema on Spark.

Packages:
    sources    readers of the raw landing tables
    functions  column functions for text, numbers and timestamps
    operators  validation, cleaning, last-write-wins, upsert, star builders,
               quality reports and KPIs, as DataFrame-to-DataFrame functions
    plans      the load pipeline, table store, watermark, incremental runs
    streaming  micro-batch ingestion with Structured Streaming
"""

__version__ = "0.1.0"
