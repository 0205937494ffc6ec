"""Racing-results warehouse on Spark.

Flattens paged JSON results into typed rows, files monthly snapshots, builds a
star schema with dense surrogate keys, and answers questions about wins,
poles, podiums, venues, nationalities and championship points — all as
DataFrame plans that Spark optimizes and distributes.
"""

DEFAULT_MONTH = "2026-12"
DEFAULT_EARLIER_MONTH = "2026-11"
DEFAULT_RUN_MONTH = "2027-01"
DEFAULT_LOAD_DATE = "2023-01-01"
