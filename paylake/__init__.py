"""paylake: a Spark-native lakehouse for retail-banking payments.

The library turns raw payments, accounts, ledger lines, a keyed payment-event
log and policy documents into bronze, silver and gold tables, reports,
quality checks, change feeds, published files, warehouse loads, streaming
landings and a TF-IDF policy search.  Everything is expressed as Spark
DataFrame plans; only counts and statuses ever reach the Spark driver.
"""

__version__ = "0.1.0"
