"""spokeline: a Spark-native pipeline for bike-share operations data.

Raw feeds of stations, bikes, riders and rentals are validated, deduplicated and
quality-labelled, curated into an upserted rentals fact and a rider history, screened
by anomaly rules, governed by masking and grants, and summarised as KPIs. Every step
is a DataFrame transformation, so Catalyst plans and Spark executes all of it.
"""

__version__ = "0.1.0"
