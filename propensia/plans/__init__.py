"""End-to-end jobs over the customer, survey and control tables.

Each job takes a Spark session and the folder holding the Parquet tables
``customer_features``, ``survey_responses``, ``feature_lists`` and
``target_definitions``, and returns a DataFrame.
"""
