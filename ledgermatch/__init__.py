"""Inventory extraction and reconciliation on Spark.

Passport pages (HTML), sizing workbooks (XLSX) and JSON documents become DataFrames;
two inventories are matched per scope on a normalized server key, and the report says
which servers are missing from either side and which fields disagree.
"""

__version__ = "0.1.0"
