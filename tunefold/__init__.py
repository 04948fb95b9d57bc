"""tunefold: a Spark-native lakehouse for music catalogue snapshots and chart files.

Landed chart CSV rows and catalogue API snapshots become typed chart facts, deduplicated
silver tables, gold marts, serving views, dashboard reports and data-quality results, all
expressed as DataFrame transformations that Catalyst plans and Spark executes.
"""

__version__ = "0.1.0"
