"""billwise: legislative-data pipelines on Spark.

Ingests landed bill lists, legislator rosters and the raw responses of the
sponsor, committee and summary services, and builds the source, staging and
reporting tables that rank sponsors, score committee influence and list
passed topic bills with their summaries.
"""

__version__ = "0.1.0"
