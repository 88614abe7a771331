"""storepulse: merchant activity analytics on Apache Spark.

Shops (a dimension kept in an operational database), a payment log and a
page-view log (history in the lake) and a raw message feed are turned into
leaderboards, traffic calendars, retention series, data-quality reports and
streaming rollups.  Every analysis is a DataFrame -> DataFrame function built
from Spark SQL expressions so that Catalyst plans it and the work is
partitioned across the cluster.
"""

__version__ = "0.1.0"
