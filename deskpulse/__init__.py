"""deskpulse: support-desk call and ticket analytics on Spark.

Raw telephone call detail records become inbound, outbound and IVR reports
and call metrics; a relational ticket database becomes a daily report and
ticket metrics.  Everything is built from DataFrame operators.
"""

__version__ = "0.1.0"
