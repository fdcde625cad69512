"""gapwatch: temporal coverage analytics on Spark.

A *collection* is a versioned dataset with a time extent; a *granule* is one file of it
covering a closed time interval; a *gap* is time that no granule covers; a *reason*
explains an interval and makes a gap "known".  The package keeps gap tables current
from granule notifications and catalog exports, and answers gap queries and reports,
for all collections in one Spark plan.

Layout:
    functions/  column expressions (time parsing and formatting, collection ids)
    operators/  DataFrame -> DataFrame operators (interval algebra, maintenance, queries)
    sources/    readers, decoders and writers of the service's tables and documents
    plans/      end-to-end jobs taking (spark, tables_dir)
    streaming/  Structured Streaming jobs over the notification stream
"""

__version__ = "0.1.0"
