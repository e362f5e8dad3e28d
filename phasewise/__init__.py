"""phasewise: a Spark-native warehouse for clinical study registry extracts.

Landed registry pages (NDJSON, one study document per line) are parsed, the
winning version of every study is chosen, and the documents are normalised
into a ``studies`` table plus eight child tables.  Portfolio and study-duration
reports are plain DataFrames over those tables.  Every job is expressed with
the DataFrame API so that Catalyst plans it and the work is spread over the
cluster; nothing is collected to the driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
