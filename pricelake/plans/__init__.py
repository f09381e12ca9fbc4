"""Jobs over a folder of source tables.

Each public function takes a session and the folder holding the Parquet
source tables (``order_headers.parquet`` and so on) and returns a
DataFrame.  Jobs that write tables put them under the source's lake root
(see :func:`pricelake.session.source_lake`) unless a root is given.
"""
