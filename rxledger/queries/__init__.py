"""Ready-made queries: functions of a session and a folder of exported tables.

The folder holds one ``<table>.parquet`` per table and is only ever read. A query that writes
adopts the tables into a new store in the scratch folder, and returns what it stored there.
"""
