"""Ready-made jobs over a folder of Parquet tables.

Each takes a session and that folder, and returns a DataFrame. None changes the folder: jobs that load a store work on
a private copy, so they double as rehearsals of a real load.
"""
