"""Jobs that write tables.

A job takes a session, a source and an output folder, or a session and an open ``Warehouse``. It
publishes all its changes in a single commit and returns a DataFrame describing the result.
"""
