"""Ready-made queries. Each takes a session and the folder that holds the input tables.

Loads, refreshes and streams also take a ``store`` folder, in which they keep their tables and carry
on from their last run. Without one they start afresh in a scratch folder.
"""
