"""Runnable queries and jobs: each function takes (spark, folder) and returns a DataFrame.

``folder`` holds the stored tables (``shop_*`` tabs and the dealership
tables).  Jobs that write datasets put them under a run folder inside the
session's shared checkpoint directory (see ``workspace``).
"""
